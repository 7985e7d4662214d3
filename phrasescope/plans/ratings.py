"""Rating jobs: blend catalog and review ratings, summarise per category,
and the flagship job that logs one search event per run and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.events import DAY_FORMAT, MINUTE_FORMAT, event_document, event_id, utc_text
from phrasescope.operators import books, catalog, history, identity, ratings
from phrasescope.operators.reviews import current_reviews
from phrasescope.operators.reviews import english_reviews as english_review_rows
from phrasescope.plans import inputs
from phrasescope.session import fresh_dir, stored
from phrasescope.sinks.events import append_new_events
from phrasescope.sinks.tables import replace_table
from phrasescope.sources import tables


def books_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rated books left-joined to English reviews on exact isbn13."""
    return ratings.books_with_reviews(inputs.rated_books(spark, folder), inputs.english_reviews(spark, folder))


def blend_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Blended rating per run, title, isbn13 and category."""
    return ratings.blend_ratings(inputs.rated_books(spark, folder), inputs.english_reviews(spark, folder))


def blend_ratings_dated(spark: SparkSession, folder: str) -> DataFrame:
    """Blended rating of rated dated books, with date, year and decade."""
    return ratings.blend_ratings_dated(inputs.rated_dated_books(spark, folder),
                                       inputs.english_reviews(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories of each run's blended ratings, compared exactly."""
    return ratings.distinct_categories(blend_ratings(spark, folder))


def category_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and category: mean blended rating and rated books."""
    return ratings.category_mean_rating(blend_ratings(spark, folder))


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and category: volumes listed, volumes rated and mean blended rating."""
    return ratings.category_profile(inputs.volumes(spark, folder), blend_ratings(spark, folder))


def sort_by_category_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's blended ratings numbered by category, then rating descending."""
    return ratings.sort_by_category_rating(blend_ratings(spark, folder))


def category_rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Books and mean blended rating per category and decade over all runs."""
    return ratings.category_rating_by_decade(blend_ratings_dated(spark, folder))


def approx_category_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of blended ratings per category."""
    return ratings.category_rating_quantiles(blend_ratings(spark, folder))


def review_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rated books, those with a review by exact ISBN-13, and the share."""
    return ratings.review_match_coverage(inputs.rated_books(spark, folder), inputs.english_reviews(spark, folder))


def duplicate_book_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers listed with more than one title or category."""
    return ratings.duplicate_book_identifiers(inputs.rated_books(spark, folder))


def isbn_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of identifiers seen together in a volume or a record."""
    kept = catalog.kept_pages(tables.catalog_pages(spark, folder))
    volume_ids = kept.select(F.explode("items").alias("item")).select(
        F.transform("item.volumeInfo.industryIdentifiers", lambda x: x["identifier"]).alias("ids"))
    volume_ids = volume_ids.where(F.col("ids").isNotNull())
    lookups = tables.review_lookups(spark, folder).where(F.col("record").isNotNull())
    record_ids = lookups.select(F.array("record.isbn", "record.isbn13").alias("ids"))
    edges = identity.identifier_edges(volume_ids, record_ids)
    return identity.connected_components(spark, edges)


def dated_ratings_table(spark: SparkSession, folder: str, name: str = "phrasescope_ratings") -> DataFrame:
    """Store the dated blended ratings as a table, replacing the previous one."""
    return replace_table(blend_ratings_dated(spark, folder), name)


def events_from_means(means: DataFrame, started: DataFrame) -> DataFrame:
    """Search events from per-run category means and each run's start time.

    ``started`` has run_id and ts (the run's earliest fetch time)."""
    minute = utc_text(F.col("ts"), MINUTE_FORMAT)
    return means.join(started.select("run_id", "ts"), "run_id").select(
        event_id(F.col("phrase"), F.col("category"), F.unix_micros(F.col("ts"))).alias("event_id"),
        "run_id", F.col("phrase").alias("query"), "category", "rating", "ts",
        minute.alias("timestamp"), utc_text(F.col("ts"), DAY_FORMAT).alias("day"),
        event_document(F.col("phrase"), F.col("category"), F.col("rating"), minute).alias("document"))


def search_events(pages: DataFrame, lookups: DataFrame, phrases: list[str] | None = None,
                  run_ids: list[int] | None = None) -> DataFrame:
    """One search event per run and category from stored pages and the crawl.

    query is the run's phrase, rating the category's mean blended rating, ts
    the run's earliest fetch time; event_id hashes (query, category, ts)."""
    if phrases is not None:
        pages = pages.where(F.col("phrase").isin(list(phrases)))
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin(list(run_ids)))
    blended = ratings.blend_ratings(catalog.rated_books(catalog.explode_volumes(pages)),
                                    english_review_rows(lookups))
    started = pages.groupBy("run_id").agg(F.min("fetched_at").alias("ts"))
    return events_from_means(ratings.category_mean_rating(blended), started)


def log_search_events(spark: SparkSession, folder: str, store_path: str, phrases: list[str] | None = None,
                      run_ids: list[int] | None = None) -> DataFrame:
    """The flagship job: compute the events of the chosen runs (default all)
    and append those not yet stored to the day-partitioned event store."""
    events = stored(search_events(tables.catalog_pages(spark, folder), tables.review_lookups(spark, folder),
                                  phrases, run_ids), "search-events")
    append_new_events(spark, events, store_path)
    return events


def phrase_category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship job over all runs, logging into a fresh event store."""
    return log_search_events(spark, folder, fresh_dir(spark, "search-events"))


def phrase_rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean blended rating of each searched phrase's books per publication decade."""
    return ratings.phrase_rating_by_decade(blend_ratings_dated(spark, folder))


def isbn13_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each book once, by its ISBN-13, with the mean of catalog and review rating."""
    return books.book_ratings(books.listings(tables.catalog_pages(spark, folder)),
                              current_reviews(tables.review_lookups(spark, folder)))


def isbn13_ratings_table(spark: SparkSession, folder: str, name: str = "phrasescope_isbn13_ratings") -> DataFrame:
    """Store the result of isbn13_ratings as a table; replaces the earlier one."""
    return replace_table(isbn13_ratings(spark, folder), name)


def category_ratings_at_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each past search's category ratings from the reviews known at that moment, so that later crawls don't change them."""
    runs = history.run_starts(tables.catalog_pages(spark, folder))
    rated = stored(inputs.rated_books(spark, folder).drop("phrase").join(runs, "run_id"), "rated-books")
    known = history.reviews_known_at(tables.review_lookups(spark, folder), rated.select("isbn13", "ts"))
    blended = ratings.blend_with_summary(rated, known, ["isbn13", "ts"], ratings.BLEND_KEYS)
    return ratings.category_mean_rating(blended).join(runs.select("run_id", "ts"), "run_id").select(
        "run_id", "phrase", "ts", "category", "n_books", "rating")
