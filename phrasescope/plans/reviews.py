"""Review-crawl jobs: batches, English reviews, exports and the current table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from phrasescope.operators import books, reviews, search
from phrasescope.plans import inputs
from phrasescope.schemas import CRAWLED_REVIEWS_FILE_DDL, REVIEWS_FILE_DDL
from phrasescope.session import ensure_checkpoint_dir, fresh_dir, stored
from phrasescope.sinks.files import write_delimited
from phrasescope.sinks.tables import replace_table
from phrasescope.sources import tables
from phrasescope.sources.files import read_delimited

REVIEW_FILE_COLUMNS = ["title", "isbn10", "isbn13", "rating"]


def select_review_lookups(spark: SparkSession, folder: str, lo: int = reviews.DEFAULT_LO,
                          hi: int = reviews.DEFAULT_HI) -> DataFrame:
    """Successful lookups with book ids in [lo, hi): one crawl batch."""
    return reviews.select_lookups(tables.review_lookups(spark, folder), lo, hi)


def english_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows of successful English lookups, repeats kept."""
    return inputs.english_reviews(spark, folder)


def merge_into_review_table(spark: SparkSession, lookups: DataFrame, name: str) -> DataFrame:
    """Merge a batch of lookups into the keyed review table ``name`` (one row
    per book id, newer successful lookup wins) and return the stored table.

    The merged rows are checkpointed before the table is replaced, which cuts
    their lineage to the table being overwritten.  Merging a batch already
    merged leaves the table unchanged."""
    ensure_checkpoint_dir(spark)
    current = spark.table(name) if spark.catalog.tableExists(name) else None
    merged = reviews.merge_current_reviews(current, lookups)
    if current is not None:
        merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def upsert_review_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Current review table: one row per book id from its latest successful lookup.

    Starts a new table unless the name of one to merge into is given."""
    return merge_into_review_table(spark, tables.review_lookups(spark, folder),
                                   name or f"current_reviews_{uuid.uuid4().hex[:12]}")


def review_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose reader rating text changed between lookups."""
    return reviews.rating_changes(tables.review_lookups(spark, folder))


def export_crawled_reviews(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write English lookups as headerless comma-separated review files (the
    rating text as crawled) and return the files read back by position."""
    target = path or fresh_dir(spark, "crawled-reviews")
    write_delimited(reviews.crawled_review_rows(tables.review_lookups(spark, folder)), target, sep=",")
    return read_delimited(spark, target, CRAWLED_REVIEWS_FILE_DDL, sep=",")


def review_csv_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the English reviews as headerless CSV and read them back."""
    target = path or fresh_dir(spark, "reviews-csv")
    write_delimited(inputs.english_reviews(spark, folder).select(*REVIEW_FILE_COLUMNS), target, sep=",")
    return read_delimited(spark, target, REVIEWS_FILE_DDL, sep=",")


def merge_review_batches(spark: SparkSession, batch_folder: str, glob: str = "reviews_*.csv",
                         name: str = "phrasescope_merged_reviews") -> DataFrame:
    """Store the union of the review batch files of a folder that match the
    caller's glob (duplicates kept; other files ignored) as table ``name``."""
    merged = read_delimited(spark, f"{batch_folder.rstrip('/')}/{glob}", REVIEWS_FILE_DDL, sep=",")
    return replace_table(merged, name)


def review_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Books per language and reader-rating bucket, to see how the English
    filter shifts the ratings that enter the blend."""
    return reviews.rating_distribution(tables.review_lookups(spark, folder))


def shared_review_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """ISBN-13s that several crawled book ids carry, to watch blend fan-out."""
    return reviews.shared_review_isbns(tables.review_lookups(spark, folder))


def review_lookup_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rated books that no review lookup has found yet, in the order in which to look them up."""
    listed = stored(books.listings(tables.catalog_pages(spark, folder)), "listings")
    return books.lookup_queue(listed, tables.review_lookups(spark, folder),
                              search.query_search_counts(inputs.current_documents(spark, folder)))
