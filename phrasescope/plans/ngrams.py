"""N-gram jobs: load, split, trends, forecasts and shard discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.operators import catalog, forecasts, links, ngrams, ratings, search
from phrasescope.plans import inputs
from phrasescope.plans.ratings import blend_ratings
from phrasescope.session import fresh_dir, stored
from phrasescope.sinks.files import replace_prefix_splits, write_prefix_splits
from phrasescope.sinks.tables import replace_table
from phrasescope.sources import tables
from phrasescope.sources.files import landed_files, read_shard_lines, register_external_table

#: Columns of the stored n-gram table; given on reading, so that a load without valid lines gives no rows.
LOADED = "phrase string, year int, match_count long, volume_count long, prefix string"


def ngram_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bigram lines per validation outcome."""
    return ngrams.line_outcomes(tables.ngram_lines(spark, folder))


def evened(lines: DataFrame) -> DataFrame:
    """The lines in parts of like size, however they are stored.

    Nearly every line is a phrase and year of its own, so a task that loads a part holds all of it in memory. Files are
    no measure for that: counts compress well, and a shard is as large as its prefix is frequent."""
    return lines.select(*ngrams.NGRAM_COLUMNS).hint("rebalance")


def load_ngram_table(spark: SparkSession, folder: str, path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Clean n-gram table: invalid lines quarantined, one row per (phrase,
    year), written split by prefix; returns the loaded rows."""
    lines = tables.ngram_lines(spark, folder)
    ngrams.invalid_lines(lines).write.mode("errorifexists").parquet(
        quarantine_path or fresh_dir(spark, "ngram-quarantine"))
    target = path or fresh_dir(spark, "ngrams")
    write_prefix_splits(ngrams.load_ngrams(evened(lines)), target)
    return spark.read.schema(LOADED).parquet(target).select("phrase", "year", "match_count", "volume_count", "prefix")


def load_shard_files(spark: SparkSession, landed: str, shards: DataFrame, path: str | None = None,
                     quarantine_path: str | None = None, missing_path: str | None = None) -> DataFrame:
    """Load the gzipped bigram text in the folder ``landed`` into the n-gram table at ``path``.

    Unreadable lines are stored with their file name and text, and so are the ``shards`` (see list_bigram_shards) that
    have not landed. Every prefix that the files hold is replaced in the table, so loading them again changes nothing.
    Returns the table."""
    # Gzipped text is read by one task per file: once, and spread for what follows.
    lines = stored(ngrams.typed_lines(read_shard_lines(spark, landed)), "shard-lines")
    ngrams.invalid_lines(lines).select("file_name", "line").write.mode("errorifexists").parquet(
        quarantine_path or fresh_dir(spark, "shard-quarantine"))
    shards.join(landed_files(spark, landed), "file_name", "left_anti").write.mode("errorifexists").parquet(
        missing_path or fresh_dir(spark, "missing-shards"))
    target = path or fresh_dir(spark, "ngrams")
    replace_prefix_splits(ngrams.load_ngrams(evened(lines)), target)
    return spark.read.schema(LOADED).parquet(target).select("phrase", "year", "match_count", "volume_count", "prefix")


def write_ngram_prefix_shards(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the loaded n-grams as one Parquet folder per prefix; return them read back."""
    target = path or fresh_dir(spark, "ngram-splits")
    write_prefix_splits(inputs.loaded_ngrams(spark, folder), target)
    return spark.read.schema(LOADED).parquet(target).select("prefix", "phrase", "year", "match_count", "volume_count")


def register_ngram_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Name landed tab-separated shard files as a table, if not yet named."""
    return register_external_table(spark, name, location)


def searched_ngrams(spark: SparkSession, folder: str, ngram_table: str | None = None) -> DataFrame:
    """Loaded n-grams for phrase lookups: the stored prefix-split table
    restricted to the searched phrases' splits when its path is given, else
    loaded from the raw lines."""
    phrases = inputs.searched_phrases(spark, folder)
    if ngram_table:
        return ngrams.read_splits_for(spark, ngram_table, phrases)
    # Loading is per (phrase, year), so loading only the searched phrases'
    # lines gives the same rows for them and skips every other phrase.
    lines = tables.ngram_lines(spark, folder).join(phrases.select("phrase"), "phrase", "left_semi")
    return ngrams.load_ngrams(lines)


def phrase_trend(spark: SparkSession, folder: str, ngram_table: str | None = None) -> DataFrame:
    """Yearly series of every phrase searched in the catalog."""
    return ngrams.phrase_trend(searched_ngrams(spark, folder, ngram_table), inputs.searched_phrases(spark, folder))


def phrase_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched phrase: bigram totals beside its rated books and mean rating."""
    return ngrams.phrase_popularity(searched_ngrams(spark, folder), blend_ratings(spark, folder),
                                    inputs.searched_phrases(spark, folder))


def forecast_frequency(spark: SparkSession, folder: str, window: int = 10, horizon: int = 5) -> DataFrame:
    """Straight-line forecast of each phrase's next yearly match counts."""
    return ngrams.forecast_frequency(inputs.loaded_ngrams(spark, folder), window, horizon)


def phrase_trend_forecast(spark: SparkSession, folder: str, prefix: str = "phrasescope_",
                          ngram_table: str | None = None) -> DataFrame:
    """Store the searched phrases' trend and their five-year forecast tables."""
    loaded = searched_ngrams(spark, folder, ngram_table)
    trend = ngrams.phrase_trend(loaded, inputs.searched_phrases(spark, folder))
    stored_trend = replace_table(trend, f"{prefix}phrase_trend")
    forecast = ngrams.forecast_frequency(stored_trend, 10, 5)
    return replace_table(forecast, f"{prefix}phrase_forecast")


def folded_phrase_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly series merged over case and part-of-speech variants."""
    return ngrams.folded_trend(inputs.loaded_ngrams(spark, folder))


def phrase_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each phrase's yearly matches as a share of all matches that year."""
    return ngrams.relative_frequency(inputs.loaded_ngrams(spark, folder))


def phrase_peak_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per phrase: first and last year, total and the year of its peak."""
    return ngrams.peak_years(inputs.loaded_ngrams(spark, folder))


def phrase_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Change in matches from one calendar year to the next."""
    return ngrams.year_over_year(inputs.loaded_ngrams(spark, folder))


def phrase_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing five-year mean of each phrase's match counts."""
    return ngrams.moving_average(inputs.loaded_ngrams(spark, folder))


def top_phrases_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent bigrams of each decade."""
    return ngrams.top_phrases_by_decade(inputs.loaded_ngrams(spark, folder))


def ngram_prefix_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct phrases and matches per prefix split."""
    return ngrams.prefix_sizes(inputs.loaded_ngrams(spark, folder))


def approx_distinct_phrases_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct phrases per prefix split, from the raw lines."""
    return ngrams.approx_distinct_phrases_by_prefix(tables.ngram_lines(spark, folder))


def approx_top_phrases(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The heaviest bigrams by total matches over all years."""
    return ngrams.top_phrases(inputs.loaded_ngrams(spark, folder), k)


def smoothed_frequency_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Double exponential smoothing forecast of each phrase's counts."""
    return ngrams.smoothed_forecast(inputs.loaded_ngrams(spark, folder))


def best_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each phrase's next five years by the model that would have predicted its latest five years best."""
    return forecasts.best_model_forecast(stored(inputs.loaded_ngrams(spark, folder), "ngrams"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line forecast fitted up to 2003 and scored on 2004-2008."""
    return ngrams.forecast_backtest(inputs.loaded_ngrams(spark, folder))


def phrase_decade_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched phrase and decade: dated catalog books beside bigram matches."""
    return ngrams.decade_comparison(inputs.dated_books(spark, folder), searched_ngrams(spark, folder),
                                    inputs.searched_phrases(spark, folder))


def phrase_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per searched phrase: runs, rated books and mean rating, bigram
    matches, last bigram year, and searches of that exact query."""
    pages = tables.catalog_pages(spark, folder)
    phrases = inputs.searched_phrases(spark, folder)
    loaded = searched_ngrams(spark, folder)
    runs = pages.groupBy("phrase").agg(F.count_distinct("run_id").alias("runs"))
    popularity = ngrams.phrase_popularity(loaded, blend_ratings(spark, folder), phrases)
    last_year = ngrams.phrase_trend(loaded, phrases).groupBy("phrase").agg(F.max("year").alias("last_year"))
    # Only queries that are catalog phrases matter: restrict before the distinct count.
    asked = inputs.current_documents(spark, folder).join(
        phrases.select(F.col("phrase").alias("query")), "query", "left_semi")
    searches = search.query_search_counts(asked).withColumnRenamed("query", "phrase")
    return (runs.join(popularity, "phrase").join(last_year, "phrase", "left").join(searches, "phrase", "left")
            .select("phrase", "runs", "n_books", "rating", "matches", "last_year",
                    F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches")))


def phrase_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What the result page of each searched phrase shows, as one long table.

    Sections: ``trend`` (yearly counts), ``forecast``, and ``category`` (volumes and mean rating). Categories come from
    the phrase's latest run alone. It is picked before any page is decoded, and a latest run without categories leaves
    none, whatever older runs had."""
    pages = tables.catalog_pages(spark, folder)
    latest = stored(catalog.latest_runs(pages), "latest-runs")
    volumes = stored(catalog.explode_volumes(pages.join(latest.select("run_id"), "run_id", "left_semi")), "latest-volumes")
    blended = ratings.blend_ratings(catalog.rated_books(volumes), inputs.english_reviews(spark, folder))
    profile = ratings.category_profile(volumes, blended).join(latest, ["run_id", "phrase"], "left_semi")
    trend = stored(phrase_trend(spark, folder), "phrase-trend")

    def section(rows: DataFrame, title: str, item: str, volumes: F.Column, value: str) -> DataFrame:
        return rows.select("phrase", F.lit(title).alias("section"), F.col(item).cast("string").alias("item"),
                           volumes.cast("bigint").alias("volumes"), F.col(value).cast("double").alias("value"))

    return section(trend, "trend", "year", F.col("volume_count"), "match_count").unionByName(
        section(ngrams.forecast_frequency(trend), "forecast", "year", F.lit(None), "forecast")).unionByName(
        section(profile, "category", "category", F.col("volumes"), "rating"))


def phrase_report(spark: SparkSession, folder: str, name: str = "phrasescope_phrase_report") -> DataFrame:
    """Store the result of phrase_report_rows as a table; replaces the earlier one."""
    return replace_table(phrase_report_rows(spark, folder), name)


def extract_index_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor target on the shard download pages, numbered per page."""
    return links.extract_links(tables.shard_index(spark, folder))


def filter_shard_links(spark: SparkSession, folder: str, tag: str = "eng-2gram-r2") -> DataFrame:
    """Links naming shards of one n-gram data set, flagged when strict too."""
    return links.filter_shard_links(extract_index_links(spark, folder), tag)


def list_bigram_shards(spark: SparkSession, folder: str, base: str = links.DEFAULT_STORAGE_BASE) -> DataFrame:
    """Shard files to land, with storage path and number of links naming them."""
    return links.shard_manifest(filter_shard_links(spark, folder), base)
