"""The raw input tables, one Parquet dataset per table under a folder.

Readers return the stored columns only; Catalyst prunes the columns a job
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_PAGES = "catalog_pages"
REVIEW_LOOKUPS = "review_lookups"
NGRAM_LINES = "ngram_lines"
SHARD_INDEX = "shard_index"
SEARCH_LOG = "search_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored catalog search responses: run_id, phrase, start_index, fetched_at, body."""
    return read_table(spark, folder, CATALOG_PAGES)


def review_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Review-crawler lookups: book_id, fetched_at, record (NULL when failed)."""
    return read_table(spark, folder, REVIEW_LOOKUPS)


def ngram_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bigram count lines: phrase, year, match_count, volume_count."""
    return read_table(spark, folder, NGRAM_LINES)


def shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Shard download pages: page_id, url, html."""
    return read_table(spark, folder, SHARD_INDEX)


def search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Writes to the daily search indices: seq_no, index_name, doc_id, indexed_at, source."""
    return read_table(spark, folder, SEARCH_LOG)
