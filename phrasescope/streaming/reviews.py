"""Streaming export of crawl lookups to English review files.

The export is Spark's file sink in append mode: its commit log under the
output folder makes every micro-batch land exactly once, also across
restarts from the checkpoint, and batch readers of the folder see only
committed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phrasescope.operators.reviews import crawled_review_rows
from phrasescope.sinks.files import delimited_write_options


def read_lookups_stream(spark: SparkSession, folder: str, table: str = "review_lookups",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    schema = ("book_id bigint, fetched_at timestamp, record struct<title: string, isbn: string, "
              "isbn13: string, average_rating: string, language_code: string>")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def start_review_export(lookups: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append English lookups as headerless comma-separated review files."""
    options = delimited_write_options(",")
    writer = (crawled_review_rows(lookups).writeStream.format("csv").options(**options)
              .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
