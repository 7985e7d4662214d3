"""An event store whose small files can be merged while it is being read.

Events lie in folders by version and day. All days begin in the version ``first``.
Compaction writes a day's events to a new version, in few files, and then names that
version in the store's log. Log rows of one compaction are a single file, which a
commit shows as a whole or not at all, so readers find either all the old files of a
day or all the new ones. A compaction that stops before leaves only files that nobody
reads. Appends and compactions take turns; readers never wait. Files of earlier
versions stay for readers that still use them.

The log has one row per compacted day, so the driver may hold it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.schemas import EVENT_STORE_DDL
from phrasescope.sinks.events import unseen_events

FIRST = "first"
LOG_DDL = "number long, day string, version string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_DDL).json(f"{path}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_DDL)


def _version_of_day(spark: SparkSession, path: str) -> Column:
    """The version in force for each row's day. It needs partition columns only, so other versions are never opened."""
    rows = _log(spark, path).groupBy("day").agg(F.max(F.struct("number", "version"))["version"].alias("version")).collect()
    if not rows:
        return F.lit(FIRST)
    versions = F.map_from_arrays(F.array(*(F.lit(r["day"]) for r in rows)), F.array(*(F.lit(r["version"]) for r in rows)))
    return F.coalesce(F.try_element_at(versions, F.col("day")), F.lit(FIRST))


def read_events(spark: SparkSession, path: str, ddl: str = EVENT_STORE_DDL) -> DataFrame | None:
    """Every stored event once, or None when the store does not exist yet."""
    try:
        files = spark.read.schema(f"{ddl}, version string").parquet(f"{path}/events")
    except AnalysisException:
        return None
    return files.where(F.col("version") == _version_of_day(spark, path)).drop("version")


def append_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Append the events whose event_id is not yet stored."""
    fresh = unseen_events(events, read_events(spark, path))
    (fresh.withColumn("version", _version_of_day(spark, path)).hint("rebalance", "day")
     .write.mode("append").partitionBy("version", "day").parquet(f"{path}/events"))


def compact_events(spark: SparkSession, path: str, most_files: int = 1) -> None:
    """Merge the files of every day that has more than ``most_files``. Other days stay as they are."""
    events = read_events(spark, path)
    if events is None:
        return
    files = events.select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
    crowded = files.where(F.col("count") > most_files).select("day").collect()
    if not crowded:
        return
    days, version = [r["day"] for r in crowded], uuid.uuid4().hex
    (events.where(F.col("day").isin(days)).withColumn("version", F.lit(version)).hint("rebalance", "day")
     .write.mode("append").partitionBy("version", "day").parquet(f"{path}/events"))
    number = (_log(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, day, version) for day in days], LOG_DDL).coalesce(1).write.mode("append").json(f"{path}/log")
