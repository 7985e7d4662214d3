"""The day-partitioned search-event store.

Appends skip every event whose ``event_id`` is already stored, so rerunning
a batch (after a failure, or on purpose) never duplicates an event.  The
check is an anti join against the store restricted to the days present in
the batch; with the store partitioned by ``day`` the scan reads only those
day folders.  Each append is one Spark write job with the file commit
protocol, so a failed job leaves no partial files behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from phrasescope.schemas import EVENT_STORE_DDL


def read_store(spark: SparkSession, path: str, ddl: str = EVENT_STORE_DDL) -> DataFrame | None:
    """The stored events, or None when the store does not exist yet.

    The schema is given, so the ``day`` folder names stay text (``20160101``)
    instead of being inferred as numbers."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:
        return None


def unseen_events(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row for each event_id that is not among the ``stored`` events of its day."""
    fresh = events.dropDuplicates(["event_id"])
    if stored is not None:
        days = fresh.select("day").distinct()
        known = stored.join(days, "day", "left_semi").select("day", "event_id")
        fresh = fresh.join(known, ["day", "event_id"], "left_anti")
    return fresh.select(*events.columns)


def append_new_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Append the events whose event_id is not yet stored, partitioned by day."""
    (unseen_events(events, read_store(spark, path)).hint("rebalance", "day")
     .write.mode("append").partitionBy("day").parquet(path))
