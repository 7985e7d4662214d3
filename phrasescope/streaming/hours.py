"""Hourly category ratings that are published once, when their hour is over.

The log's writes come in the order in which they were applied. A write counts for the hour of its minute unless it was
applied more than ``LATE_HOURS`` after that minute, so an hour is complete as soon as any write, readable or not, is
applied that long after its end. Each micro-batch publishes the hours that became complete with it and keeps the writes of
hours that are still open for the next one. Texts sent again are recognised while their hour is open. What waits is a
table, not state in memory, so one delivery may hold years of the log.

Every step overwrites its own output of the same batch, and a batch whose end is recorded in ``applied`` is left alone.
A restart therefore publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasescope.functions.events import utc_hour
from phrasescope.operators.search import decoded_writes
from phrasescope.session import stored
from phrasescope.sinks.batches import overwrite_batch, read_batches

LATE_HOURS = 24
HOUR_US = 3_600_000_000
HOURS_DDL = "hour timestamp, query string, category string, documents long, rating double"
WAITING_DDL = "hour timestamp, text_id binary, query string, category string, rating double"
APPLIED_DDL = "number long, applied_us long"


def timed_writes(log: DataFrame) -> DataFrame:
    """Every write with ``applied_us``; those that count also with their hour, fields and an id of their text, late ones
    with ``late``, the write as it came.

    Writes without a query or a readable minute don't count; a missing category is a group of its own."""
    late = F.col("indexed_at") > F.col("minute") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    counts = F.col("query").isNotNull() & F.col("minute").isNotNull() & ~late
    text_id = F.unhex(F.sha2(F.to_json(F.struct("index_name", "doc_id", "source")), 256))
    return decoded_writes(log).select(
        F.unix_micros("indexed_at").alias("applied_us"), F.when(counts, utc_hour(F.col("minute"))).alias("hour"),
        F.when(counts, text_id).alias("text_id"), "query", "category", "rating",
        F.when(late, F.struct("seq_no", "index_name", "doc_id", "indexed_at", "source", "minute")).alias("late"))


def publish_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Publish the hours that end with a micro-batch of timed writes."""
    spark = batch.sparkSession
    known = read_batches(spark, f"{root}/applied", APPLIED_DDL).agg(
        F.max(F.when(F.col("number") < batch_id, F.col("applied_us"))).alias("before"),
        F.max(F.col("number") == batch_id).alias("done")).first()
    if known["done"]:
        return
    writes = stored(batch, "timed-writes")
    now = max(filter(None, (known["before"], writes.agg(F.max("applied_us")).first()[0])), default=0)

    def closed(applied_us: int) -> F.Column:
        return F.unix_micros("hour") + (LATE_HOURS + 1) * HOUR_US <= applied_us

    fresh = writes.where(F.col("text_id").isNotNull() & ~closed(known["before"] or 0)).drop("applied_us", "late")
    waiting = read_batches(spark, f"{root}/waiting", WAITING_DDL, batch_id - 1).unionByName(fresh)
    hours = (waiting.where(closed(now)).dropDuplicates(["text_id"]).groupBy("hour", "query", "category")
             .agg(F.count(F.lit(1)).alias("documents"), F.avg("rating").alias("rating")))
    overwrite_batch(writes.where(F.col("late").isNotNull()).select("late.*"), f"{root}/late", batch_id)
    overwrite_batch(waiting.where(~closed(now)).dropDuplicates(["text_id"]), f"{root}/waiting", batch_id)
    overwrite_batch(hours, f"{root}/hours", batch_id)
    overwrite_batch(spark.range(1).select(F.lit(batch_id).cast("long").alias("number"), F.lit(now).cast("long").alias("applied_us")),
                    f"{root}/applied", batch_id)


def publish_closed_hours(log: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write closed hours to ``root``/hours and late writes to ``root``/late."""
    return (timed_writes(log).writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def published_hours(spark: SparkSession, root: str) -> DataFrame:
    """All hours published so far."""
    return read_batches(spark, f"{root}/hours", HOURS_DDL)
