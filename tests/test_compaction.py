"""Compacting an event store; the events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from phrasescope.schemas import EVENT_STORE_DDL
from phrasescope.sinks.compaction import append_events, compact_events, read_events


def events(spark, runs):
    rows = [(f"{run}-{c}", run, "of the", c, 4.0, dt.datetime(2016, 1, 1 + run % 3), "2016-01-01 00:00", "{}", f"2016010{1 + run % 3}")
            for run in runs for c in "ab"]
    return spark.createDataFrame(rows, EVENT_STORE_DDL)


def state(spark, path):
    rows = read_events(spark, path)
    files = rows.select("day", F.input_file_name()).distinct().groupBy("day").count().collect()
    return sorted(r.event_id for r in rows.collect()), {r["day"]: r["count"] for r in files}


def test_compaction_keeps_every_event_once(spark, scratch):
    path = f"{scratch}/shared/compaction-test"
    compact_events(spark, path)
    assert read_events(spark, path) is None
    for run in range(5):
        append_events(spark, events(spark, [run]), path)
    expected = sorted(f"{run}-{c}" for run in range(5) for c in "ab")
    assert state(spark, path) == (expected, {"20160101": 2, "20160102": 2, "20160103": 1})
    reader = read_events(spark, path)
    # What a compaction that stopped before its log row leaves behind
    read_events(spark, path).withColumn("version", F.lit("stopped")).write.mode("append").partitionBy("version", "day").parquet(
        f"{path}/events")
    assert state(spark, path)[0] == expected
    for _ in range(2):
        compact_events(spark, path)
        assert state(spark, path) == (expected, {"20160101": 1, "20160102": 1, "20160103": 1})
    assert sorted(r.event_id for r in reader.collect()) == expected
    append_events(spark, events(spark, range(7)), path)
    assert state(spark, path)[0] == sorted(f"{run}-{c}" for run in range(7) for c in "ab")
    compact_events(spark, path)
    assert state(spark, path)[0] == sorted(f"{run}-{c}" for run in range(7) for c in "ab")
