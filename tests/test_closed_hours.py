"""Hours of a log stream are published once, when they are over. Queries and times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from phrasescope.streaming import hours

T0 = dt.datetime(2016, 5, 1, 12)
LOG = "seq_no long, index_name string, doc_id string, indexed_at timestamp, source string"


def write(seq: int, hours_later: float, query: str | None, rating: float | None, minute: str, doc_id: str | None = None) -> tuple:
    source = json.dumps({"query": query, "category": None if seq % 2 else "Maps", "rating": rating, "timestamp": f"2016-05-{minute}"})
    return seq, "i", doc_id or str(seq), T0 + dt.timedelta(hours=hours_later), source


def test_only_open_hours_wait_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows = [write(2, 0.1, "a", 4.0, "01 12:05"), write(4, 30, "a", 2.0, "02 17:30")]
    batch = hours.timed_writes(spark.createDataFrame(rows, LOG))
    for _ in range(2):
        hours.publish_batch(batch, 0, str(tmp_path))
        assert [(r.hour, r.documents) for r in hours.published_hours(spark, str(tmp_path)).collect()] == [(T0, 1)]
        waiting = spark.read.parquet(f"{tmp_path}/waiting").collect()
        assert [r.hour for r in waiting] == [T0 + dt.timedelta(hours=29)]
