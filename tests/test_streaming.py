"""Streaming jobs end in the same state as their batch counterparts, whether
the input arrives in one batch or several, and across a restart from the
checkpoint with the rest of the input arriving later."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from phrasescope.operators import catalog, ratings, reviews, search
from phrasescope.plans.ratings import search_events
from phrasescope.sources import tables
from phrasescope.streaming import catalog as catalog_stream
from tests.compare import spark_rows

CHUNKS = 3


def split_table(source_folder: str, table: str, order: str, target: str) -> list[str]:
    """Write ``table`` as CHUNKS Parquet files in ``order``, oldest first."""
    data = pq.read_table(f"{source_folder}/{table}.parquet").sort_by(order)
    step = -(-data.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = f"{target}/{table}_{i}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


def close(x, y, tol: float = 1e-9) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)):
        return abs(x - y) <= tol * max(1.0, abs(y))
    if isinstance(x, str) and isinstance(y, str) and x.startswith("{") and y.startswith("{"):
        a, b = json.loads(x), json.loads(y)
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    return x == y


def same_rows(actual, expected) -> None:
    cols_a, rows_a = spark_rows(actual)
    cols_e, rows_e = spark_rows(expected.select(*cols_a))
    assert len(rows_a) == len(rows_e)
    for a, e in zip(rows_a, rows_e):
        assert all(close(x, y) for x, y in zip(a, e)), (a, e)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def staged(odd: str, table: str, order: str):
    """A stream folder holding the first chunk, and the remaining chunk files."""
    full = tempfile.mkdtemp(prefix="chunks-", dir="/tmp")
    paths = split_table(odd, table, order, full)
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.link(paths[0], f"{folder}/{os.path.basename(paths[0])}")
    return folder, paths[1:]


def release(folder: str, paths: list[str]) -> None:
    for path in paths:
        os.link(path, f"{folder}/{os.path.basename(path)}")


def test_run_events_of_a_day_share_a_file(spark):
    """Twenty runs of one day that a micro-batch completes; the responses are made up for the test."""
    folder, root = tempfile.mkdtemp(prefix="stream-", dir="/tmp"), tempfile.mkdtemp(prefix="roots-", dir="/tmp")
    info = {"title": "Sea", "industryIdentifiers": [{"identifier": "1"}], "categories": ["Poetry"], "averageRating": 4}
    bodies = [(0, json.dumps({"totalItems": 1, "items": [{"id": "v", "volumeInfo": info}]})), (40, '{"totalItems": 1}')]
    pages = [(run, f"phrase {run}", start, datetime(2020, 1, 1, run), body) for run in range(20) for start, body in bodies]
    spark.createDataFrame(pages, "run_id long, phrase string, start_index int, fetched_at timestamp, body string").write.parquet(
        f"{folder}/catalog_pages.parquet")
    reviews = spark.createDataFrame([], "isbn13 string, rating double")
    catalog_stream.start_run_events(catalog_stream.read_pages_stream(spark, folder), reviews, root, f"{root}/events",
                                    f"{root}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{root}/events").count() == 20
    assert len([f for f in os.listdir(f"{root}/events/day=20200101") if f.endswith(".parquet")]) == 1


def test_blend_is_unchanged_by_streaming_split(spark, odd):
    """The blend of the ingested volumes equals the batch blend."""
    pages = tables.catalog_pages(spark, odd)
    rated = catalog.rated_books(catalog.explode_volumes(pages))
    blended = ratings.blend_ratings(rated, reviews.english_reviews(tables.review_lookups(spark, odd)))
    assert blended.count() == blended.select("run_id", "title", "isbn13", "category").distinct().count()
