"""Properties of the blend and the date repair over generated inputs.

Identifiers and ratings are generated for the tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phrasescope.functions.dates import repaired_date_text
from phrasescope.operators import ratings

BOOKS = "run_id bigint, phrase string, pos int, title string, isbn13 string, category string, rating double"
REVIEWS = "isbn13 string, rating double"
RATING = st.sampled_from([1.0, 1.5, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0])
REVIEW = st.one_of(st.none(), st.sampled_from([0.0, -1.0, 1.0, 2.25, 3.88, 4.5, 5.0]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(books=st.lists(st.tuples(st.integers(0, 3), RATING), min_size=1, max_size=12),
       reviews=st.lists(st.tuples(st.integers(0, 5), REVIEW), max_size=15),
       parts=st.integers(1, 5))
def test_blend_bounds_and_partition_independence(spark, books, reviews, parts):
    book_df = spark.createDataFrame([(1, "p", i, "T", f"97{k}", "C", r) for i, (k, r) in enumerate(books)], BOOKS)
    review_df = spark.createDataFrame([(f"97{k}", r) for k, r in reviews], REVIEWS)
    base = {(r["isbn13"]): r["rating"] for r in ratings.blend_ratings(book_df, review_df).collect()}
    spread = {(r["isbn13"]): r["rating"] for r in ratings.blend_ratings(
        book_df.repartition(parts), review_df.repartition(parts + 1)).collect()}
    assert base.keys() == spread.keys()
    for key, value in base.items():
        assert abs(value - spread[key]) <= 1e-9 * abs(value)
        inputs = [r for k, r in books if f"97{k}" == key]
        inputs += [r for k, r in reviews if f"97{k}" == key and r is not None and r > 0]
        assert min(inputs) - 1e-9 <= value <= max(inputs) + 1e-9


@SETTINGS
@given(texts=st.lists(st.one_of(
    st.integers(1000, 2100).map(str),
    st.tuples(st.integers(1000, 2100), st.integers(1, 12)).map(lambda t: f"{t[0]}-{t[1]:02d}"),
    st.tuples(st.integers(1000, 2100), st.integers(1, 12), st.integers(1, 28)).map(
        lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}")), min_size=1, max_size=20))
def test_date_repair_is_idempotent_on_well_formed_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "published string")
    once = df.select(repaired_date_text(F.col("published")).alias("d"))
    twice = once.select(repaired_date_text(F.col("d")).alias("d"))
    assert [r["d"] for r in once.collect()] == [r["d"] for r in twice.collect()]
    assert all(len(r["d"]) == 10 for r in once.collect())
