"""Blend, review and report rules on small hand-built rows.

All books, identifiers and ratings below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from phrasescope.operators import ratings, reports, reviews

BOOKS = "run_id bigint, phrase string, pos int, title string, isbn13 string, category string, rating double"
REVIEWS = "isbn13 string, rating double"


@pytest.mark.parametrize("catalog_ratings, review_ratings, expected", [
    ([4.0], [3.0], 3.5),
    ([4.0], [], 4.0),
    ([4.0], [0.0], 4.0),
    ([4.0], [None], 4.0),
    ([4.0], [3.5], 3.75),
    ([4.0], [2.0, 0.0], 3.5),
    ([4.0, 2.0], [5.0], 4.0),
    ([4.0], [float("nan")], 4.0),
    ([4.0], [-1.0], 4.0),
])
def test_blend_cases(spark, catalog_ratings, review_ratings, expected):
    books = spark.createDataFrame([(1, "p", i, "T", "978X", "C", r) for i, r in enumerate(catalog_ratings)], BOOKS)
    revs = spark.createDataFrame([("978X", r) for r in review_ratings], REVIEWS)
    got = ratings.blend_ratings(books, revs).collect()
    assert len(got) == 1 and got[0]["rating"] == pytest.approx(expected)


def test_blend_equals_fan_out_average(spark):
    """The closed-form blend equals averaging the joined rows one by one."""
    books = spark.createDataFrame(
        [(1, "p", i, f"T{i % 3}", f"97{i % 4}", "C", 1.0 + i % 5) for i in range(40)], BOOKS)
    revs = spark.createDataFrame([(f"97{i % 5}", [0.0, 2.5, None, 4.0][i % 4]) for i in range(30)], REVIEWS)
    joined = ratings.books_with_reviews(books, revs)
    blended = F.when((F.col("review_rating") > 0), (F.col("rating") + F.col("review_rating")) / 2) \
        .otherwise(F.col("rating"))
    brute = {(r["title"], r["isbn13"]): r["m"] for r in joined.groupBy("title", "isbn13")
             .agg(F.avg(blended).alias("m")).collect()}
    fast = {(r["title"], r["isbn13"]): r["rating"] for r in ratings.blend_ratings(books, revs).collect()}
    assert brute.keys() == fast.keys()
    for k in brute:
        assert fast[k] == pytest.approx(brute[k])


def test_books_with_reviews_fan_out_and_flags(spark):
    books = spark.createDataFrame([(1, "p", 0, "A", "978A", "C", 4.0), (1, "p", 1, "B", "978B", "C", 3.0),
                                   (1, "p", 2, "C", "978c", "C", 3.0)], BOOKS)
    revs = spark.createDataFrame([("978A", 5.0), ("978A", 5.0), ("978C", 2.0), (None, 1.0)], REVIEWS)
    rows = ratings.books_with_reviews(books, revs).collect()
    assert sorted((r["pos"], r["matched"]) for r in rows) == [(0, True), (0, True), (1, False), (2, False)]


def test_english_reviews_filter_and_rating_text(spark):
    record = "struct<title: string, isbn: string, isbn13: string, average_rating: string, language_code: string>"
    rows = [(1, dt.datetime(2016, 1, 1), ("T1", "0123456789", "9780123456786", "4.10", "eng")),
            (2, dt.datetime(2016, 1, 1), ("T2", "012345678X", "978", "", "eng")),
            (3, dt.datetime(2016, 1, 1), ("T3", "1", "2", "4.0", "en-US")),
            (4, dt.datetime(2016, 1, 1), ("T4", "1", "2", "4.0", "eng ")),
            (5, dt.datetime(2016, 1, 1), ("T5", "1", "2", "4.0", None)),
            (6, dt.datetime(2016, 1, 1), None),
            (7, dt.datetime(2016, 1, 1), ("T7", " 1", "2 ", "NaN", "eng"))]
    lookups = spark.createDataFrame(rows, f"book_id bigint, fetched_at timestamp, record {record}")
    got = {r["book_id"]: r for r in reviews.english_reviews(lookups).collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[1]["rating"] == 4.1 and got[1]["isbn10"] == "0123456789"
    assert got[2]["rating"] is None and got[2]["isbn10"] == "012345678X"
    assert got[7]["rating"] is None and got[7]["isbn10"] == " 1" and got[7]["isbn13"] == "2 "


def test_current_reviews_newest_wins_and_merge_is_idempotent(spark):
    record = "struct<title: string, isbn: string, isbn13: string, average_rating: string, language_code: string>"
    t = dt.datetime(2016, 1, 1)
    rows = [(1, t, ("T", "1", "2", "3.00", "eng")), (1, t + dt.timedelta(days=1), ("T", "1", "2", "3.50", "fre")),
            (1, t + dt.timedelta(days=2), None), (2, t, None)]
    lookups = spark.createDataFrame(rows, f"book_id bigint, fetched_at timestamp, record {record}")
    current = reviews.current_reviews(lookups)
    assert [(r["book_id"], r["rating"], r["language_code"]) for r in current.collect()] == [(1, 3.5, "fre")]
    again = reviews.merge_current_reviews(current, lookups)
    assert sorted(again.collect()) == sorted(current.collect())
    halves = reviews.merge_current_reviews(reviews.current_reviews(lookups.where("book_id = 1 and fetched_at = "
                                                                                "timestamp'2016-01-02 00:00:00'")),
                                           lookups.where("fetched_at < timestamp'2016-01-02 00:00:00'"))
    assert sorted(halves.collect()) == sorted(current.collect())


def test_rating_changes_compare_text(spark):
    record = "struct<title: string, isbn: string, isbn13: string, average_rating: string, language_code: string>"
    t = dt.datetime(2016, 1, 1)
    rows = [(1, t, ("T", "1", "2", "4.10", "eng")), (1, t + dt.timedelta(1), ("T", "1", "2", "4.1", "eng")),
            (2, t, ("T", "1", "2", "4.0", "eng")), (2, t + dt.timedelta(1), ("T", "1", "2", "4.0", "eng")),
            (3, t, ("T", "1", "2", None, "eng")), (3, t + dt.timedelta(1), ("T", "1", "2", "3.0", "eng"))]
    lookups = spark.createDataFrame(rows, f"book_id bigint, fetched_at timestamp, record {record}")
    got = {r["book_id"]: r for r in reviews.rating_changes(lookups).collect()}
    assert sorted(got) == [1, 3]
    assert (got[1]["first_rating"], got[1]["last_rating"], got[1]["distinct_ratings"]) == ("4.10", "4.1", 2)
    assert (got[3]["first_rating"], got[3]["last_rating"]) == (None, "3.0")


def test_top_k_ties_and_stability_under_repartitioning(spark):
    dated = spark.createDataFrame(
        [(1, "p", i, f"cat_{i % 13}", 1990 + (i % 3) * 10) for i in range(60)] +
        [(2, "q", i, "Zed" if i % 2 else "zed", 2000) for i in range(4)],
        "run_id bigint, phrase string, pos int, category string, decade int")
    top = reports.top_categories(dated).collect()
    again = reports.top_categories(dated.repartition(7, "pos")).collect()
    assert sorted(top) == sorted(again)
    run1 = sorted((r["rank"], r["category"], r["total"]) for r in top if r["run_id"] == 1)
    # cat_0..cat_7 hold 5 rows each, the rest 4: ties go by category text
    assert [c for _, c, _ in run1] == ["cat_0", "cat_1", "cat_2", "cat_3", "cat_4", "cat_5", "cat_6",
                                        "cat_7", "cat_10", "cat_11"]
    # two rows each: binary text order puts upper case first
    run2 = sorted((r["rank"], r["category"]) for r in top if r["run_id"] == 2)
    assert run2 == [(1, "Zed"), (2, "zed")]


def test_review_table_merge_in_batches_equals_one_merge(spark):
    from phrasescope.plans.reviews import merge_into_review_table
    record = "struct<title: string, isbn: string, isbn13: string, average_rating: string, language_code: string>"
    t = dt.datetime(2016, 1, 1)
    rows = [(i % 5, t + dt.timedelta(hours=i), (f"T{i}", "1", "2", f"{i}.00", "eng") if i % 4 else None)
            for i in range(20)]
    lookups = spark.createDataFrame(rows, f"book_id bigint, fetched_at timestamp, record {record}")
    spark.sql("DROP TABLE IF EXISTS t_reviews_once")
    spark.sql("DROP TABLE IF EXISTS t_reviews_batched")
    once = sorted(merge_into_review_table(spark, lookups, "t_reviews_once").collect())
    merge_into_review_table(spark, lookups.where("fetched_at >= timestamp'2016-01-01 10:00:00'"), "t_reviews_batched")
    merge_into_review_table(spark, lookups.where("fetched_at < timestamp'2016-01-01 10:00:00'"), "t_reviews_batched")
    again = merge_into_review_table(spark, lookups, "t_reviews_batched")
    assert sorted(again.collect()) == once


def test_sort_ordinals_with_a_run_spread_over_many_partitions(spark):
    rows = [(1 if i < 500 else 2, "p", f"T{i % 37}", f"97{i % 11}", f"cat_{i % 3}", float(i % 9) / 2)
            for i in range(600)]
    blended = spark.createDataFrame(rows, "run_id bigint, phrase string, title string, isbn13 string, "
                                          "category string, rating double").dropDuplicates(
        ["run_id", "title", "isbn13", "category"])
    got = ratings.sort_by_category_rating(blended, partitions=16).collect()
    for run in (1, 2):
        mine = sorted((r["ordinal"], r["category"], -r["rating"], r["isbn13"], r["title"]) for r in got
                      if r["run_id"] == run)
        assert [o for o, *_ in mine] == list(range(1, len(mine) + 1))
        assert [tuple(m[1:]) for m in mine] == sorted(tuple(m[1:]) for m in mine)
