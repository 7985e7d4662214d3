"""Catalog paging, flattening and date rules on small hand-built pages.

All pages, titles and identifiers below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from phrasescope.operators import catalog

T0 = dt.datetime(2016, 1, 1, 12, 0, 0)


def volume(vid, title="A Title", ids=("9780000000001",), cats=("History",), rating=4.0, published="1999"):
    info = {}
    if title is not None:
        info["title"] = title
    if ids is not None:
        info["industryIdentifiers"] = [{"type": "X", "identifier": i} for i in ids]
    if cats is not None:
        info["categories"] = list(cats)
    if rating is not None:
        info["averageRating"] = rating
    if published is not None:
        info["publishedDate"] = published
    return {"kind": "v", "id": vid, "volumeInfo": info}


BUILD = object()


def page(run_id, start, items=None, total=100, seconds=0, body=BUILD, phrase="of the"):
    if body is BUILD:
        doc = {"kind": "k", "totalItems": total}
        if items is not None:
            doc["items"] = items
        body = json.dumps(doc)
    return (run_id, phrase, start, T0 + dt.timedelta(seconds=seconds), body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, phrase string, start_index int, fetched_at timestamp, body string")


def test_status_classification(spark):
    rows = [page(1, 0, [volume("a")]), page(1, 40, None), page(1, 80, []),
            page(1, 120, body='{"error": {"code": 500, "message": "x"}}'),
            page(1, 160, body='{"totalItems": 5, "items": [{"id":'), page(1, 200, body=None),
            page(1, 240, body="[1, 2]"), page(1, 280, body="{}")]
    report, quarantine = catalog.parsed_pages(pages_df(spark, rows))
    got = {r["start_index"]: (r["status"], r["total_items"], r["n_items"]) for r in report.collect()}
    assert got == {0: ("results", 100, 1), 40: ("end", 100, 0), 80: ("end", 100, 0), 120: ("error", None, 0),
                   160: ("failed", None, 0), 200: ("failed", None, 0), 240: ("failed", None, 0),
                   280: ("failed", None, 0)}
    assert sorted(r["start_index"] for r in quarantine.collect()) == [120, 160, 200, 240, 280]


def test_members_of_other_types_and_text_after_the_document(spark):
    odd = volume("a")
    odd["volumeInfo"]["categories"] = "Text"
    good = json.dumps({"totalItems": 3, "items": [odd, volume("b")]})
    bodies = [good, good + " x", good + "]", good + good, json.dumps({"totalItems": 3, "items": [1, "x"]}),
              json.dumps({"totalItems": 3, "items": "none"}), f" {good} "]
    rows = pages_df(spark, [page(i, 0, body=body) for i, body in enumerate(bodies)])
    got = {r.run_id: (r.status, r.n_items) for r in catalog.parsed_pages(rows)[0].collect()}
    assert got == {0: ("results", 2), 1: ("failed", 0), 2: ("failed", 0), 3: ("failed", 0), 4: ("results", 2),
                   5: ("end", 0), 6: ("results", 2)}
    kept = {r.run_id: r.n_items for r in catalog.truncated_pages(rows).collect()}
    assert kept == {0: 2, 4: 2, 6: 2}
    first = catalog.explode_volumes(rows).where("run_id = 0 AND pos = 0").first()
    assert (first.volume_id, first.category) == ("a", None)


def test_truncation_stops_at_first_page_without_items(spark):
    rows = [page(1, 0, [volume("a")]), page(1, 40, None, seconds=1), page(1, 80, [volume("b")], seconds=2),
            # a retried page: same body, later fetch time
            page(1, 0, [volume("a")], seconds=5),
            # run 2 starts without items
            page(2, 0, None), page(2, 40, [volume("c")], seconds=1),
            # run 3: an error page inside the run, pages after it
            page(3, 0, [volume("d")]), page(3, 40, body='{"error": {"code": 503}}', seconds=1),
            page(3, 80, [volume("e")], seconds=2),
            # run 4: never reaches a page without items
            page(4, 0, [volume("f")]), page(4, 40, [volume("g")], seconds=1)]
    kept = catalog.truncated_pages(pages_df(spark, rows)).collect()
    assert sorted((r["run_id"], r["start_index"]) for r in kept) == [(1, 0), (3, 0), (4, 0), (4, 40)]
    first = [r for r in kept if r["run_id"] == 1][0]
    assert first["fetched_at"] == T0 and first["n_items"] == 1


def test_offsets_and_missing_pages(spark):
    rows = [page(1, 0, [volume("a")], total=0), page(2, 0, [volume("a")], total=40),
            page(3, 0, [volume("a")], total=41), page(4, 0, [volume("a")], total=130),
            page(4, 40, None, total=130), page(5, 40, [volume("a")], total=90)]
    df = pages_df(spark, rows)
    offsets = sorted((r["run_id"], r["start_index"]) for r in catalog.page_offsets(df).collect())
    assert offsets == [(2, 0), (3, 0), (3, 40), (4, 0), (4, 40), (4, 80), (4, 120)]
    missing = sorted((r["run_id"], r["start_index"], r["reason"]) for r in catalog.missing_pages(df).collect())
    assert missing == [(3, 40, "absent"), (4, 40, "no_items"), (4, 80, "absent"), (4, 120, "absent")]


def test_volume_fields_and_profiles(spark):
    items = [volume("full"),
             volume("unrated", rating=None),
             volume("undated", published=None),
             volume("isbn10_first", ids=("0123456789", "9780123456786"), cats=("Fiction", "History")),
             volume("empty_cats", cats=()),
             volume("no_title", title=None),
             volume("int_rating", rating=5),
             volume("bad_year", published="198?")]
    df = pages_df(spark, [page(1, 0, items), page(1, 40, None, seconds=1)])
    vols = {r["volume_id"]: r for r in catalog.explode_volumes(df).collect()}
    assert vols["isbn10_first"]["identifier"] == "0123456789"
    assert vols["isbn10_first"]["category"] == "Fiction"
    assert vols["empty_cats"]["category"] is None
    assert vols["int_rating"]["rating"] == 5.0
    assert [vols[k]["pos"] for k in ("full", "unrated", "bad_year")] == [0, 1, 7]
    volumes = catalog.explode_volumes(df)

    def positions(d):
        return sorted(r["pos"] for r in d.collect())

    assert positions(catalog.rated_books(volumes)) == [0, 2, 3, 6, 7]
    assert positions(catalog.dated_books(volumes)) == [0, 1, 3, 6]
    assert positions(catalog.rated_dated_books(volumes)) == [0, 3, 6]
    reasons = {r["pos"]: r["reason"] for r in catalog.reject_reasons(volumes).collect()}
    assert reasons == {0: "kept", 1: "no_rating", 2: "no_date", 3: "kept", 4: "no_category", 5: "no_title",
                       6: "kept", 7: "bad_year"}


def test_date_repair(spark):
    cases = {
        "1999": (True, 1999, 1990, "1999-07-01", dt.date(1999, 7, 1)),
        "2004-03": (True, 2004, 2000, "2004-03-15", dt.date(2004, 3, 15)),
        "2006-12-11": (True, 2006, 2000, "2006-12-11", dt.date(2006, 12, 11)),
        "1983*": (True, 1983, 1980, "1983*-07-01", None),
        "c1975": (True, 1975, 1970, "c1975-07-01", None),
        "2005-3": (True, 2005, 2000, "2005-3-07-01", None),
        "1990-1995": (True, 1990, 1990, "1990-1995-15", None),
        "2015-02-30": (True, 2015, 2010, "2015-02-30", None),
        "1999-13-01": (True, 1999, 1990, "1999-13-01", None),
        "[1975?]": (True, 1975, 1970, "[1975?]-07-01", None),
        "198?": (False, None, None, None, None),
        "": (False, None, None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "published string")
    got = {r["published"]: r for r in catalog.repair_dates(df).collect()}
    for text, (kept, year, decade, date_text, date) in cases.items():
        r = got[text]
        assert (r["kept"], r["year"], r["decade"], r["date_text"], r["date"]) == (kept, year, decade, date_text, date), text
        expected_dt = dt.datetime.combine(date, dt.time(12)) if date else None
        assert r["datetime"] == expected_dt


def test_spelling_variants(spark):
    df = spark.createDataFrame([("History",), ("History",), ("HISTORY",), ("History ",), ("Fiction",), (None,)],
                               "category string")
    rows = catalog.category_spelling_variants(df).collect()
    assert [(r["folded"], r["spellings"], r["volumes"], r["main"]) for r in rows] == [("history", 3, 4, "History")]


def test_offsets_across_generation_blocks(spark):
    # a made-up run announcing more results than one generation block holds
    total = 40 * 100_000 * 2 + 41
    df = pages_df(spark, [page(9, 0, [volume("a")], total=total)])
    offsets = catalog.page_offsets(df)
    expected = -(-total // 40)
    stats = offsets.agg(F.count("*").alias("n"), F.countDistinct("start_index").alias("d"),
                        F.min("start_index").alias("lo"), F.max("start_index").alias("hi")).first()
    assert (stats["n"], stats["d"], stats["lo"], stats["hi"]) == (expected, expected, 0, (expected - 1) * 40)
