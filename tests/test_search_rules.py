"""Index-state rebuild and search reports on a hand-built write log.

Queries, categories and ids below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from phrasescope.operators import search

LOG = "seq_no bigint, index_name string, doc_id string, indexed_at timestamp, source string"
T = dt.datetime(2016, 3, 1, 10, 0, 0)


def doc(query, category, rating, minute):
    rating_text = rating if isinstance(rating, str) else ("null" if rating is None else repr(rating))
    cat = "null" if category is None else f'"{category}"'
    return f'{{"query": "{query}", "category": {cat}, "rating": {rating_text}, "timestamp": "{minute}"}}'


def test_current_documents_and_reports(spark):
    rows = [
        (1, "i1", "d1", T, doc("of the", "History", 4.0, "2016-03-01 10:00")),
        # same millisecond id, written later: replaces d1
        (2, "i1", "d1", T + dt.timedelta(seconds=1), doc("in the", "Fiction", 3.0, "2016-03-01 10:00")),
        # a truncated text: rejected, replaces nothing
        (3, "i1", "d1", T + dt.timedelta(seconds=2), '{"query": "to the", "cat'),
        (4, "i1", "d2", T, doc("of the", "History", '"4.5"', "2016-03-01 10:00")),
        (5, "i1", "d3", T, doc("of the", None, None, "2016-03-01 10:05")),
        (6, "i1", "d4", T, doc("of the", "History", 2.0, "not a minute")),
        # a re-sent identical document
        (7, "i2", "d5", T, doc("Of The", "History", 1.0, "2016-03-02 23:59")),
        (8, "i2", "d5", T + dt.timedelta(hours=40), doc("Of The", "History", 1.0, "2016-03-02 23:59")),
    ]
    log = spark.createDataFrame(rows, LOG)
    current = {(r["index_name"], r["doc_id"]): r for r in search.current_documents(log).collect()}
    assert current[("i1", "d1")]["query"] == "in the" and current[("i1", "d1")]["writes"] == 2
    assert current[("i1", "d2")]["rating"] == 4.5
    assert current[("i1", "d3")]["category"] is None and current[("i1", "d3")]["rating"] is None
    assert current[("i1", "d4")]["minute"] is None
    assert current[("i2", "d5")]["seq_no"] == 8
    popular = [(r["query"], r["searches"], r["rank"]) for r in search.popular_queries(search.current_documents(log)).collect()]
    assert popular == [("of the", 2, 1), ("Of The", 1, 2), ("in the", 1, 3)]
    lost = {r["index_name"]: (r["writes"], r["rejected"], r["current"], r["lost"])
            for r in search.lost_documents(log).collect()}
    assert lost == {"i1": (6, 1, 4, 1), "i2": (2, 0, 1, 0)}
    late = {r["day"]: (r["writes"], r["late_1h"], r["late_24h"]) for r in search.late_writes_by_day(log).collect()}
    assert late == {dt.date(2016, 3, 1): (4, 0, 0), dt.date(2016, 3, 2): (2, 1, 0)}
    history = {(r["hour"], r["query"], r["category"]): (r["documents"], r["rating"])
               for r in search.hourly_rating_history(search.current_documents(log)).collect()}
    assert history[(dt.datetime(2016, 3, 1, 10), "of the", "History")] == (1, 4.5)
    assert history[(dt.datetime(2016, 3, 1, 10), "of the", None)] == (1, None)


def test_minute_parsing_is_time_zone_independent(spark):
    log = spark.createDataFrame([(1, "i", "d", T, doc("q", "c", 1.0, "2016-03-01 23:30"))], LOG)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = search.event_store_rows(search.current_documents(log)).first()
        assert (row["timestamp"], row["day"]) == ("2016-03-01 23:30", "20160301")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = search.hourly_rating_history(search.current_documents(log)).selectExpr("unix_seconds(hour) AS s").first()
        assert hour["s"] == int(dt.datetime(2016, 3, 1, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["ts"].replace(tzinfo=None) is not None


def test_event_store_reports(spark):
    events = spark.createDataFrame(
        [("a", "q1", "c1", 4.0, dt.datetime(2016, 1, 1, 10, 5)), ("b", "q1", "c2", 2.0, dt.datetime(2016, 1, 1, 10, 5)),
         ("c", "q1", "c1", 3.0, dt.datetime(2016, 1, 1, 11, 0)), ("d", "q2", "c1", 5.0, dt.datetime(2016, 1, 1, 10, 7))],
        "event_id string, query string, category string, rating double, ts timestamp")
    top = [(r["query"], r["searches"], r["rank"]) for r in search.popular_queries_from_events(events).collect()]
    assert top == [("q1", 2, 1), ("q2", 1, 2)]
    hist = {(r["start"], r["query"], r["category"]): (r["events"], r["rating"])
            for r in search.rating_history_from_events(events).collect()}
    assert hist[(dt.datetime(2016, 1, 1, 10), "q1", "c1")] == (1, 4.0)
    assert len(hist) == 4


def test_union_page_results_fills_missing_columns(spark):
    from phrasescope.operators.catalog import union_page_results
    a = spark.createDataFrame([(1, "x")], "run_id bigint, title string")
    b = spark.createDataFrame([(2, 4.5)], "run_id bigint, rating double")
    rows = sorted(union_page_results(a, b).collect(), key=lambda r: r["run_id"])
    assert [tuple(r) for r in rows] == [(1, "x", None), (2, None, 4.5)]


def test_text_after_a_document_and_small_numbers(spark):
    minute = "2016-03-01 10:00"
    rows = [(1, "i", "a", T, doc("of the", None, 3.5, minute) + " x"), (2, "i", "b", T, doc("of the", None, 0.00001, minute)),
            (3, "i", "c", T, doc("of the", None, 12345678.5, minute))]
    found = {r.doc_id: r.rating for r in search.current_documents(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {"b": 0.00001, "c": 12345678.5}
