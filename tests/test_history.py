"""Comparing searches with earlier ones, choosing forecast models and publishing releases, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from phrasescope.operators import forecasts, history
from phrasescope.plans.releases import release_result_tables
from phrasescope.sinks.releases import current_release, publish_release
from phrasescope.sources import tables

START = dt.datetime(2016, 1, 1)


def test_row_before_and_totals_equal_a_plain_scan(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["hot"] * 8 + ["a", None]), START + dt.timedelta(hours=draw.randrange(200)), i) for i in range(400)]
    frame = spark.createDataFrame(rows, "key string, at timestamp, n long")
    found = {r.n: r.previous for r in history.with_previous(frame, "key", ["at", "n"], "n").collect()}
    expected, last = {}, {}
    for key, _, n in sorted(rows, key=lambda r: r[1:]):
        expected[n], last[key] = last.get(key), n
    assert found == expected
    keyed = [r for r in rows if r[0]]
    moments = [(draw.choice(["hot", "a", "none"]), START + dt.timedelta(hours=draw.randrange(-5, 220))) for _ in range(60)]
    totals = history.totals_at(spark.createDataFrame(keyed, frame.schema), spark.createDataFrame(
        moments, "key string, at timestamp"), "key", "at").collect()
    assert {(r.key, r.at): r.n for r in totals} == {
        m: sum(n for key, at, n in keyed if key == m[0] and at <= m[1]) for m in moments}
    assert len(totals) == len(set(moments))


def continued(series: list[float], model: str) -> list[float]:
    if model == "last" or len(series) < 2:
        return [series[-1]] * 5
    if model == "line":
        ys = series[-10:]
        mx, my = (len(ys) - 1) / 2, sum(ys) / len(ys)
        slope = sum((x - mx) * (y - my) for x, y in enumerate(ys)) / sum((x - mx) ** 2 for x in range(len(ys)))
        return [max(0.0, my + slope * (len(ys) - 1 + j - mx)) for j in range(1, 6)]
    level, trend = series[0], series[1] - series[0]
    for x in series[1:]:
        new = 0.5 * x + 0.5 * (level + trend)
        level, trend = new, 0.3 * (new - level) + 0.7 * trend
    return [max(0.0, level + j * trend) for j in range(1, 6)]


def test_best_model_equals_a_plain_search(spark):
    draw = random.Random(6)
    counts = {"one": {2000: 7}, "six": {y: y - 1990 for y in range(2000, 2006)}, "gap": {1990: 5, 2000: 9},
              "line": {y: 10 * (y - 1980) for y in range(1981, 2001)}, "flat": {y: 4 for y in range(1990, 2001)}}
    for i in range(40):
        counts[f"p{i}"] = {y: draw.randrange(1, 60) + i * (y - 1980) for y in range(1980, 2004) if draw.random() < 0.7}
    rows = [(p, y, n) for p, years in counts.items() for y, n in years.items()]
    found = forecasts.best_model_forecast(spark.createDataFrame(rows, "phrase string, year int, match_count long")).collect()
    by_phrase = {}
    for r in sorted(found, key=lambda r: r.year):
        by_phrase.setdefault(r.phrase, []).append(r)
    assert by_phrase.keys() == counts.keys()
    for phrase, years in counts.items():
        series = [float(years.get(y, 0)) for y in range(min(years), max(years) + 1)]
        model, error = "last", None
        if len(series) >= 7:
            errors = {m: sum(abs(a - b) for a, b in zip(continued(series[:-5], m), series[-5:])) / 5 for m in forecasts.MODELS}
            model = next(m for m in forecasts.MODELS if errors[m] < min(errors.values()) + 0.001)
            error = pytest.approx(errors[model], abs=1e-6)
        got = by_phrase[phrase]
        assert [r.year for r in got] == list(range(max(years) + 1, max(years) + 6))
        assert {r.model for r in got} == {model}
        assert all(r.error == error for r in got)
        assert [r.forecast for r in got] == pytest.approx(continued(series, model), abs=1e-6)


def test_a_failed_release_leaves_the_earlier_one_in_force(spark, scratch):
    path = f"{scratch}/shared/release-test"
    assert current_release(spark, path) is None
    first = publish_release(spark, {"a": spark.range(3), "b": spark.range(0)}, path)
    assert current_release(spark, path) == (1, first)
    broken = spark.range(1).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up for the test"):
        publish_release(spark, {"a": spark.range(5), "b": broken}, path)
    assert current_release(spark, path) == (1, first)
    second = publish_release(spark, {"a": spark.range(5), "b": spark.range(1)}, path)
    assert current_release(spark, path) == (2, second)
    assert [spark.read.parquet(f"{folder}/a").count() for folder in (first, second)] == [3, 5]


def test_release_decodes_the_search_log_once(spark, tmp_path, monkeypatch):
    at, read, log = dt.datetime(2016, 5, 1, 12), [], tables.search_log
    item = {"id": "v", "volumeInfo": {"title": "t", "averageRating": 4, "categories": ["Maps"], "publishedDate": "1999",
                                      "industryIdentifiers": [{"identifier": "9780306406157"}]}}
    event = json.dumps({"query": "of the", "category": "Maps", "rating": 3, "timestamp": "2016-05-01 12:00"})
    for name, rows, ddl in (
            ("catalog_pages", [(1, "of the", 0, at, json.dumps({"totalItems": 1, "items": [item]}))],
             "run_id long, phrase string, start_index int, fetched_at timestamp, body string"),
            ("review_lookups", [], "book_id long, fetched_at timestamp, record struct<title: string, isbn: string, isbn13: string, "
                                   "average_rating: string, language_code: string>"),
            ("ngram_lines", [("of the", 1999, 10, 2)], "phrase string, year int, match_count long, volume_count long"),
            ("search_log", [(1, "i", "d", at, event), (2, "i", "e", at, "{")],
             "seq_no long, index_name string, doc_id string, indexed_at timestamp, source string")):
        spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(tables, "search_log", lambda *where: read.append(where) or log(*where))
    released = {r.table_name: r.rows for r in release_result_tables(spark, str(tmp_path), str(tmp_path / "releases")).collect()}
    assert len(read) == 1
    assert len(released) == 7 and {n for t, n in released.items() if t != "phrase_report"} == {1}
