"""N-gram validation, loading, folding and forecasting on hand-built series.

Phrases and counts below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phrasescope.functions.text import ngram_prefix
from phrasescope.operators import ngrams

LINES = "phrase string, year int, match_count bigint, volume_count bigint"


def test_validation_outcomes_and_load(spark):
    lines = spark.createDataFrame([
        ("of the", 2000, 10, 5), ("of the", 2000, 10, 5), ("of the", 2000, 10, 5),   # repeated line
        ("of the", 2001, 12, 20),                                                   # more volumes than matches
        ("of the", 2002, None, 3), ("of the", 2003, 4, None),                       # unreadable counts
        ("in the", 2000, 7, 2), ("in the", 2000, 9, 1), ("in the", 2000, 9, 3),     # same key, differing lines
    ], LINES)
    outcomes = {r["outcome"]: r["lines"] for r in ngrams.line_outcomes(lines).collect()}
    assert outcomes == {"ok": 4, "repeat": 2, "volumes_exceed_matches": 1, "null_count": 2}
    assert sum(outcomes.values()) == lines.count()
    loaded = {(r["phrase"], r["year"]): (r["match_count"], r["volume_count"], r["prefix"])
              for r in ngrams.load_ngrams(lines).collect()}
    assert loaded == {("of the", 2000): (10, 5, "of"), ("in the", 2000): (9, 3, "in")}
    assert ngrams.invalid_lines(lines).count() == 3


@pytest.mark.parametrize("phrase, prefix", [("of the", "of"), ("Of the", "of"), ('"the end', "other"),
                                            ("1st place", "other"), ("a b", "other"), ("éa x", "other"),
                                            ("THE end", "th")])
def test_prefix(spark, phrase, prefix):
    assert spark.range(1).select(ngram_prefix(F.lit(phrase)).alias("p")).first()["p"] == prefix


def test_folding_merges_case_and_tag_variants(spark):
    rows = [("of the", 2000, 5, 2), ("Of the", 2000, 3, 1), ("of_ADP the_DET", 2000, 2, 2), ("of the", 2001, 1, 1),
            ("of_adp the", 2000, 1, 1)]
    folded = {(r["folded"], r["year"]): (r["match_count"], r["variants"])
              for r in ngrams.folded_trend(spark.createDataFrame(rows, LINES)).collect()}
    assert folded == {("of the", 2000): (10, 3), ("of the", 2001): (1, 1), ("of_adp the", 2000): (1, 1)}


def test_line_forecast_example(spark):
    series = spark.createDataFrame([("p", 2000, 10, 1), ("p", 2001, 20, 1), ("p", 2002, 30, 1),
                                    ("single", 1990, 5, 1)], LINES)
    got = {(r["phrase"], r["year"]): r["forecast"] for r in ngrams.forecast_frequency(series, 10, 2).collect()}
    assert got == {("p", 2003): pytest.approx(40.0), ("p", 2004): pytest.approx(50.0)}


def test_line_forecast_zero_fill_window_and_clamp(spark):
    # years 1990..2005 with a gap; only 1996..2005 count, 2001 and 2002 count as zero
    counts = {y: 100 - 5 * (y - 1990) for y in range(1990, 2006) if y not in (2001, 2002)}
    rows = [("p", y, c, 1) for y, c in counts.items()]
    got = {r["year"]: r["forecast"] for r in ngrams.forecast_frequency(spark.createDataFrame(rows, LINES)).collect()}
    years = list(range(1996, 2006))
    xs = [counts.get(y, 0) for y in years]
    n = len(years)
    my, mx = sum(years) / n, sum(xs) / n
    b = sum((y - my) * (x - mx) for y, x in zip(years, xs)) / sum((y - my) ** 2 for y in years)
    a = mx - b * my
    assert got == {y: pytest.approx(max(0.0, a + b * y)) for y in range(2006, 2011)}
    assert min(got.values()) >= 0.0


def holt(xs, alpha=0.5, beta=0.3, h=5):
    level, trend = xs[0], xs[1] - xs[0]
    for x in xs[1:]:
        new_level = alpha * x + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return [max(0.0, level + j * trend) for j in range(1, h + 1)]


def test_smoothing_matches_direct_recursion(spark):
    series = {"p": {1990: 3, 1991: 8, 1993: 2, 1994: 11}, "q": {2000: 5, 2001: 1}, "r": {1950: 4}}
    rows = [(p, y, c, 1) for p, s in series.items() for y, c in s.items()]
    got = {}
    for r in ngrams.smoothed_forecast(spark.createDataFrame(rows, LINES)).collect():
        got.setdefault(r["phrase"], {})[r["year"]] = r["forecast"]
    assert set(got) == {"p", "q"}
    for p in ("p", "q"):
        s = series[p]
        xs = [s.get(y, 0) for y in range(min(s), max(s) + 1)]
        assert [got[p][max(s) + j] for j in range(1, 6)] == pytest.approx(holt(xs))


def test_series_reports(spark):
    rows = [("p", 2000, 4, 1), ("p", 2001, 8, 1), ("p", 2003, 8, 1), ("q", 2001, 2, 1)]
    df = spark.createDataFrame(rows, LINES)
    peak = {r["phrase"]: r for r in ngrams.peak_years(df).collect()}
    assert (peak["p"]["first_year"], peak["p"]["last_year"], peak["p"]["years"], peak["p"]["total"],
            peak["p"]["peak_year"], peak["p"]["peak_count"]) == (2000, 2003, 3, 20, 2001, 8)
    yoy = [(r["phrase"], r["year"], r["change"], r["ratio"]) for r in ngrams.year_over_year(df).collect()]
    assert yoy == [("p", 2001, 4, 2.0)]
    avg = {(r["phrase"], r["year"]): r["avg5"] for r in ngrams.moving_average(df).collect()}
    assert avg[("p", 2003)] == pytest.approx(20 / 5) and avg[("p", 2000)] == pytest.approx(4 / 5)
    share = {(r["phrase"], r["year"]): r["share"] for r in ngrams.relative_frequency(df).collect()}
    assert share[("p", 2001)] == pytest.approx(0.8) and share[("q", 2001)] == pytest.approx(0.2)


def test_prefix_reload_replaces_whole_splits_idempotently(spark):
    table = ngrams.load_ngrams(spark.createDataFrame(
        [("of the", 2000, 5, 1), ("of a", 2000, 3, 1), ("in the", 2000, 9, 2)], LINES))
    batch = ngrams.load_ngrams(spark.createDataFrame([("of the", 2000, 6, 2)], LINES))
    once = ngrams.merge_prefix_reload(table, batch)
    twice = ngrams.merge_prefix_reload(once, batch)
    expected = [("in the", 2000, 9, 2, "in"), ("of the", 2000, 6, 2, "of")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_trend_from_stored_splits_equals_trend_from_lines(spark, data_dir):
    import tempfile
    from phrasescope.plans import ngrams as ngram_plans
    folder = f"{data_dir}/sf0.001"
    table = tempfile.mkdtemp(prefix="ngrams-", dir="/tmp") + "/splits"
    ngram_plans.load_ngram_table(spark, folder, table, tempfile.mkdtemp(prefix="q-", dir="/tmp") + "/q")
    stored = sorted(ngram_plans.phrase_trend(spark, folder, table).collect())
    assert stored == sorted(ngram_plans.phrase_trend(spark, folder).collect()) and stored


def test_smoothing_over_long_gaps_matches_direct_recursion(spark):
    # made-up series: a gap of two centuries, a year far from the rest, adjacent years
    series = {"gap": {1800: 50, 2000: 7, 2001: 9}, "far": {1: 3, 2500: 4}, "near": {1999: 2, 2000: 5}}
    rows = [(p, y, c, 1) for p, s in series.items() for y, c in s.items()]
    got = {}
    for r in ngrams.smoothed_forecast(spark.createDataFrame(rows, LINES)).collect():
        got.setdefault(r["phrase"], {})[r["year"]] = r["forecast"]
    for p, s in series.items():
        xs = [s.get(y, 0) for y in range(min(s), max(s) + 1)]
        assert [got[p][max(s) + j] for j in range(1, 6)] == pytest.approx(holt(xs), rel=1e-9, abs=1e-9)
