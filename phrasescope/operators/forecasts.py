"""Choosing a forecast model for each phrase by how well it would have done lately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.operators.ngrams import forecast_frequency, smoothed_forecast

#: In order of preference when their errors are about equal.
MODELS = ["last", "line", "smoothed"]
TOLERANCE = 0.001


def continuations(series: DataFrame, horizon: int = 5) -> DataFrame:
    """phrase, year, forecast, model: every series continued by each model; model is its place in MODELS.

    ``last`` repeats the value of the last year. The others give nothing for a series of one year."""
    last = series.groupBy("phrase").agg(F.max("year").alias("end"), F.max_by("match_count", "year").cast("double").alias("forecast"))
    repeated = last.select("phrase", F.explode(F.sequence(F.col("end") + 1, F.col("end") + horizon)).alias("year"), "forecast")
    models = [repeated, forecast_frequency(series, horizon=horizon), smoothed_forecast(series, horizon=horizon)]
    first, *others = (m.select("phrase", "year", "forecast", F.lit(i).alias("model")) for i, m in enumerate(models))
    for other in others:
        first = first.unionByName(other)
    return first


def tested_models(series: DataFrame, years: int = 5) -> DataFrame:
    """phrase, model, error: the model that would have predicted the last ``years`` years best, by mean absolute error.

    The models continue the series without those years. Years without a row count 0, also where the shortened series
    ends. At least two years must be left of a series; shorter ones are absent."""
    spans = series.groupBy("phrase").agg(F.min("year").alias("first"), F.max("year").alias("last")).where(
        F.col("last") - F.col("first") > years)
    end = F.col("last") - years
    known = series.join(spans, "phrase").where(F.col("year") <= end).select("phrase", "year", "match_count")
    closed = known.unionByName(spans.select("phrase", end.alias("year"), F.lit(0).cast("long").alias("match_count")))
    shortened = closed.groupBy("phrase", "year").agg(F.sum("match_count").alias("match_count"))
    actual = F.coalesce("match_count", F.lit(0))
    errors = (continuations(shortened, years).join(series.select("phrase", "year", "match_count"), ["phrase", "year"], "left")
              .groupBy("phrase", "model").agg(F.avg(F.abs(F.col("forecast") - actual)).alias("error")))
    ranked = errors.groupBy("phrase").agg(
        F.min("error").alias("least"), F.sort_array(F.collect_list(F.struct("model", "error"))).alias("errors"))
    best = F.get(F.filter("errors", lambda e: e["error"] < F.col("least") + TOLERANCE), 0)
    return ranked.select("phrase", best.alias("best")).select("phrase", "best.model", "best.error")


def best_model_forecast(series: DataFrame) -> DataFrame:
    """Each phrase's next five years by the model that tested_models picks; ``last``, with no error, where none was tested."""
    chosen = tested_models(series).withColumnRenamed("model", "chosen")
    names = F.array(*(F.lit(m) for m in MODELS))
    return (continuations(series).join(chosen, "phrase", "left").where(F.col("model") == F.coalesce("chosen", F.lit(0)))
            .select("phrase", "year", F.get(names, F.col("model")).alias("model"), "error", "forecast"))
