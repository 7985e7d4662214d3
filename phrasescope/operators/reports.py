"""Category and decade counts of dated books, and per-run top-ten reports.

Top-k per run uses ``row_number() <= k`` over a window; Spark plans it with a
window group limit that keeps only k rows per run on the map side, so the
shuffle carries at most k rows per run and partition whatever the run size.
Ties are broken by category text (binary order), then decade, so the
reports are stable under repartitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def count_by_category(dated: DataFrame) -> DataFrame:
    """Dated-book rows per run and exact category text."""
    return dated.groupBy("run_id", "phrase", "category").agg(F.count(F.lit(1)).alias("total"))


def count_by_decade_category(dated: DataFrame) -> DataFrame:
    """Dated-book rows per run, decade and category."""
    return (dated.groupBy("run_id", "phrase", "decade", "category")
            .agg(F.count(F.lit(1)).alias("total")))


def _top_per_run(counts: DataFrame, order: list, k: int) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_decade_categories(dated: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest (decade, category) cells per run, reported without the decade."""
    ranked = _top_per_run(count_by_decade_category(dated),
                          [F.col("total").desc(), F.col("category").asc(), F.col("decade").asc()], k)
    return ranked.select("run_id", "rank", "phrase", "total", "category")


def top_categories(dated: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k categories with the most dated books per run."""
    ranked = _top_per_run(count_by_category(dated), [F.col("total").desc(), F.col("category").asc()], k)
    return ranked.select("run_id", "rank", "phrase", "total", "category")


def books_in_top_categories(dated: DataFrame, top: DataFrame) -> DataFrame:
    """Dated books whose category is in their run's top list, with its total.

    ``top`` has at most k rows per run, so this inner join's small side is
    bounded by k times the number of runs."""
    return (dated.join(top.select("run_id", "category", "total"), ["run_id", "category"])
            .select("run_id", "category", "phrase", "pos", "isbn", "date", "title", "year", "decade",
                    "datetime", "total"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows, for a quick look."""
    return df.limit(n)


def category_mix_by_decade(dated: DataFrame) -> DataFrame:
    """Per catalog phrase, publication decade and category: dated books over
    all runs of the phrase and their share of the phrase's books in that
    decade.  The decade totals are one row per (phrase, decade)."""
    cells = dated.groupBy("phrase", "decade", "category").agg(F.count(F.lit(1)).alias("books"))
    totals = cells.groupBy("phrase", "decade").agg(F.sum("books").alias("decade_books"))
    return (cells.join(totals, ["phrase", "decade"])
            .select("phrase", "decade", "category", "books", (F.col("books") / F.col("decade_books")).alias("share")))
