"""Blending catalog ratings with review ratings, and per-category summaries.

The blend of one catalog row with one matching review row is the mean of the
two when the review rating is above zero, else the catalog rating.  A book
matching k review rows contributes k blended values; a book matching none
contributes its catalog rating once.  Groups (run, title, identifier,
category) average their values, so repeated books and repeated reviews weigh
by their row count.

Scale: ``blend`` never materialises the book x review fan-out.  Reviews are
first reduced to one summary row per ISBN-13 (row count, count and sum of
usable ratings), a partial aggregation that absorbs hot keys before the
shuffle; each book row then joins at most one summary row and its k blended
values are added in closed form:

    sum = (n_usable * rating + sum_usable) / 2 + (k - n_usable) * rating

Only ``books_with_reviews``, whose result is the fan-out itself, joins the
review rows; AQE splits a skewed key there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.functions.ratings import usable_review
from phrasescope.session import ensure_checkpoint_dir

BLEND_KEYS = ["run_id", "phrase", "title", "isbn13", "category"]
DATED_BLEND_KEYS = BLEND_KEYS + ["date", "year", "decade"]


def books_with_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join of rated books to review rows on exact isbn13 text, fan-out kept."""
    right = reviews.select("isbn13", F.col("rating").alias("review_rating"), F.lit(True).alias("matched"))
    return (books.join(right, "isbn13", "left")
            .select("run_id", "phrase", "pos", "title", "isbn13", "category", "rating", "review_rating",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per ISBN-13: review rows, usable ratings (above zero, not NaN) and their sum."""
    usable = usable_review(F.col("rating"))
    return (reviews.where(F.col("isbn13").isNotNull()).groupBy("isbn13")
            .agg(F.count(F.lit(1)).alias("k"),
                 F.count(F.when(usable, F.lit(1))).alias("k_usable"),
                 F.sum(F.when(usable, F.col("rating"))).alias("sum_usable")))


def _blended_sums(books: DataFrame, summary: DataFrame, on: list[str]) -> DataFrame:
    """Per book row: the sum and number of its blended values."""
    rating = F.col("rating")
    k = F.coalesce(F.col("k"), F.lit(0))
    k_usable = F.coalesce(F.col("k_usable"), F.lit(0))
    sum_usable = F.coalesce(F.col("sum_usable"), F.lit(0.0))
    blended_sum = F.when(k == 0, rating).otherwise(
        (k_usable * rating + sum_usable) / 2 + (k - k_usable) * rating)
    return (books.join(summary, on, "left")
            .withColumn("blend_sum", blended_sum)
            .withColumn("blend_n", F.when(rating.isNotNull(), F.greatest(k, F.lit(1)))))


def blend(books: DataFrame, reviews: DataFrame, keys: list[str] = BLEND_KEYS) -> DataFrame:
    """Mean blended rating per group of ``keys``."""
    return blend_with_summary(books, review_summary(reviews), ["isbn13"], keys)


def blend_with_summary(books: DataFrame, summary: DataFrame, on: list[str], keys: list[str]) -> DataFrame:
    """Mean blended rating per group of ``keys``; ``summary`` has the columns of review_summary and joins by ``on``."""
    sums = _blended_sums(books, summary, on)
    return (sums.groupBy(*keys)
            .agg((F.sum("blend_sum") / F.sum("blend_n")).alias("rating")))


def blend_ratings(rated_books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Blended rating per run, title, isbn13 and category."""
    return blend(rated_books, reviews).select("run_id", "phrase", "title", "isbn13", "category", "rating")


def blend_ratings_dated(rated_dated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Blended rating per run, title, isbn13, category, date, year and decade."""
    return (blend(rated_dated, reviews, DATED_BLEND_KEYS)
            .select("run_id", "phrase", "title", "isbn13", "category", "rating", "date", "year", "decade"))


def distinct_categories(blended: DataFrame) -> DataFrame:
    """Distinct (run, category) pairs, compared exactly."""
    return blended.select("run_id", "phrase", "category").distinct()


def category_mean_rating(blended: DataFrame) -> DataFrame:
    """Unweighted mean of blended book ratings per run and category."""
    return (blended.groupBy("run_id", "phrase", "category")
            .agg(F.count(F.lit(1)).alias("n_books"),
                 (F.sum("rating") / F.count("rating")).alias("rating")))


def category_profile(volumes: DataFrame, blended: DataFrame) -> DataFrame:
    """Per run and first category: volumes listed, volumes rated, mean blend."""
    listed = (volumes.where(F.col("category").isNotNull())
              .groupBy("run_id", "phrase", "category")
              .agg(F.count(F.lit(1)).alias("volumes"), F.count("rating").alias("rated")))
    means = blended.groupBy("run_id", "category").agg(F.avg("rating").alias("rating"))
    return (listed.join(means, ["run_id", "category"], "left")
            .select("run_id", "phrase", "category", "volumes", "rated", "rating"))


def sort_by_category_rating(blended: DataFrame, partitions: int | None = None) -> DataFrame:
    """Ordinal of each blended row within its run: category ascending, rating
    descending, then isbn13 and title for a total order.

    A range partitioning over the whole sort key spreads a large run over
    many partitions (its boundaries fall inside runs as well as between
    them).  Each partition numbers its own rows per run; a small table of
    row counts per (partition, run) then gives every slice its offset within
    the run.  No task ever holds a whole run.  The numbered rows are
    checkpointed to the shared folder, so the numbering and the counts read
    one materialisation of the range partitioning, whose sampled boundaries
    could otherwise differ between two evaluations."""
    ensure_checkpoint_dir(blended.sparkSession)
    order = [F.col("run_id").asc(), F.col("category").asc(), F.col("rating").desc(), F.col("isbn13").asc(),
             F.col("title").asc()]
    n = partitions or int(blended.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = blended.repartitionByRange(n, *order).withColumn("slice", F.spark_partition_id())
    local = Window.partitionBy("slice", "run_id").orderBy(*order[1:])
    numbered = ranged.withColumn("local", F.row_number().over(local)).checkpoint(eager=True)
    sizes = numbered.groupBy("slice", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("run_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    return (numbered.join(offsets.select("slice", "run_id", "offset"), ["slice", "run_id"])
            .select("run_id", (F.col("offset") + F.col("local")).cast("bigint").alias("ordinal"),
                    "phrase", "title", "isbn13", "category", "rating"))


def category_rating_by_decade(blended_dated: DataFrame) -> DataFrame:
    """Books and mean blended rating per category and decade over all runs."""
    return (blended_dated.groupBy("category", "decade")
            .agg(F.count(F.lit(1)).alias("books"), F.avg("rating").alias("rating")))


def category_rating_quantiles(blended: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of blended ratings per category.

    ``percentile_approx`` keeps a bounded sketch per category, so memory does
    not grow with the category; its rank error is at most n / accuracy, and
    with the default the answer is exact below 10,000 rows."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (blended.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def review_match_coverage(rated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per run: rated rows, rows with at least one review by exact isbn13, share."""
    keys = reviews.where(F.col("isbn13").isNotNull()).select("isbn13").distinct() \
        .withColumn("hit", F.lit(1))
    return (rated.join(keys, "isbn13", "left")
            .groupBy("run_id", "phrase")
            .agg(F.count(F.lit(1)).alias("books"), F.count("hit").alias("matched"))
            .withColumn("share", F.col("matched") / F.col("books")))


def duplicate_book_identifiers(rated: DataFrame) -> DataFrame:
    """Identifiers listed with more than one distinct (title, category) pair."""
    return (rated.groupBy("isbn13")
            .agg(F.count_distinct("title", "category").alias("pairs"),
                 F.count_distinct("title").alias("titles"),
                 F.count_distinct("category").alias("categories"),
                 F.count_distinct("rating").alias("ratings"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("pairs") > 1)
            .select("isbn13", "titles", "categories", "ratings", "rows"))


def phrase_rating_by_decade(blended_dated: DataFrame) -> DataFrame:
    """Per searched phrase and publication decade: blended books over all runs
    of the phrase and their mean rating."""
    return (blended_dated.groupBy("phrase", "decade")
            .agg(F.count(F.lit(1)).alias("books"), F.avg("rating").alias("rating")))
