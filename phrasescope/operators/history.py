"""What earlier searches found, and what was known at the time.

Scale: one phrase, book or ISBN may hold a large share of a history. The row before
each row, and totals up to a moment, are therefore found in two levels: within each
day, and then over one row per day. No task sorts the whole history of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.functions.ratings import decimal_text_to_double
from phrasescope.operators.catalog import explode_volumes, first_pages
from phrasescope.operators.reviews import ENGLISH
from phrasescope.sources.documents import END, RESULTS


def with_previous(rows: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Add previous: the ``value`` of the row before, among those with the same ``key`` (NULL is a key as well).

    ``order`` names the columns that sort them; the first is a timestamp."""
    held = F.struct(F.col(value).alias("value"))
    days = rows.withColumn("day", F.to_date(order[0]))
    within = days.withColumn("before", F.lag(held).over(Window.partitionBy(key, "day").orderBy(*order)))
    last = days.groupBy(key, "day").agg(F.max_by(held, F.struct(*order)).alias("last"))
    earlier = last.select(F.col(key).alias("same"), F.col("day").alias("on"), F.lag("last").over(
        Window.partitionBy(key).orderBy("day")).alias("earlier"))
    joined = within.join(earlier, F.col(key).eqNullSafe(F.col("same")) & F.col("day").eqNullSafe(F.col("on")))
    return joined.select(*rows.columns, F.coalesce("before", "earlier")["value"].alias("previous"))


def totals_at(changes: DataFrame, moments: DataFrame, key: str, time: str) -> DataFrame:
    """For each ``key`` and ``time`` of ``moments``: every other column of ``changes``, summed up to and including that time."""
    names = [c for c in changes.columns if c not in (key, time)]
    asked = moments.select(key, time, F.lit(True).alias("asked"))
    points = (changes.unionByName(asked, allowMissingColumns=True).groupBy(key, time)
              .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names), F.max("asked").alias("asked"))
              .withColumn("day", F.to_date(time)))
    so_far = Window.partitionBy(key, "day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy(key, "day").agg(*(F.sum(c).alias(c) for c in names)).select(
        key, "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in names))
    running = points.select(key, time, "day", "asked", *(F.sum(c).over(so_far).alias(c) for c in names))
    return running.where("asked").join(days, [key, "day"]).select(
        key, time, *((F.col(c) + F.col(f"earlier_{c}")).alias(c) for c in names))


def run_starts(pages: DataFrame) -> DataFrame:
    """run_id, ts, phrase: when each run fetched its first page, and that page's phrase (ties: the smallest text)."""
    first = F.min(F.struct("fetched_at", "phrase")).alias("first")
    return pages.where(F.col("fetched_at").isNotNull()).groupBy("run_id").agg(first).select(
        "run_id", F.col("first.fetched_at").alias("ts"), "first.phrase")


def reviews_known_at(lookups: DataFrame, moments: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Summary of the reviews that were current at each (isbn13, ts) of ``moments``: isbn13, ts, k, k_usable, sum_usable.

    A book's review is that of its latest successful lookup up to then, if its language is ``language``. Each lookup puts
    its own review in force and ends the one before, so a summary is a running total of such changes. Ratings are summed
    as decimals, as ended reviews must cancel out exactly; ratings of 10^16 and above don't count."""
    rating = decimal_text_to_double(F.col("record.average_rating")).try_cast("decimal(28,12)")
    seen = (lookups.where(F.col("record").isNotNull() & F.col("fetched_at").isNotNull())
            .groupBy("book_id", "fetched_at").agg(F.max("record").alias("record"))
            .select("book_id", "fetched_at", F.when(F.col("record.language_code") == language, F.struct(
                F.col("record.isbn13").alias("isbn13"), rating.alias("rating"))).alias("review")))
    steps = with_previous(seen, "book_id", ["fetched_at"], "review").where(~F.col("review").eqNullSafe(F.col("previous")))
    changes = steps.select(F.col("fetched_at").alias("ts"), F.explode(F.array(
        F.struct(F.lit(1).alias("k"), F.col("review")), F.struct(F.lit(-1).alias("k"), F.col("previous").alias("review")))
    ).alias("change")).select("change.review.isbn13", "ts", "change.k", "change.review.rating")
    usable = F.col("rating") > 0
    summed = changes.where(F.col("isbn13").isNotNull()).select(
        "isbn13", "ts", "k", F.when(usable, F.col("k")).alias("k_usable"),
        F.when(usable, F.when(F.col("k") > 0, F.col("rating")).otherwise(-F.col("rating"))).alias("sum_usable"))
    return totals_at(summed, moments, "isbn13", "ts").withColumn("sum_usable", F.col("sum_usable").cast("double"))


def result_changes(pages: DataFrame) -> DataFrame:
    """The books that a search found but the complete search for the same phrase before it did not, and the reverse,
    and those whose rating or category differs.

    A run is complete if paging reached the end of the results: a run stopped by an error would seem to lose books. Of a
    book listed twice in a run, the first place counts."""
    stop = F.min(F.when(F.col("status") != RESULTS, F.struct("start_index", "status"))).alias("stop")
    complete = first_pages(pages).groupBy("run_id").agg(stop).where(F.col("stop.status") == END).select("run_id")
    runs = with_previous(run_starts(pages).join(complete, "run_id"), "phrase", ["ts", "run_id"], "run_id")
    links = runs.where(F.col("previous").isNotNull()).select("run_id", F.col("previous").alias("previous_run_id"), "phrase")
    books = explode_volumes(pages).where(F.col("volume_id").isNotNull()).groupBy("run_id", "volume_id").agg(
        F.min(F.struct("pos", "rating", "category")).alias("book"))
    found = links.select("run_id").join(books, "run_id")
    before = links.select("run_id", "previous_run_id").join(
        books.select(F.col("run_id").alias("previous_run_id"), "volume_id", F.col("book").alias("old")), "previous_run_id")
    both = found.join(before.drop("previous_run_id"), ["run_id", "volume_id"], "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("book").isNull(), "removed")
              .when(~F.col("book.rating").eqNullSafe(F.col("old.rating"))
                    | ~F.col("book.category").eqNullSafe(F.col("old.category")), "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).join(links, "run_id").select(
        "run_id", "previous_run_id", "phrase", "volume_id", "change", F.col("old.rating").alias("old_rating"),
        F.col("book.rating").alias("rating"), F.col("old.category").alias("old_category"),
        F.col("book.category").alias("category"))
