"""Review-crawl lookups: batches, English reviews, the current review table.

The crawler looks up book ids upward, one request per id; a lookup either
fails (NULL record) or returns the book's title, ISBN-10, ISBN-13, mean
reader rating as text and language code.  Identifiers stay text throughout:
leading zeros, a final ``X`` and stray spaces are part of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.functions.ratings import decimal_text_to_double

ENGLISH = "eng"
DEFAULT_LO = 49631
DEFAULT_HI = 100000


def select_lookups(lookups: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Successful lookups with lo <= book_id < hi, record fields flattened."""
    return (lookups.where((F.col("book_id") >= lo) & (F.col("book_id") < hi) & F.col("record").isNotNull())
            .select("book_id", "fetched_at", "record.title", "record.isbn", "record.isbn13",
                    "record.average_rating", "record.language_code"))


def english_records(lookups: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Successful lookups whose language code is exactly ``language``."""
    return lookups.where(F.col("record").isNotNull() & (F.col("record.language_code") == language))


def english_reviews(lookups: DataFrame, language: str = ENGLISH) -> DataFrame:
    """One review row per successful English lookup, repeats kept:
    book_id, fetched_at, title, isbn10, isbn13, rating (decimal text as double)."""
    return english_records(lookups, language).select(
        "book_id", "fetched_at", F.col("record.title").alias("title"),
        F.col("record.isbn").alias("isbn10"), F.col("record.isbn13").alias("isbn13"),
        decimal_text_to_double(F.col("record.average_rating")).alias("rating"))


def crawled_review_rows(lookups: DataFrame, language: str = ENGLISH) -> DataFrame:
    """English lookups as export rows with the rating text exactly as crawled."""
    return english_records(lookups, language).select(
        F.col("record.title").alias("title"), F.col("record.isbn").alias("isbn10"),
        F.col("record.isbn13").alias("isbn13"), F.col("record.average_rating").alias("rating"))


def current_reviews(lookups: DataFrame) -> DataFrame:
    """One row per book id from its latest successful lookup (any language).

    The result depends only on the set of lookups, so merging the same batch
    again, or the input in several batches, gives the same table."""
    latest = F.max(F.struct("fetched_at", "record")).alias("latest")
    return (lookups.where(F.col("record").isNotNull()).groupBy("book_id").agg(latest)
            .select("book_id", F.col("latest.fetched_at").alias("fetched_at"),
                    F.col("latest.record.title").alias("title"),
                    F.col("latest.record.isbn").alias("isbn10"),
                    F.col("latest.record.isbn13").alias("isbn13"),
                    decimal_text_to_double(F.col("latest.record.average_rating")).alias("rating"),
                    F.col("latest.record.language_code").alias("language_code")))


def merge_current_reviews(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a lookup batch into a current review table: newer lookup wins.

    ``current`` has the columns of ``current_reviews``; re-merging a batch
    already merged leaves the table unchanged."""
    incoming = current_reviews(batch)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    latest = F.max(F.struct("fetched_at", "title", "isbn10", "isbn13", "rating", "language_code"))
    return (both.groupBy("book_id").agg(latest.alias("r"))
            .select("book_id", "r.fetched_at", "r.title", "r.isbn10", "r.isbn13", "r.rating", "r.language_code"))


def rating_changes(lookups: DataFrame) -> DataFrame:
    """Book ids whose successful lookups carry more than one rating text.

    NULL counts as a value of its own; texts compare exactly (``4.10`` is not
    ``4.1``)."""
    ok = lookups.where(F.col("record").isNotNull()).select(
        "book_id", "fetched_at", F.col("record.average_rating").alias("r"))
    marked = ok.withColumn("r_key", F.coalesce(F.concat(F.lit("v"), F.col("r")), F.lit("null")))
    return (marked.groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("lookups"),
                 F.count_distinct("r_key").alias("distinct_ratings"),
                 F.min(F.struct("fetched_at", "r_key", "r")).alias("first"),
                 F.max(F.struct("fetched_at", "r_key", "r")).alias("last"))
            .where(F.col("distinct_ratings") > 1)
            .select("book_id", "lookups", "distinct_ratings", F.col("first.r").alias("first_rating"),
                    F.col("last.r").alias("last_rating")))


def rating_distribution(lookups: DataFrame, step: float = 0.25) -> DataFrame:
    """Books per language code and reader-rating bucket, from each book's
    latest successful lookup (NULL language and unrated books are groups of
    their own); bucket is the rating rounded down to a multiple of ``step``."""
    current = current_reviews(lookups)
    bucket = (F.floor(F.col("rating") / F.lit(step)) * F.lit(step)).alias("bucket")
    return (current.groupBy("language_code", bucket)
            .agg(F.count(F.lit(1)).alias("books")))


def shared_review_isbns(lookups: DataFrame) -> DataFrame:
    """ISBN-13s carried by more than one crawled book id in the current review
    table (any language).  Every such copy that is English joins each
    catalog book with that ISBN-13 again, so these keys weigh extra in the
    blend."""
    current = current_reviews(lookups).where(F.col("isbn13").isNotNull())
    return (current.groupBy("isbn13")
            .agg(F.count(F.lit(1)).alias("book_ids"),
                 F.count(F.when(F.col("language_code") == ENGLISH, F.lit(1))).alias("english"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
            .where(F.col("book_ids") > 1))
