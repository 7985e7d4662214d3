"""Books identified by their ISBN-13: the rating table, and the order in which to look up the books without reviews.

Catalog volumes and review records name a book by either of its numbers. Both sides are brought to the ISBN-13 first, so
they meet whichever number they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.functions.isbn import first_isbn13, isbn13
from phrasescope.functions.ratings import usable_review
from phrasescope.operators.catalog import kept_pages, volumes_of, with_repaired_dates
from phrasescope.operators.ordering import with_positions
from phrasescope.operators.reviews import ENGLISH


def listings(pages: DataFrame) -> DataFrame:
    """Volumes of the kept pages with title, category, rating and a valid ISBN, and when their page was fetched."""
    rows = volumes_of(kept_pages(pages)).where(
        F.col("title").isNotNull() & F.col("category").isNotNull() & F.col("rating").isNotNull())
    return rows.select("run_id", "phrase", "pos", "fetched_at", "title", "category", "rating", "published",
                       first_isbn13(F.col("identifiers")).alias("isbn13")).where(F.col("isbn13").isNotNull())


def latest_listings(listed: DataFrame) -> DataFrame:
    """One row per ISBN-13, from the page fetched last, then the largest run and position."""
    latest = F.max(F.struct("fetched_at", "run_id", "pos", "title", "category", "rating", "published"))
    return listed.groupBy("isbn13").agg(latest.alias("last")).select("isbn13", "last.*")


def review_means(reviews: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Per ISBN-13, the mean of the ratings above zero among current reviews in one language.

    A review belongs to its ISBN-13, or to that of its ISBN-10 if the ISBN-13 isn't valid."""
    own = F.coalesce(isbn13(F.col("isbn13")), isbn13(F.col("isbn10")))
    return (reviews.where((F.col("language_code") == language) & usable_review(F.col("rating")))
            .select(own.alias("isbn13"), "rating").where(F.col("isbn13").isNotNull())
            .groupBy("isbn13").agg(F.avg("rating").alias("review_rating")))


def book_ratings(listed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each book once: title, category, date, and the mean of its catalog and its review rating.

    ``listed`` has the columns of ``listings``, ``reviews`` those of the current review table."""
    books = with_repaired_dates(latest_listings(listed)).join(review_means(reviews), "isbn13", "left")
    return books.select("isbn13", "title", "category", "date", F.col("rating").alias("catalog_rating"), "review_rating",
                        F.coalesce((F.col("rating") + F.col("review_rating")) / 2, F.col("rating")).alias("rating"))


def reviewed_books(lookups: DataFrame) -> DataFrame:
    """Every ISBN-13 that a successful lookup carries under either number, in any language."""
    numbers = F.array(isbn13(F.col("record.isbn13")), isbn13(F.col("record.isbn")))
    return (lookups.where(F.col("record").isNotNull()).select(F.explode(numbers).alias("isbn13"))
            .where(F.col("isbn13").isNotNull()).distinct())


def lookup_queue(listed: DataFrame, lookups: DataFrame, searches: DataFrame) -> DataFrame:
    """Listed books without any review record, numbered by search demand: position, isbn13, title, phrases, searches.

    ``searches`` has the searches per query. A book gets those of every phrase that lists it, each phrase once."""
    waiting = listed.join(reviewed_books(lookups), "isbn13", "left_anti")
    demand = (waiting.select("isbn13", "phrase").distinct()
              .join(searches.withColumnRenamed("query", "phrase"), "phrase", "left")
              .groupBy("isbn13").agg(F.count("phrase").alias("phrases"),
                                     F.coalesce(F.sum("searches"), F.lit(0)).cast("bigint").alias("searches")))
    books = latest_listings(waiting).select("isbn13", "title").join(demand, "isbn13")
    return with_positions(books, F.desc("searches"), F.asc("isbn13")).select(
        "position", "isbn13", "title", "phrases", "searches")
