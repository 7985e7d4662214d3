"""The tables that the application and its dashboard read, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.operators import reports, search
from phrasescope.plans import inputs, ngrams, ratings
from phrasescope.session import fresh_dir, stored
from phrasescope.sinks.releases import publish_release


def release_result_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Build all result tables and publish them under ``path`` as one release: table_name, and rows as read back.

    The inputs must not change meanwhile. If a table fails, readers keep the earlier release of all of them."""
    # Several tables start from these, and most of the time goes into decoding them.
    dated = stored(inputs.dated_books(spark, folder), "dated-books")
    searched = stored(search.searched(inputs.current_documents(spark, folder)).select("query", "category", "rating", "minute"),
                      "searched-documents")
    built = {
        "phrase_report": ngrams.phrase_report_rows(spark, folder),
        "isbn13_ratings_table": ratings.isbn13_ratings(spark, folder),
        "count_by_decade_category": reports.count_by_decade_category(dated),
        "top_categories": reports.top_categories(dated),
        "books_in_top_categories": reports.books_in_top_categories(dated, reports.top_categories(dated)),
        "popular_queries": search.popular_queries(searched),
        "query_rating_history": search.hourly_rating_history(searched),
    }
    release = publish_release(spark, built, path or fresh_dir(spark, "releases"))
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{release}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in built))
