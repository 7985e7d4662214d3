"""Report jobs over dated books: counts, top tens, exports, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.dates import parse_iso_date
from phrasescope.operators import reports
from phrasescope.plans import inputs
from phrasescope.session import fresh_dir, stored
from phrasescope.sinks.files import write_delimited
from phrasescope.sinks.jdbc import publish_table
from phrasescope.sinks.tables import replace_table
from phrasescope.sources.files import read_delimited, read_jdbc_ranges

RATED_EXPORT_COLUMNS = ["isbn13", "category", "date", "rating", "title", "year", "decade"]
DATED_EXPORT_COLUMNS = ["isbn", "category", "date", "title", "year", "decade", "datetime"]


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dated books per run and category."""
    return reports.count_by_category(inputs.dated_books(spark, folder))


def count_by_decade_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dated books per run, decade and category."""
    return reports.count_by_decade_category(inputs.dated_books(spark, folder))


def top_decade_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest decade-and-category cells of each run."""
    return reports.top_decade_categories(inputs.dated_books(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the most dated books in each run."""
    return reports.top_categories(inputs.dated_books(spark, folder))


def books_in_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Dated books of each run's top-ten categories, with the category total."""
    dated = stored(inputs.dated_books(spark, folder), "dated-books")
    return reports.books_in_top_categories(dated, reports.top_categories(dated))


def top_category_reports(spark: SparkSession, folder: str, prefix: str = "phrasescope_") -> DataFrame:
    """Store the decade-category top ten, the category top ten and the books
    of top categories as tables; return the stored books of top categories."""
    dated = stored(inputs.dated_books(spark, folder), "dated-books")
    top = reports.top_categories(dated)
    replace_table(reports.top_decade_categories(dated), f"{prefix}top_decade_categories")
    stored_top = replace_table(top, f"{prefix}top_categories")
    return replace_table(reports.books_in_top_categories(dated, stored_top), f"{prefix}books_in_top_categories")


def rated_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rated dated books in export layout (date is the repaired text)."""
    return inputs.rated_dated_books(spark, folder).select(
        "run_id", "phrase", "pos", "isbn13", "category", F.col("date_text").alias("date"), "rating",
        "title", "year", "decade")


def export_by_run(rows: DataFrame, columns: list[str], path: str) -> None:
    """One headerless tab-separated export per run (folder ``run_id=<id>``)."""
    write_delimited(rows.select("run_id", *columns), path, sep="\t", partition_by=["run_id"])


def rated_books_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export each run's rated dated books as TSV; return the exported rows."""
    rows = stored(rated_export_rows(spark, folder), "rated-books")
    export_by_run(rows, RATED_EXPORT_COLUMNS, path or fresh_dir(spark, "rated-books-export"))
    return rows


def dated_books_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export each run's dated books with the noon timestamp as TSV."""
    rows = stored(inputs.dated_books(spark, folder).select(
        "run_id", "phrase", "pos", "isbn", "category", F.col("date_text").alias("date"), "title", "year",
        "decade", "datetime"), "dated-books")
    export_by_run(rows, DATED_EXPORT_COLUMNS, path or fresh_dir(spark, "dated-books-export"))
    return rows


def load_books_tsv(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Load exported rated-book TSV files by position into typed columns.

    Rows whose date is not a valid yyyy-MM-dd date, or whose rating, year or
    decade is not a number, are written with their raw text to the
    quarantine folder instead of being loaded."""
    raw = read_delimited(spark, path, ", ".join(f"{c} string" for c in RATED_EXPORT_COLUMNS), sep="\t")
    typed = raw.select(
        "isbn13", "category", parse_iso_date(F.col("date")).alias("date"),
        F.col("rating").try_cast("double").alias("rating"), "title",
        F.col("year").try_cast("int").alias("year"), F.col("decade").try_cast("int").alias("decade"),
        F.struct(*[F.col(c) for c in RATED_EXPORT_COLUMNS]).alias("raw"))
    ok = (F.col("date").isNotNull() & F.col("rating").isNotNull() & F.col("year").isNotNull()
          & F.col("decade").isNotNull())
    typed.where(~ok).select("raw.*").write.mode("errorifexists").parquet(quarantine_path)
    return typed.where(ok).drop("raw")


def publish_report_tables(spark: SparkSession, folder: str, url: str, prefix: str = "",
                          properties: dict | None = None) -> DataFrame:
    """Publish the three report tables to a serving database, replacing
    earlier contents; return the category top ten read back."""
    dated = stored(inputs.dated_books(spark, folder), "dated-books")
    top = reports.top_categories(dated)
    publish_table(top, url, f"{prefix}top_categories", properties)
    publish_table(reports.top_decade_categories(dated), url, f"{prefix}top_decade_categories", properties)
    publish_table(reports.books_in_top_categories(dated, top), url, f"{prefix}books_in_top_categories", properties)
    return spark.read.jdbc(url, f"{prefix}top_categories", properties=properties or {})


def read_published_reports(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                           partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a published report table in parallel ranges of run_id."""
    return read_jdbc_ranges(spark, url, table, "run_id", lower, upper, partitions, properties)


def category_mix_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Category shares of each phrase's dated books per publication decade."""
    return reports.category_mix_by_decade(inputs.dated_books(spark, folder))
