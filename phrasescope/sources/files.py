"""Delimited text readers, external tables and JDBC reads.

CSV defaults corrupt this data (they trim spaces, keep doubled quotes, infer
types that strip leading zeros), so every read names its schema and options.
Quoting follows the export format: a field holding the separator, a quote or
a line break is quoted, inner quotes doubled.  An unquoted empty field is
NULL and a quoted empty field is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Token for NULL on read: univocity reports an unquoted empty field with this
# token and a quoted empty field as empty text, so the two stay apart.
_NULL_TOKEN = "\u0000"


def delimited_read_options(sep: str) -> dict:
    """Rows end at a line feed only, so a carriage return inside a field is kept."""
    return {"sep": sep, "lineSep": "\n", "quote": '"', "escape": '"', "header": "false", "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": _NULL_TOKEN, "emptyValue": "", "encoding": "UTF-8", "mode": "PERMISSIVE"}


def read_delimited(spark: SparkSession, path: str | list[str], ddl: str, sep: str = ",",
                   glob: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Read headerless delimited text by position with a fixed schema.

    ``glob`` (e.g. ``reviews_*.csv``) selects file names inside the folder.
    """
    options = delimited_read_options(sep) | {"mode": mode}
    if glob:
        options["pathGlobFilter"] = glob
    return spark.read.options(**options).schema(ddl).csv(path)


def read_tsv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headerless tab-separated text with every column as string, for
    validation before typing."""
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return read_delimited(spark, path, ddl, sep="\t")


def read_ngram_shards(spark: SparkSession, path: str) -> DataFrame:
    """Bigram shard lines: four tab-separated, unquoted columns, gzip allowed.

    Quoting is off, so a phrase starting with ``"`` keeps its quote; a count
    that is not a number (or ``\\N``) reads as NULL."""
    return (spark.read.schema("phrase string, year int, match_count bigint, volume_count bigint")
            .options(sep="\t", quote="", escape="", header="false", nullValue="\\N",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                     mode="PERMISSIVE")
            .csv(path))


def read_shard_lines(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """The lines of a folder's shard files as they are: file_name, line.

    Lines end at a line feed only. No text stands for NULL and no character quotes, so every phrase survives."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(folder)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The names of all files in a folder, without reading them: file_name."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))


def register_external_table(spark: SparkSession, name: str, location: str,
                            ddl: str = "phrase string, year int, match_count bigint, volume_count bigint",
                            sep: str = "\t") -> DataFrame:
    """Name tab-separated files in place as a table; does nothing if the name exists.

    The table reads the folder where it lies: no data is moved or copied."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
        f"OPTIONS (sep '{sep}', quote '', header 'false', nullValue '\\\\N', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION '{location}'")
    return spark.table(name)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric column.

    Bounds only set the range stride: rows outside them land in the first or
    last range, so every row is read exactly once."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
