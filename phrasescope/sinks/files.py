"""Delimited text and Parquet writers.

Writers create new outputs: the default mode refuses an existing path, so
nothing already stored at a caller's path is ever replaced by accident.
Exports are UTF-8, headerless, with the separator a parameter.  A field
holding the separator, a double quote or a line break is quoted with inner
quotes doubled; values are never trimmed; NULL is an empty field and empty
text is ``""``.  ``sources.files.read_delimited`` reads them back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.functions.text import ngram_prefix

TIMESTAMP_NTZ_TEXT = "yyyy-MM-dd HH:mm:ss"


def delimited_write_options(sep: str) -> dict:
    return {"sep": sep, "quote": '"', "escape": '"', "header": "false", "quoteAll": "false",
            "escapeQuotes": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "", "emptyValue": '""', "encoding": "UTF-8", "lineSep": "\n",
            "timestampNTZFormat": TIMESTAMP_NTZ_TEXT, "dateFormat": "yyyy-MM-dd"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
                    partition_by: list[str] | None = None) -> None:
    """Write ``df``'s columns in order as headerless delimited text."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).options(**delimited_write_options(sep))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_unquoted_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tab-separated text with quoting off (the n-gram shard line format);
    NULL is written as ``\\N``."""
    (df.write.mode(mode).options(sep="\t", quote="", escape="", header="false", nullValue="\\N",
                                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))


def write_prefix_splits(ngrams: DataFrame, path: str, mode: str = "errorifexists",
                        max_records_per_file: int = 5_000_000) -> None:
    """Write n-grams as Parquet, one folder per two-letter phrase prefix.

    The ``rebalance`` hint shuffles rows by prefix and lets AQE split a large
    prefix over several tasks and pack small prefixes together, so each
    task writes few prefix folders and no task writes a whole hot prefix.
    A phrase lookup then reads only its prefix folder."""
    with_prefix = ngrams if "prefix" in ngrams.columns else ngrams.withColumn("prefix", ngram_prefix(F.col("phrase")))
    (with_prefix.hint("rebalance", "prefix")
     .sortWithinPartitions("prefix", "phrase", "year")
     .write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("prefix").parquet(path))


def replace_prefix_splits(batch: DataFrame, path: str) -> None:
    """Replace the prefix folders that ``batch`` covers in a prefix-split table.

    Dynamic partition overwrite rewrites exactly the prefixes present in the
    batch and leaves every other folder untouched, so applying the same batch
    again gives the same table."""
    with_prefix = batch if "prefix" in batch.columns else batch.withColumn("prefix", ngram_prefix(F.col("phrase")))
    (with_prefix.hint("rebalance", "prefix")
     .sortWithinPartitions("prefix", "phrase", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("prefix").parquet(path))
