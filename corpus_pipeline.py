"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what its predecessor kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm import decontamination, lines, neardup, packing, quality
from phrasescope.session import stored


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    rated = quality.rate_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, rated.where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that several documents share out of all but the first."""
    kept = lines.dedup_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, neardup.find_groups(docs).where("doc_id = component_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    found = decontamination.find_items(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    # Stored first: a filter on the count would be pushed into the search and split the texts once for each candidate.
    return _only(docs, stored(found.select("doc_id", "n_hit"), "benchmark-hits").where("n_hit = 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed length."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("decontamination", decontaminate), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
