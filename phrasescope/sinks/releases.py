"""Releases: sets of tables that readers always see together.

The tables of a release are written to a new folder. One row in the release log
then names that folder, and from there on readers find the new release. The row is
a single file, which a commit shows as a whole or not at all. If a table can't be
built, no row is written and the earlier release stays in force. Earlier releases
remain readable for whoever still works with them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_DDL = "number long, folder string"


def current_release(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the release in force, or None before the first.

    Find the folder once and read all tables from it, so that they belong together."""
    try:
        log = spark.read.schema(LOG_DDL).json(f"{path}/log")
    except AnalysisException:
        return None
    latest = log.agg(F.max(F.struct("number", "folder")).alias("latest")).first()["latest"]
    return None if latest is None else (latest["number"], f"{path}/{latest['folder']}")


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Store all ``tables`` by name as the next release under ``path`` and return its folder."""
    name = f"release-{uuid.uuid4().hex[:12]}"
    for table, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{path}/{name}/{table}")
    earlier = current_release(spark, path)
    number = earlier[0] + 1 if earlier else 1
    spark.range(1).select(F.lit(number).alias("number"), F.lit(name).alias("folder")).coalesce(1).write.mode("append").json(
        f"{path}/log")
    return f"{path}/{name}"
