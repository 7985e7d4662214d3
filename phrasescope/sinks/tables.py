"""Catalog tables: replace, declare and append by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Drop any table of that name, store ``df`` under it and return the stored rows.

    Rerunning leaves one copy."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def create_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` under a new table name; fails if the name is taken."""
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Expose rows to SQL under a session-scoped name, without storing them."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def declare_table(spark: SparkSession, name: str, ddl: str, fmt: str = "parquet") -> None:
    """Create an empty table with a declared schema if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}")


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df``'s rows to a declared table, binding columns by position.

    Each call appends another copy, as a plain SQL INSERT does."""
    df.write.insertInto(name, overwrite=False)


def append_by_name(df: DataFrame, path: str, ddl: str) -> DataFrame:
    """Append ``df``'s rows to the Parquet table at ``path``, binding columns by name, and return the table.

    ``ddl`` declares the table's columns. Those that ``df`` lacks are NULL in its rows; a column that isn't declared is
    an error, as its values would be lost. Files written earlier stay as they are."""
    declared = StructType.fromDDL(ddl)
    unknown = set(df.columns) - set(declared.names)
    if unknown:
        raise ValueError(f"columns {sorted(unknown)} are not declared for {path}")
    df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared)
              ).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(declared).parquet(path)
