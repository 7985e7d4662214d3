"""Publishing tables to a relational serving database over JDBC.

Text columns are declared with a length at least that of the longest value,
measured by one aggregation over the data being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def varchar_lengths(df: DataFrame, minimum: int = 1) -> str:
    """``createTableColumnTypes`` text declaring VARCHAR(n) for string columns."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return ""
    row = df.agg(*[F.max(F.length(c)).alias(c) for c in text_cols]).first()
    return ", ".join(f"{c} VARCHAR({max(minimum, row[c] or 0)})" for c in text_cols)


def publish_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the database table's contents with ``df``."""
    (df.write.mode("overwrite").option("createTableColumnTypes", varchar_lengths(df))
     .jdbc(url, table, properties=properties or {}))
