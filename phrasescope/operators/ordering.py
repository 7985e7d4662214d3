"""Gap-free numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.session import stored


def with_positions(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``: 1, 2, 3, ... over all rows by a total order, without sorting them in one task.

    A range partitioning spreads the order over many tasks. Each numbers its own rows, and the row counts of the parts
    before it, one row for each part, shift them. The numbered rows are stored once, as the sampled boundaries of a range
    partitioning could differ between two evaluations."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
    numbered = stored(ranged.withColumn("own", F.row_number().over(Window.partitionBy("part").orderBy(*order))), "positions")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = numbered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    return (numbered.join(shifts, "part").withColumn("position", (F.col("shift") + F.col("own")).cast("bigint"))
            .drop("part", "own", "shift"))
