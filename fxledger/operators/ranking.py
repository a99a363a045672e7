"""Consecutive positions over a global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned by the sort (a distributed sort), each
row is tagged with its partition and its index within it, and the tagged rows
are checkpointed so both passes below see the same rows.  The per-partition
counts are then turned into offsets: that table has one row per partition, so
it is small by construction and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order`` (ties in any order).

    Rows come out partition by partition in position order.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, F.col("_offset") + within + 1)
        .drop("_part", "_row", "_offset")
    )
