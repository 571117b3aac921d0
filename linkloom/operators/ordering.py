"""Global positions in a sorted order without a single-task window.

A window ``row_number()`` with no partitioning pulls every row into one
task.  Here the frame is range-partitioned by the sort, each row records its
partition and its index inside it, the per-partition row counts (one small
row per partition) give each partition's starting place, and the position
is that start plus the row's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import checkpoint

_INDEX_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column giving each row's place in ``order``.

    Ties must be broken by ``order`` for positions to be deterministic.
    """
    tagged = checkpoint(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        adaptive=False,
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(
            name,
            (F.col("_start") + F.col("_id").bitwiseAND(F.lit(_INDEX_BITS)) + 1).cast("bigint"),
        )
        .drop("_part", "_id", "_start")
    )
