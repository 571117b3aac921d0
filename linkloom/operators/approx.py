"""Approximate and heavy-hitter summaries of the link graph and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_occurrences(graph: DataFrame) -> DataFrame:
    """Non-empty link targets of every page line, one row per occurrence."""
    return graph.select(F.explode("links").alias("target")).where(F.col("target") != "")


def approx_distinct_targets(graph: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty targets.

    Each task builds a fixed-size sketch and only sketches are shuffled, so
    the cost does not grow with the number of distinct targets.
    """
    return link_occurrences(graph).agg(
        F.approx_count_distinct("target", rsd).cast("double").alias("distinct_targets")
    )


def approx_rank_quantiles(
    ranks: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the ranks (rank error at most n / ``accuracy``)."""
    qs = [float(q) for q in quantiles]
    est = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value"
    )


def heavy_link_targets(graph: DataFrame, support: float = 0.001) -> DataFrame:
    """Targets holding more than ``support`` of all link occurrences, with counts.

    Counts are exact: occurrences are counted per target with partial
    aggregation before the shuffle (a hot target costs one row per task),
    then compared with the total.
    """
    occ = link_occurrences(graph)
    counts = occ.groupBy("target").agg(F.count(F.lit(1)).alias("count"))
    total = occ.agg(F.count(F.lit(1)).alias("_t"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("count") > F.lit(support) * F.col("_t"))
        .select("target", "count")
    )
