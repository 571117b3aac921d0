"""Communities of pages that link among themselves more than chance would have it.

The quality of a division is its modularity: the share of neighbour pairs inside
communities, less the share expected if each title kept its number of neighbours but
chose them at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.cohesion import neighbour_pairs
from linkloom.session import scratch_path, write_and_read

#: One in so many titles may move per round.  When half of them move at once, neighbours keep
#: swapping places and communities hardly grow.
TURNS = 3
#: A gain in quality below this does not count as progress.
PROGRESS = 0.001


def link_communities(pages: DataFrame) -> tuple[DataFrame, float]:
    """Per title: community (its smallest title) and community_size; and the quality reached.

    Every title starts alone.  Round by round, a third of them move to the neighbouring
    community that raises the quality most.  Once that brings no more progress, each
    community becomes a single node and the rounds start again, until whole communities
    gain nothing by moving.  Titles without neighbours stay alone.
    """
    spark = pages.sparkSession
    titles, pairs = neighbour_pairs(pages)
    links = write_and_read(
        pairs.select(F.col("low").alias("id"), F.col("high").alias("of"), F.lit(1.0).alias("weight"))
        .unionByName(pairs.select(F.col("high").alias("id"), F.col("low").alias("of"), F.lit(1.0).alias("weight"))),
        scratch_path(spark, "community-links"),
    )
    nodes = titles.select("id", F.col("neighbours").cast("double").alias("degree"), F.lit(0.0).alias("inner"))
    member_of = titles.select("title", "id")
    ends = nodes.agg(F.sum("degree")).first()[0] or 0.0
    quality = None
    while ends:
        start, reached, moved = _move_nodes(links, nodes, ends)
        if quality is None:
            quality = start
        if reached > quality:
            member_of = write_and_read(
                member_of.join(moved.select("id", "community"), "id").select("title", F.col("community").alias("id")),
                scratch_path(spark, "community-members"),
            )
        if reached <= quality + PROGRESS:
            quality = max(quality, reached)
            break
        quality = reached
        links, nodes = _merge_nodes(links, nodes, moved)
    named = pages.select("title").join(member_of, "title", "left")
    groups = member_of.groupBy("id").agg(
        F.min("title").alias("community"), F.count(F.lit(1)).alias("community_size")
    )
    return named.join(groups, "id", "left").select(
        "title", F.coalesce("community", "title").alias("community"),
        F.coalesce("community_size", F.lit(1)).cast("long").alias("community_size"),
    ), quality or 0.0


def _move_nodes(links: DataFrame, nodes: DataFrame, ends: float) -> tuple[float, float, DataFrame]:
    """Quality before and after moving single nodes, and the best division (id, community)."""
    spark = links.sparkSession
    now = nodes.select("id", "degree", "inner", F.col("id").alias("community"))
    first = best = None
    turn = stale = 0
    while True:
        totals = now.groupBy("community").agg(F.sum("degree").alias("total"))
        choices = (
            links.join(now.select(F.col("id").alias("of"), "community"), "of")
            .select("id", "community", "weight")
            .unionByName(now.select("id", "community", F.lit(0.0).alias("weight")))
            .groupBy("id", "community")
            .agg(F.sum("weight").alias("weight"))
            .join(totals, "community")
            .join(now.select("id", "degree", "inner", F.col("community").alias("own")), "id")
        )
        stays = F.col("community") == F.col("own")
        others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0.0)
        gain = F.round(F.col("weight") - F.col("degree") * others / ends, 9)
        turn += 1
        after = write_and_read(
            choices.withColumns({"stays": stays, "gain": gain}).groupBy("id").agg(
                F.first("degree").alias("degree"), F.first("inner").alias("inner"), F.first("own").alias("own"),
                F.max(F.struct("gain", "stays", (-F.col("community")).alias("minus"))).alias("top"),
                F.sum(F.when(F.col("stays"), F.col("weight"))).alias("inside"),
            ).select(
                "id", "degree", "inner", "own", "inside",
                F.when(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(TURNS)) == 0, -F.col("top.minus"))
                .otherwise(F.col("own")).alias("community"),
            ),
            scratch_path(spark, "community-round"),
        )
        per_group = after.groupBy("own").agg(
            F.sum(F.col("inside") + F.col("inner")).alias("inside"), F.sum("degree").alias("total")
        )
        quality = per_group.agg(F.sum(F.col("inside") / ends - (F.col("total") / ends) ** 2)).first()[0]
        first = quality if first is None else first
        stale = 0 if best is None or quality > best[0] + PROGRESS else stale + 1
        if best is None or quality > best[0]:
            best = (quality, after.select("id", F.col("own").alias("community")))
        if stale > TURNS:
            return first, *best
        now = after.select("id", "degree", "inner", "community")


def _merge_nodes(links: DataFrame, nodes: DataFrame, moved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph whose nodes are the communities of ``moved``."""
    spark = links.sparkSession
    merged = write_and_read(
        links.join(moved.select("id", F.col("community").alias("a")), "id")
        .join(moved.select(F.col("id").alias("of"), F.col("community").alias("b")), "of")
        .groupBy(F.col("a").alias("id"), F.col("b").alias("of"))
        .agg(F.sum("weight").alias("weight")),
        scratch_path(spark, "community-links"),
    )
    inside = merged.where("id = of").select("id", F.col("weight").alias("within"))
    sums = nodes.join(moved, "id").groupBy(F.col("community").alias("id")).agg(
        F.sum("degree").alias("degree"), F.sum("inner").alias("inner")
    )
    joined = sums.join(inside, "id", "left").select(
        "id", "degree", (F.col("inner") + F.coalesce("within", F.lit(0.0))).alias("inner")
    )
    return merged.where("id <> of"), write_and_read(joined, scratch_path(spark, "community-nodes"))
