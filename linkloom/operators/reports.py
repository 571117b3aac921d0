"""Reports over final ranks: positions, shares, namespaces, neighbours,
convergence and rank mass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom import DAMPING, ROUNDS
from linkloom.functions.markup import namespace_of
from linkloom.operators.corpus import kept_edges, link_slots
from linkloom.operators.ordering import with_positions
from linkloom.operators.rank import pagerank, seeded_state
from linkloom.session import checkpoint

def rank_order() -> list:
    """Highest rank first, equal ranks by title."""
    return [F.desc("rank"), F.asc("title")]


def rank_percentiles(ranks: DataFrame) -> DataFrame:
    """Each title's place in the ranking and the top-percent it falls in."""
    placed = with_positions(ranks.select("title", "rank"), rank_order())
    total = ranks.agg(F.count(F.lit(1)).alias("n"))
    return placed.crossJoin(F.broadcast(total)).select(
        "title",
        "rank",
        "position",
        (F.lit(100.0) * F.col("position") / F.col("n")).alias("top_percent"),
    )


def top_ranked_pages(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked titles with their 1-based position.

    The limit is a distributed top-k (each task keeps its best ``k``), so
    only ``k`` rows per task are merged.
    """
    top = ranks.select("title", "rank").orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "title", "rank")


def rank_by_namespace(ranks: DataFrame) -> DataFrame:
    """Pages, total and maximum rank per title namespace."""
    return ranks.groupBy(namespace_of("title").alias("namespace")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def normalized_ranks(ranks: DataFrame) -> DataFrame:
    """Each rank as its share of all rank."""
    total = ranks.agg(F.sum("rank").alias("_total"))
    return ranks.crossJoin(F.broadcast(total)).select(
        "title", "rank", (F.col("rank") / F.col("_total")).alias("share")
    )


def best_outlink(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """The highest-ranked title each title links to (ties to the smaller title)."""
    linked = kept_edges(pages).select("src", "dst").distinct()
    scored = linked.join(
        ranks.select(F.col("title").alias("dst"), F.col("rank").alias("r")), "dst"
    )
    best = scored.groupBy("src").agg(
        F.min(F.struct(F.negative("r").alias("neg"), F.col("dst").alias("dst"))).alias("b")
    )
    return best.select(
        F.col("src").alias("title"),
        F.col("b.dst").alias("best_target"),
        F.negative(F.col("b.neg")).alias("best_rank"),
    )


def rank_drift(saved: DataFrame, ranks: DataFrame) -> DataFrame:
    """Stored rank against a fresh rank, for titles on both sides."""
    old = saved.select("title", F.col("rank").alias("old_rank")).dropDuplicates()
    return old.join(ranks.select("title", F.col("rank").alias("new_rank")), "title").select(
        "title", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change")
    )


def rank_convergence(corpus: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Ranks after the last two rounds and how far the last round moved them."""
    kept: dict[int, DataFrame] = {}

    def keep(k: int, ranks: DataFrame) -> DataFrame | None:
        if k == rounds - 1:
            kept[k] = checkpoint(ranks)
            return kept[k]
        return None

    last = pagerank(seeded_state(corpus), rounds, DAMPING, on_round=keep)
    before = kept[rounds - 1].select("title", F.col("rank").alias("rank_9"))
    return before.join(last.select("title", F.col("rank").alias("rank_10")), "title").select(
        "title", "rank_9", "rank_10", (F.col("rank_10") - F.col("rank_9")).alias("delta")
    )


def rank_mass_by_round(corpus: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per round: number of titles, total rank, and rank lost to missing targets.

    The share lost in a round is what its senders send along non-empty
    links whose target is not a title: for round 1 every page line at 1/N,
    for later rounds every title at its previous rank.
    """
    seeded = seeded_state(corpus)
    pages = seeded.groupBy("title").agg(F.max("links").alias("links"))
    titles = pages.select(F.col("title").alias("dst"))

    def lost_factor(state: DataFrame) -> DataFrame:
        # rank fraction each sender loses: missing-target links / out-degree
        occ = link_slots(state, "rank").withColumnRenamed("out_degree", "deg")
        return occ.join(titles, "dst", "left_anti")

    first_lost = lost_factor(seeded).agg(
        F.sum(F.col("rank") / F.col("deg")).alias("lost")
    )
    later = checkpoint(
        lost_factor(pages.withColumn("rank", F.lit(1.0)))
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("missing"), F.max("deg").alias("deg"))
    )
    stored: dict[int, DataFrame] = {}

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        stored[k] = checkpoint(ranks)
        return stored[k]

    pagerank(seeded, rounds, DAMPING, on_round=keep)
    rows = []
    for k in range(1, rounds + 1):
        mass = stored[k].agg(
            F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank")
        )
        if k == 1:
            lost = first_lost
        else:
            lost = (
                later.join(stored[k - 1].withColumnRenamed("title", "src"), "src")
                .agg(F.sum(F.col("rank") / F.col("deg") * F.col("missing")).alias("lost"))
            )
        rows.append(
            mass.crossJoin(lost).select(
                F.lit(k).cast("int").alias("round"),
                "pages",
                "total_rank",
                F.coalesce("lost", F.lit(0.0)).alias("lost"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
