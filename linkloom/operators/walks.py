"""Rank estimated from simulated random walks (Monte Carlo).

``walks`` walkers start at every title.  At each step a walker stops with
probability ``1 - d``; otherwise it follows one of its page's link slots
chosen uniformly among ``out_degree`` slots.  A walker whose slot is an
empty link or a target that is not a title is lost, exactly as rank sent
there is lost.  With ``V(p)`` the visits to ``p`` summed over all walkers,
``(1 - d) * V(p) / walks`` is an unbiased estimate of the fixed point of
``r(p) = (1 - d) + d * sum r(q) / out_degree(q)``, the rank rule run to
convergence.

The state is the number of walkers at each title.  What a walker does is read
from a seeded hash of title, walker and step, so equal seeds give equal
results.  Steps continue until no walker is left; the walker population
shrinks geometrically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import DAMPING
from linkloom.functions.markup import out_degree_of
from linkloom.session import checkpoint

#: Walkers of one title that are moved together; a hub's walkers fill many such groups.
GROUP = 10_000
_PARTS = 1_000_000


def _targets(damping: float, seed: int, step: int) -> Column:
    """Where each walker of a group goes: a link of its page, or null if it stops."""

    def target(walker: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64("title", walker, F.lit(seed), F.lit(step)), 1)
        slot = (F.floor(draw / _PARTS) % F.col("deg")).cast("int")
        return F.when(draw % _PARTS < int(damping * _PARTS), F.get("links", slot))

    first = F.col("group") * GROUP
    return F.transform(F.sequence(first, F.least(first + GROUP, F.col("n")) - 1), target)


def random_walk_rank(
    pages: DataFrame, walks: int = 16, damping: float = DAMPING, seed: int = 7
) -> DataFrame:
    """Monte Carlo rank estimate for every title: ``(title, rank)``."""
    n_parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graph = checkpoint(
        pages.select("title", "links", out_degree_of("links").alias("deg")),
        "title",
        partitions=n_parts,
    )
    titles = graph.select("title")
    walkers = graph.select("title", F.lit(walks).cast("long").alias("n"))
    visits = walkers
    step = 0
    while True:
        step += 1
        groups = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / GROUP))
        moved = (
            walkers.join(graph.where("deg > 0"), "title")
            .select("title", "n", "links", "deg", F.explode(groups).alias("group"))
            .select(F.explode(_targets(damping, seed, step)).alias("title"))
            .where("title <> ''")
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("n"))
            .join(titles, "title", "left_semi")
        )
        walkers = checkpoint(moved, "title", partitions=n_parts)
        if walkers.isEmpty():
            break
        visits = visits.unionByName(walkers)
        if step % 8 == 0:
            visits = checkpoint(visits.groupBy("title").agg(F.sum("n").alias("n")))
    total = visits.groupBy("title").agg(F.sum("n").alias("v"))
    return titles.join(total, "title", "left").select(
        "title",
        (F.lit(1.0 - damping) * F.coalesce("v", F.lit(0)) / F.lit(float(walks))).alias("rank"),
    )
