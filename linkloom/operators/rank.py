"""Damped link rank over the page graph.

The rank rule (``d`` is the damping factor, 0.85 by default)::

    r0(p) = 1 / N                  N = number of non-empty corpus lines
    rk(p) = (1 - d) + d * sum over link occurrences q -> p of r(k-1)(q) / out_degree(q)

Rank sent to a target that is not a page is lost and never redistributed, so
ranks do not sum to one.  Round 1 is sent by every page line, repeated titles
included; later rounds by each title from its kept link list.

Execution plan of the loop: the loop-invariant inputs (the title list and
the weighted edge list) are hash-partitioned once, by title and by source,
and checkpointed so they keep that partitioning.  Each round then needs a
single shuffle -- the partially aggregated contributions by target -- and
joins it to the titles and then to the edges without moving either.  Only
``(title, rank)`` is carried from round to round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import DAMPING, ROUNDS
from linkloom.operators.corpus import link_graph, link_slots, page_count
from linkloom.session import checkpoint

RoundHook = Callable[[int, DataFrame], DataFrame]


def _check(rounds: int, damping: float) -> None:
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    if not 0.0 <= damping <= 1.0:
        raise ValueError("damping must lie in [0, 1]")


def base_term(damping: float) -> float:
    """``1 - d`` computed in double precision (0.15000000000000002 for 0.85)."""
    return 1.0 - damping


def init_ranks(graph: DataFrame, count: DataFrame) -> DataFrame:
    """Give every page line the starting rank 1/N.

    ``count`` is the one-row output of :func:`page_count`, so broadcasting
    it is bounded by construction.
    """
    return graph.crossJoin(F.broadcast(count)).withColumn(
        "rank", F.try_divide(F.lit(1.0), F.col("n_pages").cast("double"))
    ).drop("n_pages")


def rank_contributions(state: DataFrame) -> DataFrame:
    """Every share sent along a non-empty link: ``rank / out_degree``."""
    return link_slots(state, "rank").select(
        "src",
        "position",
        "dst",
        F.try_divide(F.col("rank"), F.col("out_degree").cast("double")).alias("contribution"),
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Total share and number of link occurrences per target."""
    return contributions.groupBy("dst").agg(
        F.sum("contribution").alias("incoming"), F.count(F.lit(1)).alias("links")
    )


def update_ranks(
    pages: DataFrame, incoming: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """New rank of every page from the shares it received.

    Shares sent to targets that are not pages are dropped by the join; a page
    receiving nothing gets ``1 - d``.
    """
    received = incoming.select(F.col("dst").alias("title"), "incoming")
    return pages.join(received, "title", "left").withColumn(
        "rank",
        F.lit(base_term(damping)) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0)),
    ).drop("incoming")


def rank_step(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous round over a state ``(title, rank, links[, rounds_done])``.

    Every row sends its rank; titles are then collapsed to one page with its
    greatest link list, which is valid input for the next round.
    """
    incoming = sum_contributions(rank_contributions(state))
    aggs = [F.max("links").alias("links")]
    if "rounds_done" in state.columns:
        aggs.append((F.max("rounds_done") + 1).cast("int").alias("rounds_done"))
    pages = state.groupBy("title").agg(*aggs)
    return update_ranks(pages, incoming, damping).select(
        "title", "rank", "links", *(["rounds_done"] if "rounds_done" in state.columns else [])
    )


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """All pages by rank descending, equal ranks by title ascending."""
    return ranks.select("title", "rank").orderBy(F.desc("rank"), F.asc("title"))


def weighted_edges(pages: DataFrame) -> DataFrame:
    """Edges of the kept lists with their share factor.

    One row per distinct (src, dst): ``occurrences`` of the link and the
    source's ``out_degree``.  Repeated links are combined here so that each
    round joins one row per distinct pair.  Links to titles without a page stay:
    what they send is dropped when ranks are updated, which spares a join that
    would bring all links of a hub page to one task.
    """
    links = link_slots(pages)
    return links.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("out_degree").alias("out_degree")
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Edge rows per partition of the stored edge list (a row is two titles and
# two numbers, roughly 100 bytes in memory, so about 200 MB per partition).
EDGE_ROWS_PER_PARTITION = 2_000_000


def partitions_for(df: DataFrame, rows: int) -> int:
    """Partition count for a loop-invariant table of ``rows`` rows.

    It grows with the data, and it is never below the session's shuffle
    partition count, so the planner keeps the stored layout when it joins
    the table to a freshly shuffled one.
    """
    return max(_partitions(df), -(-rows // EDGE_ROWS_PER_PARTITION))


class RankGraph:
    """Loop-invariant inputs of the rank rounds, partitioned and checkpointed.

    ``titles`` is hash-partitioned by title and ``edges`` by source with the
    same partition count, so each round joins them without re-shuffling.
    """

    def __init__(self, pages: DataFrame, partitions: int | None = None):
        n = partitions or _partitions(pages)
        self.partitions = n
        self.pages = checkpoint(pages, "title", partitions=n)
        self.titles = self.pages.select("title")
        self.edges = checkpoint(weighted_edges(self.pages), "src", partitions=n)

    def step(self, ranks: DataFrame, damping: float | dict[str, float]) -> DataFrame:
        """One later round: ``(title, rank)`` in, ``(title, rank)`` out.

        With a dict of damping factors by column name, ``ranks`` has these columns in
        place of ``rank``, and one pass over the edges advances them all.
        """
        names = [*damping] if isinstance(damping, dict) else ["rank"]
        incoming = (
            self.edges.join(ranks.withColumnRenamed("title", "src"), "src")
            .groupBy("dst")
            .agg(*(
                F.sum(F.col(name) / F.col("out_degree") * F.col("occurrences")).alias(name)
                for name in names
            ))
        )
        return self.apply(incoming, damping)

    def apply(self, incoming: DataFrame, damping: float | dict[str, float]) -> DataFrame:
        """Damped new rank of every title from ``(dst, rank)``, the shares it received."""
        factors = damping if isinstance(damping, dict) else {"rank": damping}
        return self.titles.join(incoming.withColumnRenamed("dst", "title"), "title", "left").select(
            "title",
            *(
                (F.lit(1.0 - d) + F.lit(d) * F.coalesce(name, F.lit(0.0))).alias(name)
                for name, d in factors.items()
            ),
        )


def rank_graph(state: DataFrame) -> RankGraph:
    """The :class:`RankGraph` of a stored state's pages (greatest list per title).

    Its partition count follows the state's link slots, an upper bound of the
    edge count that costs one scan of the stored state.
    """
    slots = state.agg(F.sum(F.size("links"))).first()[0] or 0
    pages = state.groupBy("title").agg(F.max("links").alias("links"))
    return RankGraph(pages, partitions_for(state, slots))


def first_round_incoming(state: DataFrame) -> DataFrame:
    """Shares of round 1, sent by every row of a possibly repeated state."""
    return sum_contributions(rank_contributions(state)).select("dst", F.col("incoming").alias("rank"))


def pagerank(
    state: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    on_round: RoundHook | None = None,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Run ``rounds`` rounds from a state ``(title, rank, links)``.

    The state may repeat titles (a freshly seeded graph); round 1 is sent by
    every row and later rounds by each title from its greatest link list.
    ``on_round(k, ranks)`` is called after each round and may return a
    replacement frame (for instance the ranks read back from a stored
    table).  The state is read several times, so pass a stored one.  Returns
    ``(title, rank)``.
    """
    _check(rounds, damping)
    graph = rank_graph(state)
    ranks = graph.apply(first_round_incoming(state), damping)
    ranks = _after_round(1, ranks, on_round, checkpoint_every, rounds)
    for k in range(2, rounds + 1):
        ranks = graph.step(ranks, damping)
        ranks = _after_round(k, ranks, on_round, checkpoint_every, rounds)
    return ranks


def _after_round(
    k: int, ranks: DataFrame, on_round: RoundHook | None, every: int, last: int
) -> DataFrame:
    if on_round is not None:
        replaced = on_round(k, ranks)
        if replaced is not None:
            return replaced
    if every and k % every == 0 and k < last:
        return checkpoint(ranks)
    return ranks


def seed_link_graph(corpus: DataFrame) -> DataFrame:
    """Page lines with their starting rank 1/N (repeated titles kept)."""
    graph = link_graph(corpus)
    return init_ranks(graph, page_count(corpus))


def seeded_state(corpus: DataFrame) -> DataFrame:
    """The seeded page lines ``(title, rank, links)``, stored for the rounds."""
    return checkpoint(seed_link_graph(corpus).select("title", "rank", "links"))


def rank_corpus(
    corpus: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    on_round: RoundHook | None = None,
) -> DataFrame:
    """Raw page lines to ranks: extract, count N, seed, run the rounds."""
    return pagerank(seeded_state(corpus), rounds, damping, on_round)


def damping_sweep(
    corpus: DataFrame, dampings=(0.5, 0.7, 0.85, 0.95), rounds: int = ROUNDS
) -> DataFrame:
    """Ranks under several damping factors, computed in one pass per round.

    Returns ``(title, damping, rank)``.  The rounds keep one row per title, with a
    column for each factor.
    """
    for d in dampings:
        _check(rounds, d)
    seeded = seeded_state(corpus)
    graph = rank_graph(seeded)
    factors = {f"rank_{i}": float(d) for i, d in enumerate(dampings)}
    first = first_round_incoming(seeded).select("dst", *(F.col("rank").alias(name) for name in factors))
    ranks = graph.apply(first, factors)
    for k in range(2, rounds + 1):
        ranks = graph.step(ranks, factors)
        if k % 5 == 0 and k < rounds:
            ranks = checkpoint(ranks)
    each = [F.struct(F.lit(d).alias("damping"), F.col(name).alias("rank")) for name, d in factors.items()]
    return ranks.select("title", F.inline(F.array(*each)))


def rank_until_converged(
    corpus: DataFrame,
    tolerance: float = 1e-9,
    max_rounds: int = 200,
    damping: float = DAMPING,
) -> DataFrame:
    """Run rounds until no title's rank moves by ``tolerance`` or more.

    Rounds follow the corpus rule (round 1 from every page line, later
    rounds from kept lists).  Each round's ranks are checkpointed and the
    largest change is one distributed aggregate; the loop stops when it
    falls below ``tolerance`` or after ``max_rounds`` rounds.  Returns
    ``(title, rank, rounds)``.
    """
    _check(max_rounds, damping)
    seeded = seeded_state(corpus)
    graph = rank_graph(seeded)
    ranks = checkpoint(graph.apply(first_round_incoming(seeded), damping))
    done = 1
    while done < max_rounds:
        new = checkpoint(graph.step(ranks, damping))
        done += 1
        change = (
            new.join(ranks.withColumnRenamed("rank", "old"), "title")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("m"))
            .first()["m"]
        )
        ranks = new
        if change is None or change < tolerance:
            break
    return ranks.select("title", "rank", F.lit(done).cast("int").alias("rounds"))
