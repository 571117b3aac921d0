"""Reports and algorithms over the page graph of kept link lists.

``pages`` is the output of :func:`linkloom.operators.corpus.unique_pages`:
one row per title with its kept link list.  Link targets compare exactly
(case, spaces, ``|`` and ``#`` parts as written).

Iterative algorithms carry only small per-vertex columns between rounds,
join them to an edge table that is partitioned once, and cut their lineage
with reliable checkpoints.  Loops that run to a fixpoint test for it with a
single distributed count per round; no vertex or edge reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import DAMPING
from linkloom.functions.markup import out_degree_of
from linkloom.operators.corpus import kept_edges, link_slots
from linkloom.operators.ordering import with_positions
from linkloom.session import checkpoint, scratch_path, write_and_read


def titles_of(pages: DataFrame) -> DataFrame:
    return pages.select("title")


def link_edges(pages: DataFrame) -> DataFrame:
    """Weighted edge list: one row per distinct (src, dst) of the kept lists."""
    occ = kept_edges(pages).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences"))
    known = pages.select(F.col("title").alias("dst"), F.lit(True).alias("dst_is_page"))
    return occ.join(known, "dst", "left").select(
        "src", "dst", "occurrences", F.coalesce("dst_is_page", F.lit(False)).alias("dst_is_page")
    )


def title_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs between titles, self-links included."""
    once = pages.select("title", F.array_distinct("links").alias("links"))
    pairs = kept_edges(once).select("src", "dst")
    return pairs.join(pages.select(F.col("title").alias("dst")), "dst", "left_semi")


def in_degrees(pages: DataFrame) -> DataFrame:
    """Link occurrences and distinct linking titles pointing at every title."""
    incoming = (
        kept_edges(pages)
        .groupBy("dst")
        .agg(
            F.count(F.lit(1)).alias("in_links"),
            F.count_distinct("src").alias("linking_pages"),
        )
        .withColumnRenamed("dst", "title")
    )
    return titles_of(pages).join(incoming, "title", "left").select(
        "title",
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages"),
    )


def wanted_pages(pages: DataFrame) -> DataFrame:
    """Targets that are not titles, with how often and by how many pages."""
    targets = kept_edges(pages).groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("src").alias("linking_pages"),
    )
    return targets.join(pages.select(F.col("title").alias("target")), "target", "left_anti")


def orphan_pages(pages: DataFrame) -> DataFrame:
    """Titles no other title links to, with whether they link to themselves."""
    edges = kept_edges(pages)
    linked_by_other = edges.where(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("title")
    ).distinct()
    self_linked = (
        edges.where(F.col("src") == F.col("dst"))
        .select(F.col("src").alias("title"), F.lit(True).alias("self_linked"))
        .distinct()
    )
    return (
        titles_of(pages)
        .join(linked_by_other, "title", "left_anti")
        .join(self_linked, "title", "left")
        .select("title", F.coalesce("self_linked", F.lit(False)).alias("self_linked"))
    )


def dead_end_pages(pages: DataFrame) -> DataFrame:
    """Titles whose kept list has no non-empty link."""
    return pages.where(out_degree_of("links") == 0).select("title", "line_count")


def self_linking_pages(pages: DataFrame) -> DataFrame:
    """Titles linking to themselves, how often, and their out-degree."""
    self_links = F.size(F.filter("links", lambda x: x == F.col("title")))
    return (
        pages.select(
            "title",
            self_links.cast("bigint").alias("self_links"),
            out_degree_of("links").alias("out_degree"),
        )
        .where(F.col("self_links") > 0)
    )


def reciprocal_links(pages: DataFrame) -> DataFrame:
    """Unordered pairs of distinct titles linking to each other."""
    edges = title_edges(pages).where(F.col("src") != F.col("dst"))
    fwd = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b")
    )
    back = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b")
    )
    return fwd.join(back, ["page_a", "page_b"], "left_semi")


def out_degree_histogram(pages: DataFrame) -> DataFrame:
    """Number of titles per out-degree of the kept list."""
    return pages.groupBy(out_degree_of("links").alias("out_degree")).agg(
        F.count(F.lit(1)).alias("pages")
    )


def case_mismatched_links(pages: DataFrame) -> DataFrame:
    """Missing targets that hit a title once trimmed and first-letter upper-cased."""
    titles = pages.select(F.col("title").alias("fixed_title"))
    missing = (
        kept_edges(pages)
        .groupBy(F.col("dst").alias("target"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .join(pages.select(F.col("title").alias("target")), "target", "left_anti")
    )
    trimmed = F.trim(F.col("target"))
    fixed = F.concat(F.upper(F.substring(trimmed, 1, 1)), F.expr("substring(trim(target), 2)"))
    return (
        missing.withColumn("fixed_title", fixed)
        .join(titles, "fixed_title", "left_semi")
        .select("target", "fixed_title", "occurrences")
    )


def _unit_vector(scores: DataFrame) -> DataFrame:
    """Scores (id, score) divided by their Euclidean norm (unchanged when it is 0).

    The scores are stored first, so the norm (a one-row aggregate that
    reaches the driver as a single number) and the scaled vector both read
    the stored round instead of recomputing its lineage.
    """
    scores = write_and_read(scores, scratch_path(scores.sparkSession, "scores"))
    norm = scores.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0] or 0.0
    return scores.withColumn("score", F.col("score") / F.lit(norm)) if norm > 0 else scores


def hits_scores(pages: DataFrame, rounds: int = 20) -> DataFrame:
    """Hub and authority scores by power iteration on the title edges.

    Each round: authority = sum of hubs linking in, hub = sum of the new
    authorities linked to, each vector divided by its Euclidean norm unless
    that norm is zero.  Both vectors are stored every round, so each
    round's plan reads only the previous round's stored vector.

    The links are stored twice, by source and by target, so neither step moves them.
    A step shuffles one number per id and the partially added sums.  Titles that no
    link leads to, or that have none, score 0 and are added at the end.
    """
    titles, links = numbered_links(pages)
    by_source, by_target = checkpoint(links, "a"), checkpoint(links, "b")
    hub = titles.select("id", F.lit(1.0).alias("score"))
    auth = hub
    for _ in range(rounds):
        auth = _unit_vector(
            by_source.join(hub.withColumnRenamed("id", "a"), "a")
            .groupBy(F.col("b").alias("id")).agg(F.sum("score").alias("score"))
        )
        hub = _unit_vector(
            by_target.join(auth.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.sum("score").alias("score"))
        )
    return (
        titles.join(hub.withColumnRenamed("score", "hub"), "id", "left")
        .join(auth.withColumnRenamed("score", "authority"), "id", "left")
        .select("title", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")))
    )


def _fixpoint_changes(old: DataFrame, new: DataFrame, key: str, col: str) -> int:
    return (
        old.join(new.withColumnRenamed(col, "_new"), key)
        .where(F.col(col) != F.col("_new"))
        .count()
    )


def weak_components(pages: DataFrame) -> DataFrame:
    """Weakly connected parts, labelled by their smallest title."""
    return connected_parts(titles_of(pages), title_edges(pages))


def connected_parts(titles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Titles held together by ``pairs`` (src, dst), whichever way these point.

    Minimum-label propagation over undirected edges until no label changes.
    Each round also lets a vertex adopt the label of its label ("pointer
    jumping"), which shortens long chains to logarithmically many rounds.
    """
    n = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = pairs.where(F.col("src") != F.col("dst"))
    undirected = checkpoint(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .distinct(),
        "a",
        partitions=n,
    )
    labels = checkpoint(
        titles.select("title", F.col("title").alias("label")), "title", partitions=n
    )
    while True:
        offers = (
            undirected.join(labels.withColumnRenamed("title", "a"), "a")
            .select(F.col("b").alias("title"), "label")
        )
        best = checkpoint(labels.union(offers).groupBy("title").agg(F.min("label").alias("label")))
        jumped = (
            best.alias("v")
            .join(best.alias("l"), F.col("v.label") == F.col("l.title"), "left")
            .select(
                F.col("v.title").alias("title"),
                F.least(F.col("v.label"), F.coalesce(F.col("l.label"), F.col("v.label"))).alias(
                    "label"
                ),
            )
        )
        new = checkpoint(jumped, "title", partitions=n)
        if _fixpoint_changes(labels, new, "title", "label") == 0:
            labels = new
            break
        labels = new
    return _with_sizes(labels)


def _with_sizes(labels: DataFrame) -> DataFrame:
    """Titles with their part and its size.

    The sizes are stored first.  Both sides of the join are then freshly
    shuffled, so adaptive execution can split the titles of one giant part.
    """
    sizes = checkpoint(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "label").select(
        "title", F.col("label").alias("component"), "component_size"
    )


def numbered_links(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles as (title, id) and the distinct links between them as (a, b), both stored.

    Ids count from 1 in random order.  Loops over links carry them instead of titles.
    """
    spark = pages.sparkSession
    titles = write_and_read(
        with_positions(titles_of(pages), [F.xxhash64("title"), F.asc("title")], "id"),
        scratch_path(spark, "numbered-titles"),
    )
    edges = write_and_read(
        title_edges(pages)
        .join(titles.select(F.col("title").alias("src"), F.col("id").alias("a")), "src")
        .join(titles.select(F.col("title").alias("dst"), F.col("id").alias("b")), "dst")
        .select("a", "b"),
        scratch_path(spark, "numbered-links"),
    )
    return titles, edges


def strong_components(pages: DataFrame) -> DataFrame:
    """Strongly connected parts, labelled by their smallest title.

    In each pass every title finds the first title that leads to it and the first that it
    leads to, well-linked titles coming first.  Where both are the same, it belongs to that
    title's part.  Parts never reach across links whose ends differ in either, so these links
    are dropped, and the next pass works on what is left.  Titles without links left are
    parts of their own.
    """
    spark = pages.sparkSession
    titles, links = numbered_links(pages)
    live = links.where("a <> b")
    found = scratch_path(spark, "strong-parts")
    number = 0
    while not live.isEmpty():
        number += 1
        ends = _first_titles(live)
        ends.where("before = after").select("id", F.col("before").alias("root")).write.parquet(
            f"{found}/pass={number}"
        )
        open_ends = ends.where("before <> after").select("id", F.struct("before", "after").alias("ends"))
        live = write_and_read(
            live.join(open_ends.toDF("a", "ends_a"), "a").join(open_ends.toDF("b", "ends_b"), "b")
            .where("ends_a = ends_b").select("a", "b"),
            scratch_path(spark, "links-left"),
        )
    if not number:
        return titles.select("title", F.col("title").alias("component"), F.lit(1).cast("long").alias("component_size"))
    placed = titles.join(spark.read.parquet(found), "id", "left").select(
        "title", F.coalesce("pass", F.lit(0)).alias("pass"), F.coalesce("root", "id").alias("root")
    )
    parts = checkpoint(
        placed.groupBy("pass", "root").agg(
            F.min("title").alias("component"), F.count(F.lit(1)).alias("component_size")
        )
    )
    return placed.join(parts, ["pass", "root"]).select("title", "component", "component_size")


def _first_titles(links: DataFrame) -> DataFrame:
    """Per linked id: before, the first title that leads to it, and after, the first it leads to.

    Both count the title itself.  The order is by links in or out, whichever are fewer, most
    first, then by id.  Only titles that found an earlier one pass it on.
    """
    spark = links.sparkSession
    ways = checkpoint(
        links.select(F.col("a").alias("id"), F.col("b").alias("to"), F.lit(True).alias("ahead"))
        .unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("to"), F.lit(False).alias("ahead"))),
        "id",
    )
    fewer = F.least(F.count_if("ahead"), F.count_if(~F.col("ahead")), F.lit((1 << 22) - 1))
    place = F.lit((1 << 22) - 1) - F.col("fewer")
    rank = F.shiftleft(place, 40).bitwiseOR(F.col("id"))
    first = write_and_read(
        ways.groupBy("id").agg(fewer.alias("fewer")).select(
            "id", rank.alias("before"), rank.alias("after"), F.lit(True).alias("moved")
        ),
        scratch_path(spark, "first-titles"),
    )
    while not first.where("moved").isEmpty():
        offers = (
            ways.join(first.where("moved"), "id")
            .groupBy(F.col("to").alias("id"))
            .agg(
                F.min(F.when(F.col("ahead"), F.col("before"))).alias("new_before"),
                F.min(F.when(~F.col("ahead"), F.col("after"))).alias("new_after"),
            )
        )
        moved = (F.least("before", "new_before") < F.col("before")) | (
            F.least("after", "new_after") < F.col("after")
        )
        first = write_and_read(
            first.drop("moved").join(offers, "id", "left").select(
                "id", F.least("before", "new_before").alias("before"),
                F.least("after", "new_after").alias("after"), moved.alias("moved"),
            ),
            scratch_path(spark, "first-titles"),
        )
    return first


def seed_reach(pages: DataFrame, portals: DataFrame, max_hops: int = 3) -> DataFrame:
    """Least number of links from a topic's seed titles to every title within
    ``max_hops``, found by breadth-first expansion per topic."""
    edges = checkpoint(title_edges(pages))
    seeds = (
        portals.select("topic_id", "title")
        .distinct()
        .join(titles_of(pages), "title", "left_semi")
        .select("topic_id", "title", F.lit(0).alias("hops"))
    )
    reached = checkpoint(seeds)
    frontier = reached
    for h in range(1, max_hops + 1):
        step = (
            frontier.select("topic_id", F.col("title").alias("src"))
            .join(edges, "src")
            .select("topic_id", F.col("dst").alias("title"))
            .distinct()
        )
        new = step.join(reached, ["topic_id", "title"], "left_anti").select(
            "topic_id", "title", F.lit(h).alias("hops")
        )
        frontier = checkpoint(new)
        reached = checkpoint(reached.unionByName(frontier))
    return reached.select("topic_id", "title", F.col("hops").cast("int").alias("hops"))


def two_hop_reach(pages: DataFrame) -> DataFrame:
    """Distinct other titles within one and within two links of each title.

    Each title's out-neighbour set is built once as an array; paths of two
    links are formed by joining a title's edges to those arrays (one row per
    intermediate title, so a heavily linked title is one row on its side of
    the join) and deduplicated per source by a partially aggregated distinct.
    Numbers stand for titles, since there are far more such paths than links.
    """
    titles, edges = numbered_links(pages)
    adjacency = edges.groupBy(F.col("a").alias("b")).agg(F.collect_set("b").alias("next"))
    one = edges.select("a", F.col("b").alias("t"))
    two = edges.join(adjacency, "b").select("a", F.explode("next").alias("t"))
    reach = (
        one.withColumn("d1", F.lit(1))
        .union(two.withColumn("d1", F.lit(0)))
        .where(F.col("a") != F.col("t"))
        .groupBy("a", "t")
        .agg(F.max("d1").alias("d1"))
        .groupBy(F.col("a").alias("id"))
        .agg(
            F.sum("d1").cast("bigint").alias("out_1"),
            F.count(F.lit(1)).alias("out_2"),
        )
    )
    return titles.join(reach, "id", "left").select(
        "title",
        F.coalesce("out_1", F.lit(0)).cast("bigint").alias("out_1"),
        F.coalesce("out_2", F.lit(0)).cast("bigint").alias("out_2"),
    )


def textbook_rank(pages: DataFrame, rounds: int = 10, damping: float = DAMPING) -> DataFrame:
    """Rank that sums to one: teleport ``(1-d)/P`` and dangling mass spread evenly.

    Only link occurrences whose target is a title count; a title without any
    is dangling and its rank is shared by all titles.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = checkpoint(
        kept_edges(pages)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .join(pages.select(F.col("title").alias("dst")), "dst", "left_semi")
    )
    counting = pairs.groupBy("src").agg(F.sum("occurrences").alias("c"))
    edges = checkpoint(pairs.join(counting, "src"), "src", partitions=n)
    titles = checkpoint(
        titles_of(pages)
        .join(counting.withColumnRenamed("src", "title"), "title", "left")
        .select("title", F.col("c").isNull().alias("dangling")),
        "title",
        partitions=n,
    )
    p = float(titles.count())
    if p == 0:
        return titles.select("title", F.lit(None).cast("double").alias("rank"))
    ranks = titles.select("title", F.lit(1.0 / p).alias("rank"))
    for _ in range(rounds):
        ranks = checkpoint(ranks)
        dangling = (
            ranks.join(titles.where("dangling"), "title", "left_semi")
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)))
            .first()[0]
        )
        shares = (
            edges.join(ranks.withColumnRenamed("title", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") / F.col("c") * F.col("occurrences")).alias("incoming"))
            .withColumnRenamed("dst", "title")
        )
        ranks = titles.join(shares, "title", "left").select(
            "title",
            (
                F.lit((1.0 - damping) / p)
                + F.lit(damping)
                * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling / p))
            ).alias("rank"),
        )
    return ranks


def topic_rank(
    pages: DataFrame, portals: DataFrame, rounds: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Per-topic rank that restarts only at the topic's seed pages.

    ``s(p)`` is the seed weight share, ``r`` starts at ``s`` and each round
    ``r(p) = (1-d) s(p) + d * sum r(q)/out_degree(q)`` over links q -> p.
    Only non-zero entries are carried, so the work per topic follows the
    part of the graph its seeds reach.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles = titles_of(pages)
    edges = checkpoint(
        link_slots(pages)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.max("out_degree").alias("out_degree"))
        .join(titles.withColumnRenamed("title", "dst"), "dst", "left_semi"),
        "src",
        partitions=n,
    )
    seeds = portals.select("topic_id", "title", "weight").join(titles, "title", "left_semi")
    totals = seeds.groupBy("topic_id").agg(F.sum("weight").alias("total"))
    restart = checkpoint(
        seeds.join(totals, "topic_id").select(
            "topic_id", "title", (F.col("weight") / F.col("total")).alias("s")
        )
    )
    ranks = restart.select("topic_id", "title", F.col("s").alias("rank"))
    for k in range(1, rounds + 1):
        spread = (
            edges.join(ranks.withColumnRenamed("title", "src"), "src")
            .groupBy("topic_id", "dst")
            .agg(F.sum(F.col("rank") / F.col("out_degree") * F.col("occurrences")).alias("inc"))
            .withColumnRenamed("dst", "title")
        )
        ranks = spread.join(restart, ["topic_id", "title"], "full").select(
            "topic_id",
            "title",
            (
                F.lit(1.0 - damping) * F.coalesce("s", F.lit(0.0))
                + F.lit(damping) * F.coalesce("inc", F.lit(0.0))
            ).alias("rank"),
        )
        if k % 5 == 0 and k < rounds:
            ranks = checkpoint(ranks)
    return ranks.where(F.col("rank") > 0).select(
        F.col("topic_id").cast("int").alias("topic_id"), "title", "rank"
    )
