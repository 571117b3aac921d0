"""How densely the pages around each page are linked.

Two different titles are neighbours if either links to the other.  Titles are numbered
by their number of neighbours, so that each pair points from its less linked title to the
more linked one.  A hub then has short lists of its own, however many titles point at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import title_edges
from linkloom.operators.ordering import with_positions
from linkloom.session import checkpoint, scratch_path, write_and_free, write_and_read


def neighbour_pairs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles with neighbours (title, id, neighbours), and the pairs of their ids (low, high)."""
    spark = pages.sparkSession
    edges = title_edges(pages).where("src <> dst")
    pairs = write_and_read(
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
        scratch_path(spark, "neighbours"),
    )
    counts = pairs.select(F.explode(F.array("a", "b")).alias("title")).groupBy("title").agg(
        F.count(F.lit(1)).alias("neighbours")
    )
    titles = write_and_read(
        with_positions(counts, [F.asc("neighbours"), F.asc("title")], "id"),
        scratch_path(spark, "linked-titles"),
    )
    numbered = (
        pairs.join(titles.select(F.col("title").alias("a"), F.col("id").alias("id_a")), "a")
        .join(titles.select(F.col("title").alias("b"), F.col("id").alias("id_b")), "b")
        .select(F.least("id_a", "id_b").alias("low"), F.greatest("id_a", "id_b").alias("high"))
    )
    return titles, write_and_read(numbered, scratch_path(spark, "neighbour-pairs"))


def link_triangles(pages: DataFrame) -> DataFrame:
    """Per title: neighbours, triangles (pairs of them that are neighbours too) and clustering.

    Clustering is the share of all pairs of neighbours, 0 below two neighbours.  A triangle is
    found once, at the pair of its two least linked titles, as a title that both point at.
    """
    titles, pairs = neighbour_pairs(pages)
    ahead = write_and_read(
        pairs.groupBy(F.col("low").alias("id")).agg(F.collect_list("high").alias("ahead")),
        scratch_path(pages.sparkSession, "neighbours-ahead"),
    )
    third = F.array_intersect("a.ahead", "b.ahead")
    found = (
        pairs.join(ahead.alias("a"), F.col("low") == F.col("a.id"))
        .join(ahead.alias("b"), F.col("high") == F.col("b.id"))
        .select("low", "high", third.alias("third"))
        .where(F.size("third") > 0)
    )
    ends = F.array(*(F.struct(F.col(c).alias("id"), F.size("third").alias("n")) for c in ("low", "high")))
    corners = F.concat(ends, F.transform("third", lambda x: F.struct(x.alias("id"), F.lit(1).alias("n"))))
    counts = found.select(F.explode(corners).alias("at")).groupBy(F.col("at.id").alias("id")).agg(
        F.sum("at.n").alias("triangles")
    )
    n, triangles = (F.coalesce(c, F.lit(0)).cast("long") for c in ("neighbours", "triangles"))
    known = titles.join(counts, "id", "left").drop("id")
    return pages.select("title").join(known, "title", "left").select(
        "title", n.alias("neighbours"), triangles.alias("triangles"),
        F.when(n > 1, triangles / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering"),
    )


def core_pages(pages: DataFrame) -> DataFrame:
    """Per title: neighbours and core, the largest k for which it is in a set of titles that each
    have at least k neighbours within the set.

    Every title starts from its number of neighbours and lowers it, round by round, to the
    largest k for which k neighbours still stand at k or more, until nothing changes.  The
    numbers of all neighbours travel as one array, which takes a few bytes per link.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles, pairs = neighbour_pairs(pages)
    links = checkpoint(
        pairs.select(F.col("low").alias("id"), F.col("high").alias("of"))
        .unionByName(pairs.select(F.col("high").alias("id"), F.col("low").alias("of"))),
        "id", partitions=parts,
    )
    cores = write_and_read(
        titles.select("id", F.col("neighbours").cast("int").alias("core")), scratch_path(pages.sparkSession, "cores")
    )
    while True:
        standing = links.join(cores, "id").groupBy(F.col("of").alias("id")).agg(
            F.sort_array(F.collect_list("core"), asc=False).alias("around")
        )
        reached = standing.select(
            "id", F.array_max(F.transform("around", lambda core, place: F.least(core, place + 1))).alias("reached")
        )
        new = write_and_free(
            cores.join(reached, "id").select(
                "id", F.least("core", "reached").alias("core"), (F.col("reached") < F.col("core")).alias("fell")
            ),
            scratch_path(pages.sparkSession, "cores"),
        )
        cores = new.select("id", "core")
        if new.where("fell").isEmpty():
            break
    known = titles.join(cores, "id").drop("id")
    return pages.select("title").join(known, "title", "left").select(
        "title", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("neighbours", "core"))
    )
