"""Rings of pages that link mostly to each other, a common form of link spam."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.corpus import kept_edges
from linkloom.operators.graph import (
    connected_parts,
    reciprocal_links,
    strong_components,
    titles_of,
)
from linkloom.session import checkpoint


def _rings(pages: DataFrame, parts: DataFrame, largest: int) -> DataFrame:
    """The parts with 2 to ``largest`` titles that send most of their links inside."""
    members = checkpoint(
        parts.where(F.col("component_size").between(2, largest)).select(
            "title", F.col("component").alias("ring"), F.col("component_size").alias("ring_size")
        )
    )
    links = (
        kept_edges(pages)
        .join(members.select(F.col("title").alias("src"), "ring"), "src")
        .groupBy("ring", F.col("dst").alias("title"))
        .agg(F.count(F.lit(1)).alias("links"))
        .join(members.select("ring", "title", F.lit(1).alias("inside")), ["ring", "title"], "left")
    )
    shares = links.groupBy("ring").agg(
        (F.sum(F.col("links") * F.coalesce("inside", F.lit(0))) / F.sum("links")).alias("inside_share")
    )
    return members.join(shares.where("inside_share > 0.5"), "ring").select(
        "title", "ring", "ring_size", "inside_share"
    )


def link_spam_rings(pages: DataFrame) -> DataFrame:
    """Titles in a ring: (title, ring, ring_size, inside_share).

    A ring is a strongly connected part, or a set of titles held together by
    mutual links, that has at most a tenth of all titles and sends more than
    half of its links to itself.  A title in both kinds counts for the first.
    ``ring`` is the ring's smallest title.
    """
    largest = pages.count() // 10
    mutual = reciprocal_links(pages).toDF("src", "dst")
    strong = checkpoint(_rings(pages, strong_components(pages), largest))
    by_pairs = _rings(pages, connected_parts(titles_of(pages), mutual), largest)
    return strong.unionByName(by_pairs.join(strong.select("title"), "title", "left_anti"))
