"""Links counted for the page they mean.

Writers link to ``Page|label``, ``Page#Section`` or ``page`` and mean ``Page``.
The plain rank rule compares targets exactly, so such links send their share
nowhere.  Here each target is first replaced by the title it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import DAMPING, ROUNDS
from linkloom.operators.corpus import link_graph, page_count
from linkloom.operators.rank import init_ranks, pagerank
from linkloom.session import checkpoint


def _tidy(target: Column) -> Column:
    """Without spaces around it and with an upper-case first character."""
    trimmed = F.trim(target)
    return F.concat(F.upper(F.substring(trimmed, 1, 1)), F.substr(trimmed, F.lit(2)))


def redirects(graph: DataFrame) -> DataFrame:
    """Targets that are no title but stand for one: (target, title).

    A target is read as written, then without its label, then without its
    section too, and each time also tidied; the first reading that is a title
    counts.  Every distinct target is looked up once, however often it is linked.
    """
    titles = checkpoint(graph.select("title").distinct())
    targets = graph.select(F.explode("links").alias("target")).where("target <> ''").distinct()
    page = F.substring_index("target", "|", 1)
    written = [F.col("target"), page, F.substring_index(page, "#", 1)]
    readings = F.array(*(reading for w in written for reading in (w, _tidy(w))))
    return (
        targets.select("target", F.posexplode(readings).alias("nth", "title"))
        .join(titles, "title")
        .groupBy("target")
        .agg(F.min_by("title", "nth").alias("title"))
        .where("title <> target")
    )


def resolve_links(graph: DataFrame) -> DataFrame:
    """Page lines ``(title, links)`` with each link replaced by the title it stands for.

    Links keep their order and repeats, and empty or unknown ones stay as they
    are, so no out-degree changes.
    """
    lines = checkpoint(graph.select(F.monotonically_increasing_id().alias("row"), "title", "links"))
    meant = checkpoint(redirects(lines).withColumnRenamed("title", "meant"))
    slots = lines.select("row", "title", F.posexplode_outer("links").alias("pos", "target"))
    slot = F.struct("pos", F.coalesce("meant", "target").alias("link"))
    return (
        slots.join(meant, "target", "left")
        .groupBy("row", "title")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .select("title", F.filter("slots", lambda s: s["pos"].isNotNull())["link"].alias("links"))
    )


def rank_with_redirects(
    corpus: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING
) -> DataFrame:
    """Rank a corpus with links to aliases, sections and lower-case titles resolved."""
    graph = resolve_links(link_graph(corpus))
    state = checkpoint(init_ranks(graph, page_count(corpus)).select("title", "rank", "links"))
    return pagerank(state, rounds, damping)
