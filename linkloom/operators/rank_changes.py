"""How applying the edit feed moves the ranks of pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.corpus import unique_pages
from linkloom.operators.edits import merged_corpus
from linkloom.operators.rank import pagerank, seeded_state
from linkloom.session import scratch_path, write_and_read


def linker_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per link target: how many titles began (``gained``) and ceased (``lost``) to link to it.

    Each title's two link lists are compared where they meet, so only links
    that differ become rows of their own.
    """
    old, new = (
        unique_pages(state).select("title", F.col("links").alias(name))
        for state, name in ((before, "old"), (after, "new"))
    )
    none = F.array().cast("array<string>")
    lists = old.join(new, "title", "full").select(
        F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new")
    )

    def only_in(links: str, others: str, change: int) -> Column:
        found = F.array_except(links, others)
        return F.transform(found, lambda x: F.struct(x.alias("title"), F.lit(change).alias("change")))

    changed = lists.select(F.inline(F.concat(only_in("new", "old", 1), only_in("old", "new", -1))))
    return changed.where("title <> ''").groupBy("title").agg(
        F.count_if(F.col("change") > 0).alias("gained"),
        F.count_if(F.col("change") < 0).alias("lost"),
    )


def rank_changes(corpus: DataFrame, valid: DataFrame) -> DataFrame:
    """Each title's rank before and after the valid edits, with what may explain the change.

    ``edit_id`` is the title's own latest edit; without one, only edits of
    other pages moved it.  A title that exists on one side only has no rank on
    the other, and no ``factor``.
    """
    edited = write_and_read(
        merged_corpus(corpus, valid), scratch_path(corpus.sparkSession, "edited-corpus")
    )
    before, after = seeded_state(corpus), seeded_state(edited)
    latest = valid.groupBy("title").agg(
        F.max(F.struct("edit_ts", "edit_id"))["edit_id"].alias("edit_id")
    )
    return (
        pagerank(before).withColumnRenamed("rank", "old_rank")
        .join(pagerank(after).withColumnRenamed("rank", "new_rank"), "title", "full")
        .join(latest, "title", "left")
        .join(linker_changes(before, after), "title", "left")
        .select(
            "title", "old_rank", "new_rank",
            F.try_divide("new_rank", "old_rank").alias("factor"), "edit_id",
            F.coalesce("gained", F.lit(0)).cast("bigint").alias("linkers_gained"),
            F.coalesce("lost", F.lit(0)).cast("bigint").alias("linkers_lost"),
        )
    )
