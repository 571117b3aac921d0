"""Checks of a stored rank state before it is resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import DAMPING
from linkloom.sources.state import clean_state


def validate_saved_state(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One row per problem found in a stored state.

    ``copy`` for each row beyond the first of a group of identical rows;
    ``null_links``, ``low_rank`` (NaN, infinite or below ``1 - d``) and
    ``bad_round`` (NULL or outside 1..10) for every row, copies included.
    """
    cols = state.columns
    copies = (
        state.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("title", F.explode(F.array_repeat(F.lit("copy"), (F.col("_n") - 1).cast("int"))).alias("problem"))
    )
    rank = F.col("rank")
    checks = F.array(
        F.when(F.col("links").isNull(), F.lit("null_links")),
        F.when(
            rank.isNull()
            | F.isnan(rank)
            | (rank == float("inf"))
            | (rank == float("-inf"))
            | (rank < F.lit(1.0 - damping)),
            F.lit("low_rank"),
        ),
        F.when(
            F.col("rounds_done").isNull() | ~F.col("rounds_done").between(1, 10),
            F.lit("bad_round"),
        ),
    )
    per_row = state.select("title", F.explode(checks).alias("problem")).where(
        F.col("problem").isNotNull()
    )
    return copies.unionByName(per_row)


def state_vs_corpus(state: DataFrame, pages: DataFrame) -> DataFrame:
    """Titles on one side only, or on both with different link lists."""
    s = clean_state(state).select("title", F.col("links").alias("s_links"))
    c = pages.select("title", F.col("links").alias("c_links"))
    joined = s.join(c, "title", "full")
    status = (
        F.when(F.col("c_links").isNull(), "state_only")
        .when(F.col("s_links").isNull(), "corpus_only")
        .when(F.col("s_links") != F.col("c_links"), "links_differ")
    )
    return joined.select("title", status.alias("status")).where(F.col("status").isNotNull())
