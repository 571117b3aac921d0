"""The rank rounds against the plain rank rule, and stored-state round trips."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from linkloom.operators import rank as R
from linkloom.plans import jobs
from linkloom.session import checkpoint


def _rows(path):
    t = pq.read_table(path, columns=["line_id", "line"])
    return list(zip(t.column("line_id").to_pylist(), t.column("line").to_pylist()))


def _close(got: dict, want: dict):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rank_corpus_matches_rule(spark, request, folder):
    path = os.path.join(request.getfixturevalue(folder), "wiki_lines.parquet")
    got = {r["title"]: r["rank"] for r in R.rank_corpus(spark.read.parquet(path)).collect()}
    _close(got, brute.rank(_rows(path)))


def test_unlinked_page_gets_base_term(spark):
    df = spark.createDataFrame(
        [(1, "<title>Lonely</title><text>[[Elsewhere]]</text>")], "line_id bigint, line string"
    )
    assert R.rank_corpus(df, rounds=3).first()["rank"] == 0.15000000000000002


def test_state_round_trip_keeps_link_order(spark, tmp_path, odd_dir):
    state = spark.read.parquet(f"{odd_dir}/saved_state.parquet")
    back = jobs.state_round_trip(state, str(tmp_path / "state"))
    def key(r):
        return (r["title"], r["rank"], tuple(r["links"] or ()), r["rounds_done"])

    assert sorted(map(key, back.collect())) == sorted(map(key, state.collect()))


def test_history_ends_at_final_ranks(spark, small_dir, tmp_path):
    corpus = spark.read.parquet(f"{small_dir}/wiki_lines.parquet")
    history = jobs.rank_history_job(corpus, str(tmp_path / "history"))
    last = {r["title"]: r["rank"] for r in history.where("round = 10").collect()}
    _close(last, brute.rank(_rows(f"{small_dir}/wiki_lines.parquet")))
    assert history.select("round").distinct().count() == 10


def test_empty_and_titleless_corpora_rank_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "line_id bigint, line string")
    assert R.rank_corpus(empty).count() == 0
    # made-up lines that hold text but no page title
    titleless = spark.createDataFrame([(1, "   "), (2, "<text>[[A]]</text>")], "line_id bigint, line string")
    assert jobs.rank_lines_job(titleless, str(tmp_path / "out")).count() == 0


def test_round_moves_only_ranks_and_partial_sums(spark, small_dir):
    corpus = spark.read.parquet(f"{small_dir}/wiki_lines.parquet")
    seeded = checkpoint(R.seed_link_graph(corpus).select("title", "rank", "links"))
    graph = R.rank_graph(seeded)
    ranks = checkpoint(graph.apply(R.first_round_incoming(seeded), 0.85))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = graph.step(ranks, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # one exchange for (title, rank) by source, one for the partial sums by target
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_sweep_keeps_one_row_per_title(spark):
    state = spark.createDataFrame(
        [("A", 0.5, ["B"]), ("B", 0.5, ["A", "B"])], "title string, rank double, links array<string>"
    )
    graph = R.rank_graph(state)
    ranks = state.select("title", F.col("rank").alias("low"), F.col("rank").alias("high"))
    got = {r.title: (r.low, r.high) for r in graph.step(ranks, {"low": 0.5, "high": 1.0}).collect()}
    assert got == {"A": (0.5 + 0.5 * 0.25, 0.25), "B": (0.5 + 0.5 * 0.75, 0.75)}
