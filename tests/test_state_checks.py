"""Checks of a stored rank state against a plain statement of its rules."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq

from linkloom.operators.state_checks import validate_saved_state


def _problems(rows):
    out = Counter()
    seen = Counter()
    for r in rows:
        key = (r["title"], r["rank"], tuple(r["links"]) if r["links"] is not None else None,
               r["rounds_done"])
        seen[key] += 1
        if seen[key] > 1:
            out[(r["title"], "copy")] += 1
        if r["links"] is None:
            out[(r["title"], "null_links")] += 1
        rank = r["rank"]
        if rank is None or math.isnan(rank) or math.isinf(rank) or rank < 1 - 0.85:
            out[(r["title"], "low_rank")] += 1
        if r["rounds_done"] is None or not 1 <= r["rounds_done"] <= 10:
            out[(r["title"], "bad_round")] += 1
    return out


def test_validate_saved_state(spark, odd_dir):
    path = f"{odd_dir}/saved_state.parquet"
    want = _problems(pq.read_table(path).to_pylist())
    got = Counter(
        (r["title"], r["problem"])
        for r in validate_saved_state(spark.read.parquet(path)).collect()
    )
    assert got == want
    assert sum(want.values()) > 0


def test_state_problems_on_made_up_rows(spark):
    # made-up state rows: a copy, a NULL list, NaN, a low rank and a bad round
    rows = [
        ("A", 1.0, ["B"], 4),
        ("A", 1.0, ["B"], 4),
        ("B", 0.15, None, 4),
        ("C", float("nan"), [], 11),
        ("D", 0.15000000000000002, [], 4),
    ]
    df = spark.createDataFrame(rows, "title string, rank double, links array<string>, rounds_done int")
    got = Counter((r["title"], r["problem"]) for r in validate_saved_state(df).collect())
    assert got == Counter(
        {("A", "copy"): 1, ("B", "null_links"): 1, ("B", "low_rank"): 1,
         ("C", "low_rank"): 1, ("C", "bad_round"): 1}
    )


def test_state_vs_corpus(spark, small_dir):
    import brute
    from linkloom.operators.corpus import link_graph, unique_pages
    from linkloom.operators.state_checks import state_vs_corpus

    lines = pq.read_table(f"{small_dir}/wiki_lines.parquet", columns=["line_id", "line"])
    rows = list(zip(lines.column("line_id").to_pylist(), lines.column("line").to_pylist()))
    corpus = {}
    for _, t, links in brute.graph(rows):
        corpus[t] = max(corpus.get(t, links), links)
    state = {
        r["title"]: r["links"] or []
        for r in pq.read_table(f"{small_dir}/saved_state.parquet").to_pylist()
    }
    want = {}
    for t in set(corpus) | set(state):
        if t not in corpus:
            want[t] = "state_only"
        elif t not in state:
            want[t] = "corpus_only"
        elif corpus[t] != state[t]:
            want[t] = "links_differ"
    pages = unique_pages(link_graph(spark.read.parquet(f"{small_dir}/wiki_lines.parquet")))
    got = {
        r["title"]: r["status"]
        for r in state_vs_corpus(spark.read.parquet(f"{small_dir}/saved_state.parquet"), pages)
        .collect()
    }
    assert got == want
