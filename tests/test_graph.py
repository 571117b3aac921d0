"""Graph algorithms on a built graph, checked against plain-Python versions."""

from __future__ import annotations

import math
import re

import pytest

import brute
from linkloom.operators import graph as G
from linkloom.session import checkpoint, write_and_read

# A made-up graph: a cycle, a chain into it, a two-page loop, self-links,
# repeated links, empty and unknown targets, and a page without links.
PAGES = {
    "A": ["B", "B", "", "Missing"],
    "B": ["C"],
    "C": ["A", "C"],
    "D": ["A"],
    "E": ["D", "F"],
    "F": ["E"],
    "G": [],
    "H": ["", "G", ""],
    "Ü": ["A", "Ü"],
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(t, links, 1) for t, links in PAGES.items()]
    return spark.createDataFrame(rows, "title string, links array<string>, line_count bigint")


def _labels(df):
    return {r["title"]: (r["component"], r["component_size"]) for r in df.collect()}


def _with_sizes(labels):
    sizes = {}
    for v in labels.values():
        sizes[v] = sizes.get(v, 0) + 1
    return {t: (v, sizes[v]) for t, v in labels.items()}


def test_weak_components(pages):
    assert _labels(G.weak_components(pages)) == _with_sizes(brute.weak_labels(PAGES))


def test_strong_components(pages):
    assert _labels(G.strong_components(pages)) == _with_sizes(brute.strong_labels(PAGES))


def test_textbook_rank(pages):
    ranks = {r["title"]: r["rank"] for r in G.textbook_rank(pages).collect()}
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-12)
    want = brute.textbook(PAGES)
    assert ranks.keys() == want.keys()
    for t, v in want.items():
        assert math.isclose(ranks[t], v, rel_tol=1e-9), t


def test_topic_rank(spark, pages):
    portals = spark.createDataFrame(
        [(1, "t", "A", 1.0), (1, "t", "E", 3.0), (2, "u", "Nowhere", 1.0)],
        "topic_id int, topic string, title string, weight double",
    )
    got = {(r["topic_id"], r["title"]): r["rank"] for r in G.topic_rank(pages, portals).collect()}
    want = {(1, t): v for t, v in brute.topic(PAGES, {"A": 1.0, "E": 3.0}).items()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9), k


def test_hits_matches_power_iteration(pages):
    rows = G.hits_scores(pages, rounds=5).collect()
    hub, auth = brute.hits(PAGES, 5)
    for r in rows:
        assert math.isclose(r["hub"], hub[r["title"]], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["authority"], auth[r["title"]], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(sum(r["hub"] ** 2 for r in rows), 1.0, rel_tol=1e-9)


def test_reciprocal_and_self_links(pages):
    pairs = {(r["page_a"], r["page_b"]) for r in G.reciprocal_links(pages).collect()}
    edges = brute.title_edges(PAGES)
    want = {(a, b) for a, b in edges if a < b and (b, a) in edges}
    assert pairs == want
    selfs = {r["title"]: r["self_links"] for r in G.self_linking_pages(pages).collect()}
    assert selfs == {"C": 1, "Ü": 1}


def test_wanted_and_orphan_pages(pages):
    wanted = {r["target"]: r["occurrences"] for r in G.wanted_pages(pages).collect()}
    assert wanted == {"Missing": 1}
    orphans = {r["title"] for r in G.orphan_pages(pages).collect()}
    linked = {b for a, b in brute.title_edges(PAGES) if a != b}
    assert orphans == set(PAGES) - linked


def test_seed_reach(spark, pages):
    portals = spark.createDataFrame(
        [(1, "t", "D", 1.0), (1, "t", "Nowhere", 1.0), (2, "u", "G", 2.0)],
        "topic_id int, topic string, title string, weight double",
    )
    got = {(r["topic_id"], r["title"]): r["hops"] for r in G.seed_reach(pages, portals).collect()}
    want = {}
    for topic, seeds in ((1, ["D", "Nowhere"]), (2, ["G"])):
        for t, h in brute.hops_from(PAGES, seeds, 3).items():
            want[(topic, t)] = h
    assert got == want


def test_two_hop_reach(pages):
    got = {r["title"]: (r["out_1"], r["out_2"]) for r in G.two_hop_reach(pages).collect()}
    assert got == brute.two_hop(PAGES)


def test_parts_in_a_row_take_few_jobs(spark):
    # Made up: twelve pairs of pages, each pair linking to the next.
    links = {}
    for i in range(12):
        links[f"a{i:02}"] = [f"b{i:02}"]
        links[f"b{i:02}"] = [f"a{i:02}", f"a{i + 1:02}"]
    pages = spark.createDataFrame(list(links.items()), "title string, links array<string>")
    spark.sparkContext.setJobGroup("parts-in-a-row", "strong components of pairs in a row")
    try:
        got = {r.title: (r.component, r.component_size) for r in G.strong_components(pages).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("parts-in-a-row"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {title: ("a" + title[1:], 2) for title in links}
    assert jobs < 300


def test_stored_links_are_sorted_once(spark):
    links = checkpoint(spark.range(1000).selectExpr("id % 7 AS a", "id AS b"), "a")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = links.join(spark.range(7).toDF("a"), "a")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_hits_rounds_do_not_move_links(spark, pages, monkeypatch):
    moved = []

    def write(df, path):
        if "/scores-" in path:
            moved.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write_and_read(df, path)

    monkeypatch.setattr(G, "write_and_read", write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        G.hits_scores(pages, rounds=2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moved == [2, 2, 2, 2]  # the scores and their sums


def test_two_hop_paths_hold_numbers(pages):
    plan = G.two_hop_reach(pages)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(a#\d+L, t#\d+L", plan), plan
