"""Triangles and cores against plain versions, on built graphs and a corpus."""

from __future__ import annotations

import random

import pytest

import brute
from linkloom.operators import cohesion
from linkloom.operators.cohesion import core_pages, link_triangles
from linkloom.plans import queries as Q


def neighbours(pages):
    near = {t: set() for t in pages}
    for a, b in brute.title_edges(pages):
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def triangles(near):
    out = {}
    for t, own in near.items():
        n = sum(b in near[a] for a in own for b in own if a < b)
        pairs = len(own) * (len(own) - 1) / 2
        out[t] = (len(own), n, n / pairs if pairs else 0.0)
    return out


def cores(near):
    """Peeling: titles with the fewest neighbours left go first."""
    left, out, k = {t: set(own) for t, own in near.items()}, {}, 0
    while left:
        t = min(left, key=lambda t: len(left[t]))
        k = max(k, len(left[t]))
        out[t] = (len(near[t]), k)
        for other in left.pop(t):
            left[other].discard(t)
    return out


def made_up_pages():
    pick, names = random.Random(2), [f"P{k}" for k in range(80)]
    pages = {t: pick.choices(names[:60], k=pick.choice([0, 1, 3, 9])) + ["", "Gone"] for t in names}
    pages["P0"] = names * 2  # a hub
    pages |= {f"chain {k}": [f"chain {k + 1}"] for k in range(9)} | {"chain 9": [], "alone": ["alone"]}
    return pages


@pytest.mark.parametrize("source", ["made up", "corpus", "no links"])
def test_triangles_and_cores(spark, odd_dir, source):
    if source == "corpus":
        frame = Q.unique_pages(spark, odd_dir)
        pages = {r["title"]: r["links"] for r in frame.collect()}
    else:
        pages = made_up_pages() if source == "made up" else {"A": ["A"], "B": []}
        frame = spark.createDataFrame(
            [(t, links, 1) for t, links in pages.items()],
            "title string, links array<string>, line_count bigint",
        )
    near = neighbours(pages)
    got = {r["title"]: tuple(r)[1:] for r in link_triangles(frame).collect()}
    assert got == triangles(near)
    assert {r["title"]: tuple(r)[1:] for r in core_pages(frame).collect()} == cores(near)


def test_core_rounds_move_links_once(spark, stored_plans):
    plans = stored_plans(cohesion, "write_and_free")
    frame = spark.createDataFrame(list(made_up_pages().items()), "title string, links array<string>")
    core_pages(frame).count()
    assert plans and all(plan.count("Exchange hashpartitioning(of#") == 1 for plan in plans)
    assert not any("Window" in plan for plan in plans)
