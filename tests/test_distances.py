"""Reach, closeness, bridges and communities against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

import brute
from linkloom.operators.communities import link_communities
from linkloom.plans import jobs
from linkloom.plans import queries as Q
from test_cohesion import made_up_pages, neighbours


@pytest.fixture(scope="module", params=["made up", "corpus", "no links"])
def graph(request, spark, odd_dir):
    if request.param == "corpus":
        frame = Q.unique_pages(spark, odd_dir)
        return frame, {r["title"]: r["links"] for r in frame.collect()}
    pages = made_up_pages() if request.param == "made up" else {"A": ["A"], "B": []}
    frame = spark.createDataFrame(
        [(t, links, 1) for t, links in pages.items()],
        "title string, links array<string>, line_count bigint",
    )
    return frame, pages


def passes(pages):
    """Exact reach, closeness and bridge scores, by one breadth-first pass per title."""
    out = defaultdict(set)
    for a, b in brute.title_edges(pages):
        if a != b:
            out[a].add(b)
    reach, close, score = Counter(), Counter(), Counter()
    for start in pages:
        depth, paths, order = {start: 0}, Counter({start: 1}), [start]
        for a in order:
            for b in out[a]:
                if b not in depth:
                    depth[b] = depth[a] + 1
                    order.append(b)
                if depth[b] == depth[a] + 1:
                    paths[b] += paths[a]
        behind = Counter()
        for a in reversed(order[1:]):
            behind[a] = sum(
                paths[a] / paths[b] * (1 + behind[b]) for b in out[a] if depth[b] == depth[a] + 1
            )
            reach[a] += 1
            close[a] += 1 / depth[a]
            score[a] += behind[a]
    return reach, close, score


def chain(spark, length):
    rows = [(f"P{i}", [f"P{i + 1}"]) for i in range(length)]
    return spark.createDataFrame(rows, "title string, links array<string>")


def quality_of(community, near):
    """Share of neighbour pairs inside communities, less what chance would bring."""
    ends = sum(map(len, near.values()))
    total, inside = Counter(), 0
    for a, own in near.items():
        total[community[a]] += len(own)
        inside += sum(community[a] == community[b] for b in own)
    return inside / ends - sum((t / ends) ** 2 for t in total.values()) if ends else 0.0


def one_by_one(near):
    """Communities found by moving titles, then whole communities, in ascending order."""
    ends = sum(map(len, near.values()))
    group = {t: t for t in near}
    links = {a: Counter(dict.fromkeys(own, 1)) for a, own in near.items()}
    degree = {a: len(own) for a, own in near.items()}
    while ends:
        at, total, moves, again = {a: a for a in links}, Counter(degree), 0, True
        while again:
            again = False
            for a in sorted(links):
                total[at[a]] -= degree[a]
                weight = Counter({at[a]: 0})
                for b, n in links[a].items():
                    if a != b:
                        weight[at[b]] += n
                gain = {c: w - degree[a] * total[c] / ends for c, w in weight.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[at[a]] + 1e-9:
                    at[a], again, moves = best, True, moves + 1
                total[at[a]] += degree[a]
        if not moves:
            break
        group = {t: at[c] for t, c in group.items()}
        merged = defaultdict(Counter)
        for a, own in links.items():
            for b, n in own.items():
                merged[at[a]][at[b]] += n
        links = {c: merged[c] for c in set(at.values())}
        degree = {c: total[c] for c in links}
    return group


def test_communities(spark, graph, tmp_path):
    frame, pages = graph
    near = neighbours(pages)
    rows = jobs.link_communities_job(frame, str(tmp_path)).collect()
    community = {r["title"]: r["community"] for r in rows}
    assert len(rows) == len(pages) and community.keys() == pages.keys()
    members = defaultdict(list)
    for title, name in community.items():
        members[name].append(title)
    assert all(name == min(titles) for name, titles in members.items())
    assert all(r["community_size"] == len(members[r["community"]]) for r in rows)
    assert all(len(members[community[t]]) == 1 for t, own in near.items() if not own)
    reached = spark.read.parquet(str(tmp_path / "quality")).first()["quality"]
    assert reached == pytest.approx(quality_of(community, near))
    assert reached >= 0.9 * quality_of(one_by_one(near), near)
