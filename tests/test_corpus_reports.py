"""Corpus reports and rank reports against plain statements of their rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from linkloom.plans import jobs
from linkloom.plans import queries as Q


def _table(tables_dir, name="wiki_lines"):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(tables):
    return [(r["line_id"], r["line"]) for r in _table(tables)]


@pytest.fixture(scope="module")
def kept(lines):
    """Title to its kept list and its number of page lines."""
    pages, many = {}, Counter()
    for _, title, links in brute.graph(lines):
        pages[title] = max(pages.get(title, links), links)
        many[title] += 1
    return {t: (links, many[t]) for t, links in pages.items()}


@pytest.fixture(scope="module")
def ranks(lines):
    return brute.rank(lines)


def test_text_blocks_and_links(spark, tables, lines):
    once = dict(brute.one_per_id(lines))
    blocks = {r["line_id"]: r["blocks"] for r in Q.extract_text_blocks(spark, tables).collect()}
    assert blocks == {i: brute.TEXT.findall(x or "") for i, x in once.items()}
    links = {r["line_id"]: r["links"] for r in Q.extract_links(spark, tables).collect()}
    assert links == {i: brute.links_of(x) for i, x in once.items()}


def test_file_ingest_report(spark, tables):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = set()
    for r in _table(tables):
        own = want[r["source_file"]]
        own[0] += 1
        if (r["source_file"], r["line_id"]) in seen:
            own[2] += 1
            continue
        seen.add((r["source_file"], r["line_id"]))
        own[1] += 1
        own[3] += bool(brute.title_of(r["line"]))
        own[4] += len((r["line"] or "").encode()) + 1
    columns = ["rows", "lines", "redelivered", "page_lines", "bytes"]
    got = Q.file_ingest_report(spark, tables).collect()
    assert {r["source_file"]: [r[c] for c in columns] for r in got} == dict(want)


def test_dead_ends_and_out_degrees(spark, tables, kept):
    dead = {r["title"]: r["line_count"] for r in Q.dead_end_pages(spark, tables).collect()}
    assert dead == {t: n for t, (links, n) in kept.items() if not any(links)}
    degrees = {r["out_degree"]: r["pages"] for r in Q.out_degree_histogram(spark, tables).collect()}
    assert degrees == Counter(brute.out_degree(links) for links, _ in kept.values())


def test_estimates_of_link_targets(spark, tables, lines):
    uses = Counter(x for _, _, links in brute.graph(lines) for x in links if x)
    estimate = Q.approx_distinct_targets(spark, tables).first()["distinct_targets"]
    assert abs(estimate - len(uses)) <= 0.05 * len(uses)
    total = uses.total()
    got = {r["target"]: r["count"] for r in Q.heavy_link_targets(spark, tables).collect()}
    assert {t for t, n in uses.items() if n > 0.001 * total} <= got.keys()
    for target, count in got.items():
        assert uses[target] >= 0.0005 * total and abs(count - uses[target]) <= 0.0005 * total


def test_rank_reports(spark, tables, kept, ranks):
    state = Q.final_rank_state(spark, tables).collect()
    assert {r["title"]: r["links"] for r in state} == {t: links for t, (links, _) in kept.items()}
    assert {r["rounds_done"] for r in state} == {10} and len(state) == len(ranks)
    assert all(math.isclose(r["rank"], ranks[r["title"]], rel_tol=1e-9) for r in state)

    total = sum(ranks.values())
    shares = {r["title"]: r["share"] for r in Q.normalized_ranks(spark, tables).collect()}
    assert shares.keys() == ranks.keys()
    assert all(math.isclose(s, ranks[t] / total, rel_tol=1e-9) for t, s in shares.items())

    spaces = defaultdict(list)
    for t, rank in ranks.items():
        space = t.split(":")[0] if ":" in t else ""
        known = ("Category", "File", "Template", "Help", "Portal", "Project")
        spaces[space if space in known else ""].append(rank)
    got = {r["namespace"]: r for r in Q.rank_by_namespace(spark, tables).collect()}
    assert got.keys() == spaces.keys()
    for space, own in spaces.items():
        assert got[space]["pages"] == len(own)
        assert math.isclose(got[space]["total_rank"], sum(own), rel_tol=1e-9)
        assert math.isclose(got[space]["max_rank"], max(own), rel_tol=1e-9)

    order = sorted(ranks.values())
    quantiles = {r["q"]: r["value"] for r in Q.approx_rank_quantiles(spark, tables).collect()}
    assert quantiles.keys() == {0.5, 0.9, 0.99, 0.999}
    for q, value in quantiles.items():
        low, high = ((q - 0.01) * len(order), (q + 0.01) * len(order))
        near = order[max(0, math.ceil(low) - 1) : min(len(order), math.floor(high))] or [order[-1]]
        assert near[0] * (1 - 1e-9) <= value <= near[-1] * (1 + 1e-9), q

    stored = {r["title"]: r["rank"] for r in _table(tables, "saved_state")}
    drift = {r["title"]: r for r in Q.rank_drift(spark, tables).collect()}
    assert drift.keys() == stored.keys() & ranks.keys()
    for t, r in drift.items():
        assert r["old_rank"] == stored[t] and math.isclose(r["new_rank"], ranks[t], rel_tol=1e-9)
        assert r["change"] == r["new_rank"] - r["old_rank"]


def test_ranking_of_two_folders_in_one_file(spark, tmp_path):
    """Made-up pages in two input folders, ranked together."""
    lines = [f"<title>P{k}</title><text>[[P{k * k % 7}]] [[P{k + 1}]]</text>" for k in range(9)]
    for name, own in (("a", lines[:4]), ("b", [*lines[4:], ""])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text("\n".join(own) + "\n", "utf-8")
    want = brute.rank(list(enumerate(lines)))
    for single in (False, True):
        out = tmp_path / f"out-{single}"
        jobs.rank_corpus_job(spark, f"{tmp_path}/a,{tmp_path}/b", str(out), single_file=single)
        files = sorted(out.glob("part-*"))
        rows = [x.split("\t") for f in files for x in f.read_text("utf-8").splitlines()]
        assert [t for t, _ in rows] == sorted(want, key=lambda t: (-want[t], t))
        assert all(math.isclose(float(r), want[t], rel_tol=1e-9) for t, r in rows)
        assert not single or len(files) == 1
