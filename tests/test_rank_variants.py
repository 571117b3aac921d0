"""Resolved links, link-spam rings and rank changes, checked against plain rules."""

from __future__ import annotations

import datetime as dt
import math

import brute
from linkloom.operators.rank_changes import linker_changes, rank_changes
from linkloom.operators.redirects import rank_with_redirects
from linkloom.operators.rings import link_spam_rings


def _line(title, *links):
    text = " ".join(f"[[{x}]]" for x in links)
    return f'<page><title>{title}</title><text xml:space="preserve">{text}</text></page>'


# A made-up corpus with labels, sections, lower-case and spaced targets, and a repeated title.
LINES = [
    _line("Hill", "river|the river", "River#Source", "", " hill ", "Lost|Hill"),
    _line("River", "Hill", "Hill#Top|top", "#Here"),
    _line("River", "sea"),
    _line("A|b", "A|b", "a|b"),
    _line("Sea"),
    "no page",
    None,
]


def _corpus(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def _resolve(link, titles):
    page = link.split("|")[0]
    for x in (link, page, page.split("#")[0]):
        tidy = x.strip(" ")
        for reading in (x, tidy[:1].upper() + tidy[1:]):
            if reading in titles:
                return reading
    return link


def _assert_close(got, want):
    assert got.keys() == want.keys()
    for title, rank in want.items():
        assert math.isclose(got[title], rank, rel_tol=1e-9), title


def test_links_count_for_the_page_they_mean(spark):
    titles = {brute.title_of(x) for x in LINES} - {None}
    plain = []
    for x in LINES:
        title = brute.title_of(x)
        plain.append(_line(title, *(_resolve(y, titles) for y in brute.links_of(x))) if title else x)
    got = {r["title"]: r["rank"] for r in rank_with_redirects(_corpus(spark, LINES)).collect()}
    _assert_close(got, brute.rank(list(enumerate(plain))))


def _brute_rings(pages):
    edges = brute.title_edges(pages)
    mutual = {t: [b for b in links if b != t and {(t, b), (b, t)} <= edges] for t, links in pages.items()}
    found = {}
    for labels in (brute.weak_labels(mutual), brute.strong_labels(pages)):
        for label in set(labels.values()):
            ring = [t for t in pages if labels[t] == label]
            links = [x for t in ring for x in pages[t] if x]
            inside = sum(x in ring for x in links)
            if 2 <= len(ring) <= len(pages) // 10 and inside * 2 > len(links):
                found |= {t: (label, len(ring), inside / len(links)) for t in ring}
    return found


def test_link_spam_rings(spark):
    pages = {f"Page {k}": ["Page 0"] for k in range(50)}
    pages |= {
        "Spam 1": ["Spam 2", "Spam 2", "Gone"], "Spam 2": ["Spam 3", ""], "Spam 3": ["Spam 1"],
        "Pair 1": ["Pair 2", "Page 1", "Page 2"], "Pair 2": ["Pair 1", "Page 3"],  # mostly outside
    }
    table = spark.createDataFrame(list(pages.items()), "title string, links array<string>")
    got = {r["title"]: tuple(r)[1:] for r in link_spam_rings(table).collect()}
    assert got == _brute_rings(pages)
    assert set(got) == {"Spam 1", "Spam 2", "Spam 3"}


def test_rank_changes_after_edits(spark):
    day = dt.datetime(2024, 1, 1)
    edits = [
        (1, "Sea", "edit", day, _line("Sea", "Hill")),
        (2, "Sea", "edit", day, _line("Sea", "Hill", "River")),  # a tie in time: the greater id wins
        (3, "River", "delete", day, None),
        (4, "Lake", "create", day, _line("Lake", "Sea")),
    ]
    valid = spark.createDataFrame(
        edits, "edit_id bigint, title string, action string, edit_ts timestamp, line string"
    )
    after = [x for x in LINES if brute.title_of(x) not in ("Sea", "River")] + [edits[1][4], edits[3][4]]
    rows = {r["title"]: r for r in rank_changes(_corpus(spark, LINES), valid).collect()}
    old, new = (brute.rank(list(enumerate(x))) for x in (LINES, after))
    _assert_close({t: r["old_rank"] for t, r in rows.items() if r["old_rank"] is not None}, old)
    _assert_close({t: r["new_rank"] for t, r in rows.items() if r["new_rank"] is not None}, new)
    assert {t: r["edit_id"] for t, r in rows.items()} == {
        "Sea": 2, "River": 3, "Lake": 4, "Hill": None, "A|b": None,
    }
    moved = {t: (r["linkers_gained"], r["linkers_lost"]) for t, r in rows.items()}
    assert moved == {"Sea": (1, 0), "River": (1, 0), "Hill": (1, 0), "Lake": (0, 0), "A|b": (0, 0)}
    assert rows["River"]["factor"] is None and rows["Lake"]["factor"] is None
    assert math.isclose(rows["Hill"]["factor"], new["Hill"] / old["Hill"], rel_tol=1e-9)


def test_only_changed_links_become_rows(spark):
    schema = "title string, links array<string>"
    before = spark.createDataFrame([("A", ["B", "B", "C", ""]), ("B", ["C"]), ("Gone", ["B"])], schema)
    after = spark.createDataFrame([("A", ["C", "D", "D"]), ("B", ["C"]), ("New", ["B", ""])], schema)
    changes = linker_changes(before, after)
    assert set(map(tuple, changes.collect())) == {("B", 1, 2), ("D", 1, 0)}
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
