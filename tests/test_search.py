"""The search index against a plain-Python count of terms."""

from __future__ import annotations

import math
import re
from collections import Counter

import regex

import brute
from linkloom.operators import search
from linkloom.operators.search import build_search_index, look_up

# Made-up pages: entities, link markup, two text blocks, a repeated title, accents and digits.
LINES = [
    '<page><title>Red Hill</title><text a="skipped">Red&amp;blue [[River|the river]] 42</text></page>',
    "<page><title>Red Hill</title><text>red RED</text><text>hill&#39;s</text></page>",
    "<page><title>Río</title><text>río été x_y</text> outside</page>",
    "<page><title>Empty</title><text></text></page>",
    "no page at all",
    None,
]


def _terms(text):
    text = regex.sub(r"&[A-Za-z0-9#]*;", " ", text)
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def test_search_index(spark, tmp_path):
    want, titles = Counter(), set()
    for line in LINES:
        title = brute.title_of(line)
        if title:
            titles.add(title)
            for block in brute.TEXT.findall(line):
                want.update((term, title) for term in _terms(block.partition(">")[2]))
    want.update((term, title) for title in titles for term in _terms(title))
    holders = Counter(term for term, _ in want)

    corpus = spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, line string")
    ranks = spark.createDataFrame([(t, float(len(t))) for t in titles], "title string, rank double")
    path = str(tmp_path / "index")
    rows = build_search_index(corpus, ranks, path).collect()
    assert {(r["term"], r["title"]): r["occurrences"] for r in rows} == want
    for r in rows:
        weight = r["occurrences"] * math.log(len(titles) / holders[r["term"]])
        assert math.isclose(r["weight"], weight, rel_tol=1e-12, abs_tol=1e-12)
        assert r["rank"] == len(r["title"])

    hits = look_up(spark, path, "RED")
    assert [(r["title"], r["occurrences"]) for r in hits.collect()] == [("Red Hill", 4)]
    assert "EqualTo(term,red)" in hits._jdf.queryExecution().toString()


def test_rows_of_terms_move_once(spark, tmp_path, stored_plans):
    corpus = spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, line string")
    ranks = spark.createDataFrame([("Red Hill", 1.0)], "title string, rank double")
    plans = stored_plans(search, "write_and_read")
    build_search_index(corpus, ranks, str(tmp_path / "index"))
    assert len(plans) == 2
    assert not re.search(r"Exchange (rangepartitioning|hashpartitioning\(term#\d+, title)", "".join(plans))
