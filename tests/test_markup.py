"""Title, text-block, link and out-degree extraction against the plain rules."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from linkloom.functions.markup import links_of, out_degree_of, title_of
from linkloom.operators import corpus as C

# Made-up page lines covering the markup's odd cases.
ODD_LINES = [
    (1, "<page><title>A</title><text>[[B]] [[C|label]] [[B]]</text></page>"),
    (2, "<title>old</title><title>New</title><text x='1'>[[A#Sec]] [[ A ]] [[]]</text>"),
    (3, "<title></title><text>[[A]]</text>"),
    (4, "<title>Old</title><title></title><text>[[A]]</text>"),
    (5, "<TITLE>Upper</TITLE><text>[[A]]</text>"),
    (6, "<title>T</title><comment>[[Out]]</comment><text>[[In]]</text><text>[[Two]]</text>"),
    (7, "<title>U</title><text>[[A]] [[B]]</text><text>[[C]]</text>"),
    (8, "<title>Open</title><text>[[A]] never closed"),
    (9, "<title>N</title><text>[[File:x.jpg|thumb|a [[Inner]] b]] [[Z]]</text>"),
    (10, "<title>E</title><text>[[]] [[A]] [[]] [[]]</text>"),
    (11, "<title>Tab\there</title><text>[[a]]</text>"),
    (12, ""),
    (13, "   "),
    (14, None),
    (15, "<title>D</title><text>[[C#]] [[x-----y]] [[p#####q]]</text>"),
    (15, "<title>D</title><text>[[C#]] [[x-----y]] [[p#####q]]</text>"),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_columns_follow_the_rules(spark):
    df = _frame(spark, ODD_LINES).select(
        "line_id",
        title_of("line").alias("title"),
        links_of("line").alias("links"),
        out_degree_of(links_of("line")).alias("deg"),
    )
    for r in df.collect():
        line = dict(ODD_LINES)[r["line_id"]]
        assert r["title"] == brute.title_of(line), r["line_id"]
        assert list(r["links"]) == brute.links_of(line), r["line_id"]
        assert r["deg"] == brute.out_degree(brute.links_of(line)), r["line_id"]


def test_link_graph_on_odd_lines(spark):
    got = {
        (r["line_id"], r["title"], tuple(r["links"]))
        for r in C.link_graph(_frame(spark, ODD_LINES)).collect()
    }
    want = {(i, t, tuple(links)) for i, t, links in brute.graph(ODD_LINES)}
    assert got == want


def test_page_count_and_line_counts(spark):
    df = _frame(spark, ODD_LINES)
    assert C.page_count(df).first()["n_pages"] == brute.n_pages(ODD_LINES)
    counts = C.line_counts(df).agg(F.sum("occurrences")).first()[0]
    assert counts == brute.n_pages(ODD_LINES)


def test_page_count_of_empty_corpus(spark):
    assert C.page_count(_frame(spark, [])).first()["n_pages"] == 0


def _table_rows(path):
    t = pq.read_table(path, columns=["line_id", "line"])
    return list(zip(t.column("line_id").to_pylist(), t.column("line").to_pylist()))


def test_graph_of_odd_table(spark, odd_dir):
    path = f"{odd_dir}/wiki_lines.parquet"
    got = {
        (r["line_id"], r["title"], tuple(r["links"]))
        for r in C.link_graph(spark.read.parquet(path)).collect()
    }
    want = {(i, t, tuple(links)) for i, t, links in brute.graph(_table_rows(path))}
    assert got == want


def test_unique_pages_prefers_non_empty_list(spark):
    rows = [
        (1, "<title>R</title><text>no links</text>"),
        (2, "<title>R</title><text>[[X]]</text>"),
        (3, "<title>R</title><text>[[]]</text>"),
    ]
    pages = C.unique_pages(C.link_graph(_frame(spark, rows))).collect()
    assert [(p["title"], list(p["links"]), p["line_count"]) for p in pages] == [("R", ["X"], 3)]


def test_without_copies_keeps_one_row_per_line_id(spark, tmp_path):
    many = [(100 + i % 500, f"line {i % 500}") for i in range(2000)]
    rows = ODD_LINES + [(1, ODD_LINES[0][1]), (7, ODD_LINES[6][1]), (7, ODD_LINES[6][1]), *many]
    frame = _frame(spark, rows)
    path = str(tmp_path / "lines")
    frame.repartition(3).write.parquet(path)
    want = sorted(map(tuple, frame.dropDuplicates(["line_id"]).collect()), key=repr)
    for corpus in (spark.read.parquet(path), frame):
        once = C.without_copies(corpus, line=F.col("line"))
        assert sorted(map(tuple, once.collect()), key=repr) == want
