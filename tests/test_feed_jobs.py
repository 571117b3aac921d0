"""Jobs on the edit feed and on page dumps: restarts, late edits, busy editors."""

from __future__ import annotations

import datetime as dt
import random

import brute
from linkloom.operators import edits as E
from linkloom.plans import jobs
from linkloom.sources.corpus import read_page_dumps
from linkloom.streaming import edits as S

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.EDIT_SCHEMA)


def edit(edit_id, minute, editor, title="A", action="edit"):
    """A made-up edit, ``minute`` minutes after noon."""
    at = T0 + dt.timedelta(minutes=minute)
    return edit_id, title, action, at, at, editor, f"<title>{title}</title>", None


def deliver(spark, feed, *rows):
    spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(str(feed))


def test_hourly_counts_go_on_after_a_restart(spark, tmp_path):
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))

    def run():
        S.edits_per_hour(S.read_edit_stream(spark, feed), table, ckpt).awaitTermination()
        rows = S.read_edits_per_hour(spark, table).orderBy("window_start").collect()
        return [(r["edits"], r["pages"], r["editors"], r["deletes"]) for r in rows]

    deliver(spark, feed, edit(1, 0, 7), edit(2, 5, None, "B"), edit(3, 70, 7))
    assert run() == [(2, 2, 1, 0), (1, 1, 1, 0)]
    # edit 1 comes again, and two late ones
    deliver(spark, feed, edit(1, 0, 7), edit(4, 9, 7), edit(5, 59, 8, "B", "delete"))
    assert run() == [(4, 2, 2, 1), (1, 1, 1, 0)]


def batches_of_small_files(spark, folder, job, batch_bytes):
    """How many batches ``job`` takes for a feed of four small files."""
    feed, table, ckpt = (str(folder / n) for n in ("feed", "table", "ckpt"))
    for k in range(4):
        deliver(spark, feed, edit(k, k, 7), edit(k + 10, k, 7, "B"))
    job(S.read_edit_stream(spark, feed, batch_bytes), table, ckpt).awaitTermination()
    return len(list((folder / "ckpt" / "commits").glob("[0-9]*")))


def test_hourly_counts_take_small_files_together(spark, tmp_path):
    assert batches_of_small_files(spark, tmp_path / "all", S.edits_per_hour, 1 << 20) == 1
    assert batches_of_small_files(spark, tmp_path / "each", S.edits_per_hour, 1) == 4
    for name in ("all", "each"):
        rows = S.read_edits_per_hour(spark, str(tmp_path / name / "table")).collect()
        assert [(r["edits"], r["pages"], r["editors"]) for r in rows] == [(8, 2, 1)]


def test_latest_versions_take_small_files_together(spark, tmp_path):
    for size, batches in ((1 << 20, 1), (1, 4)):
        folder = tmp_path / str(size)
        assert batches_of_small_files(spark, folder, S.latest_page_versions, size) == batches
        rows = S.read_latest_versions(spark, str(folder / "table")).orderBy("title").collect()
        assert [(r["title"], r["edit_id"], r["edits"]) for r in rows] == [("A", 3, 4), ("B", 13, 4)]


def test_sessions_take_small_files_together(spark, tmp_path):
    assert batches_of_small_files(spark, tmp_path, S.editor_sessions, 1 << 20) == 1
    rows = S.read_editor_sessions(spark, str(tmp_path / "table")).collect()
    assert [(r["editor_id"], r["edits"], r["pages"]) for r in rows] == [(7, 8, 2)]


def test_ingestion_takes_small_files_together(spark, tmp_path):
    feed, table, bad, ckpt = (str(tmp_path / n) for n in ("feed", "table", "bad", "ckpt"))
    for k in range(4):
        deliver(spark, feed, edit(k, k, 7), edit(k + 10, k, 7, action="unknown"))
    for query in S.ingest_edit_feed(S.read_edit_stream(spark, feed), table, bad, ckpt):
        query.awaitTermination()
    for name in ("valid", "quarantine"):
        assert len(list((tmp_path / "ckpt" / name / "commits").glob("[0-9]*"))) == 1
    assert sorted(r["edit_id"] for r in S.read_ingested(spark, table).collect()) == [0, 1, 2, 3]
    assert spark.read.parquet(bad).count() == 4


def test_edit_wars_take_small_files_together(spark, tmp_path):
    assert batches_of_small_files(spark, tmp_path, S.edit_wars, 1 << 20) == 1
    assert S.read_edit_wars(spark, str(tmp_path / "table")).isEmpty()


def test_a_late_edit_joins_two_sessions(spark, tmp_path):
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))

    def run():
        S.editor_sessions(S.read_edit_stream(spark, feed), table, ckpt).awaitTermination()
        rows = S.read_editor_sessions(spark, table).orderBy("editor_id", "session_start").collect()
        return [(r["editor_id"], r["edits"], r["pages"]) for r in rows]

    deliver(spark, feed, edit(1, 0, 7), edit(2, 40, 7, "B"), edit(3, 0, 8), edit(4, 0, None))
    assert run() == [(7, 1, 1), (7, 1, 1), (8, 1, 1)]
    deliver(spark, feed, edit(5, 20, 7))
    assert run() == [(7, 3, 2), (8, 1, 1)]


def test_sessions_do_not_depend_on_block_size(spark):
    minutes = [0, 10, 45, 80, 109, 139, 140, 140, 500]
    rows = [edit(100 * who + i, m, who) for who in (1, 2, 3) for i, m in enumerate(minutes)]
    edits = spark.createDataFrame(rows, SCHEMA)
    want = [(who, n) for who in (1, 2, 3) for n in (2, 1, 2, 3, 1)]
    for block in (1, 2, 5, 1000):
        got = E.editor_sessions(edits, block_rows=block).orderBy("editor_id", "session_start")
        assert [(r["editor_id"], r["edits"]) for r in got.collect()] == want, block


def test_later_merges_replace_earlier_ones(spark, tmp_path):
    table = str(tmp_path / "corpus")
    lines = [(1, "<title>A</title>old"), (2, "<title>A</title>older"), (3, "<title>B</title>")]
    jobs.store_corpus_table(spark.createDataFrame(lines, "line_id bigint, line string"), table)
    for rows, want in (
        ([edit(1, 0, 7, "A", "delete"), edit(2, 0, 7, "C")], [("B", 3, None), ("C", None, 2)]),
        ([edit(3, 9, 7, "A")], [("A", None, 3), ("B", 3, None), ("C", None, 2)]),
        ([edit(3, 9, 7, "A")], [("A", None, 3), ("B", 3, None), ("C", None, 2)]),
    ):
        got = jobs.merge_edits_job(spark, table, spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((r["title"], r["line_id"], r["edit_id"]) for r in got) == want
    assert spark.read.parquet(f"{table}/merge=3").isEmpty()


def test_merges_keep_the_newest_edit_whatever_happens(spark, tmp_path):
    table = tmp_path / "corpus"

    def merge(*rows):
        merged = jobs.merge_edits_job(spark, str(table), spark.createDataFrame(list(rows), SCHEMA))
        return sorted((r["title"], r["line_id"], r["edit_id"]) for r in merged.collect())

    lines = [(1, "<title>A</title>"), (2, "<title>B</title>"), (3, "<title>C</title>")]
    jobs.store_corpus_table(spark.createDataFrame(lines, "line_id bigint, line string"), str(table))
    edits = [edit(10, 30, 7, "A"), edit(11, 30, 7, "B", "delete"), edit(12, 30, 7, "B", "create")]
    want = [("A", None, 10), ("B", None, 12), ("C", 3, None)]
    for _ in range(5):
        assert merge(*edits) == want
    # older edits that arrive late, one of them in the same minute
    assert merge(edit(20, 5, 7, "A", "delete"), edit(9, 30, 7, "A")) == want
    # a merge that stopped before it wrote its rows leaves a folder behind
    (table / "merge=2" / "_temporary" / "0").mkdir(parents=True, exist_ok=True)
    assert merge(edit(21, 31, 7, "C", "delete")) == want[:2]
    assert merge(*edits, edit(21, 31, 7, "C", "delete")) == want[:2]


def edit_with(edit_id, hour, editor, targets, title="A", action="edit"):
    """A made-up edit after which the page links to each letter of ``targets``."""
    at = T0 + dt.timedelta(hours=hour)
    links = "".join(f"[[{t}]]" for t in targets)
    line = None if action == "delete" else f"<title>{title}</title><text>{links}[[]]</text>"
    return edit_id, title, action, at, at, editor, line, None


def wars(rows):
    """Edit wars found edit by edit."""
    held, runs, out = {}, {}, set()
    for edit_id, title, action, at, _, editor, line, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        now = set() if action == "delete" else {x for x in brute.links_of(line) if x}
        for target in held.get(title, now) ^ now:
            own = runs.setdefault((title, target), [[]])
            if own[-1] and at - own[-1][-1][0] >= dt.timedelta(days=7):
                own.append([])
            own[-1].append((at, editor))
        held[title] = now
    for (title, target), own in runs.items():
        for run in own:
            if sum(a[1] != b[1] for a, b in zip(run, run[1:])) >= 2:
                out.add((title, target, run[0][0], run[-1][0], len(run), len({e for _, e in run})))
    return out


def test_edit_wars_with_late_edits_and_a_restart(spark, tmp_path):
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))
    pick = random.Random(11)
    rows = [edit_with(k, pick.randint(0, 900), pick.choice([1, 2, 3, None]),
                      pick.sample("PQRS", pick.randint(0, 4)), pick.choice("AAAB"),
                      pick.choice(["edit", "edit", "create", "delete"])) for k in range(90)]
    rows += [edit_with(100 + k, 2000 + 168 * k, k % 2, "PQ"[: k % 2]) for k in range(5)]  # 7 days apart

    def run():
        S.edit_wars(S.read_edit_stream(spark, feed), table, ckpt).awaitTermination()
        return [tuple(r) for r in S.read_edit_wars(spark, table).collect()]

    deliver(spark, feed, *rows[:50])
    assert set(run()) == wars(rows[:50])
    deliver(spark, feed, *rows[40:])  # ten come again, and most are late
    want = wars(rows)
    assert len(want) > 5 and set(run()) == want
    held = E.link_holdings(E.valid_edits(spark.createDataFrame(rows, SCHEMA)))
    assert set(map(tuple, E.edit_wars(held, block_rows=7).collect())) == want


def test_reviews_do_not_depend_on_block_size(spark):
    rows = [edit(k, 10 * k, 7, "AB"[k % 2]) for k in range(8)] + [edit(20, 40, 7), edit(21, 0, 7, "C")]
    reviews = [("A", 1, 40), ("A", 0, -5), ("B", 1, 35), ("B", 1, 35), ("C", 1, 500), ("D", 0, 9),
               (None, 1, 9), ("A", 1, None)]
    asked = spark.createDataFrame(
        [(t, s, None if m is None else T0 + dt.timedelta(minutes=m)) for t, s, m in reviews],
        "title string, is_spam int, reviewed_ts timestamp",
    )
    want = [("A", 0, None, 5), ("A", 1, 20, 1), ("A", 1, None, 0), ("B", 1, 3, 2), ("B", 1, 3, 2),
            ("C", 1, 21, 0), ("D", 0, None, 0), (None, 1, None, 0)]
    edits = spark.createDataFrame(rows, SCHEMA)
    for block in (1, 3, 1000):
        got = E.reviewed_versions(asked, edits, block_rows=block).collect()
        seen = [(r["title"], r["is_spam"], r["edit_id"], r["edits_since"]) for r in got]
        assert sorted(seen, key=repr) == sorted(want, key=repr), block


def test_page_dumps_are_read_across_lines(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        "<dump>\n<page>\n<title>A\tb</title>\n</page>\nnoise <page>é &amp;</page></dump>\n", "utf-8"
    )
    (tmp_path / "b.xml").write_text("<dump>\n</dump>\n", "utf-8")
    got = sorted(r["line"] for r in read_page_dumps(spark, str(tmp_path)).collect())
    assert got == ["<page> <title>A\tb</title> </page>", "<page>é &amp;</page>"]
