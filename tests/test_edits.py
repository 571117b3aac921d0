"""Edit-feed operators: validation, merging into a stored corpus, link changes."""

from __future__ import annotations

import datetime as dt

from linkloom.operators import edits as E
from linkloom.plans import jobs

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up edits: a re-delivery, a malformed action, an edit without a line,
# a late but newer edit, a delete, and a create of a page the corpus lacks.
EDITS = [
    (1, "A", "edit", T0, T0, 7, "<title>A</title><text>[[B]]</text>", None),
    (1, "A", "edit", T0, T0, 7, "<title>A</title><text>[[B]]</text>", None),
    (2, "A", "EDIT ", T0, T0, 7, "<title>A</title><text>[[X]]</text>", "bad"),
    (3, "B", "edit", T0, T0, None, None, None),
    (4, "A", "edit", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=2), 8,
     "<title>A</title><text>[[C]] [[B]]</text>", None),
    (5, "C", "delete", T0, T0, 9, None, None),
    (6, "New", "create", T0, T0, 9, "<title>New</title><text>[[A]]</text>", None),
]
SCHEMA = (
    "edit_id bigint, title string, action string, edit_ts timestamp, arrived_ts timestamp, "
    "editor_id bigint, line string, comment string"
)
CORPUS = [
    (10, "<title>A</title><text>[[Old]]</text>"),
    (11, "<title>A</title><text></text>"),
    (12, "<title>B</title><text>[[A]]</text>"),
    (13, "<title>C</title><text>[[A]]</text>"),
    (14, "no title here"),
]


def test_valid_edits(spark):
    valid = E.valid_edits(spark.createDataFrame(EDITS, SCHEMA))
    assert sorted(r["edit_id"] for r in valid.collect()) == [1, 4, 5, 6]


def test_merge_in_place_is_idempotent(spark, tmp_path):
    corpus = spark.createDataFrame(CORPUS, "line_id bigint, line string")
    edits = spark.createDataFrame(EDITS, SCHEMA)
    table = str(tmp_path / "corpus")
    jobs.store_corpus_table(corpus, table)
    first = sorted(map(tuple, jobs.merge_edits_job(spark, table, edits).collect()), key=repr)
    assert first == sorted(
        [
            ("A", "<title>A</title><text>[[C]] [[B]]</text>", None, 4),
            ("B", "<title>B</title><text>[[A]]</text>", 12, None),
            ("New", "<title>New</title><text>[[A]]</text>", None, 6),
        ],
        key=repr,
    )
    again = sorted(map(tuple, jobs.merge_edits_job(spark, table, edits).collect()), key=repr)
    assert again == first


def test_edit_link_changes(spark):
    valid = E.valid_edits(spark.createDataFrame(EDITS, SCHEMA))
    rows = {r["edit_id"]: (list(r["added"]), list(r["removed"])) for r in
            E.edit_link_changes(valid).collect()}
    assert rows == {4: (["C"], [])}


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    from linkloom.streaming import edits as S

    feed = tmp_path / "feed"
    rows = spark.createDataFrame(EDITS, SCHEMA)
    first = rows.where("edit_id IN (1, 2, 3)")
    # the second delivery repeats edit 1 and brings the rest
    second = rows.where("edit_id IN (1, 4, 5, 6)")
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))

    def run():
        for q in S.ingest_edit_feed(S.read_edit_stream(spark, str(feed)), table, quarantine, ckpt):
            q.awaitTermination()

    first.coalesce(1).write.mode("append").parquet(str(feed))
    run()
    assert sorted(r["edit_id"] for r in S.read_ingested(spark, table).collect()) == [1]
    second.coalesce(1).write.mode("append").parquet(str(feed))
    run()
    run()
    ingested = sorted(r["edit_id"] for r in S.read_ingested(spark, table).collect())
    assert ingested == [1, 4, 5, 6]
    quarantined = sorted(r["edit_id"] for r in spark.read.parquet(quarantine).collect())
    assert quarantined == [2, 3]


def test_days_are_utc_whatever_the_session_zone(spark):
    # made-up edits just before and after midnight UTC
    rows = [
        (1, "A", "edit", dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 2, 1, 0), 1, "x", None),
        (2, "A", "edit", dt.datetime(2024, 1, 2, 0, 30), dt.datetime(2024, 1, 2, 0, 40), 1, "x", None),
    ]
    edits = spark.createDataFrame(rows, SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = sorted((r["day"], r["late"]) for r in E.late_edits_by_day(edits).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 0)]


def test_rerank_after_edits_matches_rule(spark, small_dir):
    import math

    import pyarrow.parquet as pq

    import brute
    from linkloom.plans import queries as Q

    edits = {}
    for e in pq.read_table(f"{small_dir}/page_edits.parquet").to_pylist():
        edits.setdefault(e["edit_id"], e)
    valid = [
        e for e in edits.values()
        if e["action"] in ("create", "edit", "delete")
        and (e["line"] is not None or e["action"] == "delete")
    ]
    latest = {}
    for e in valid:
        cur = latest.get(e["title"])
        if cur is None or (e["edit_ts"], e["edit_id"]) > (cur["edit_ts"], cur["edit_id"]):
            latest[e["title"]] = e
    t = pq.read_table(f"{small_dir}/wiki_lines.parquet", columns=["line_id", "line"])
    lines = brute.one_per_id(zip(t.column("line_id").to_pylist(), t.column("line").to_pylist()))
    merged = [(("l", i), line) for i, line in lines if brute.title_of(line) not in latest]
    merged += [(("e", e["edit_id"]), e["line"]) for e in latest.values() if e["action"] != "delete"]
    want = brute.rank(merged)
    got = {r["title"]: r["rank"] for r in Q.rerank_after_edits(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9), k


def test_edit_link_changes_on_table(spark, small_dir):
    import pyarrow.parquet as pq

    import brute
    from linkloom.plans import queries as Q

    edits = {}
    for e in pq.read_table(f"{small_dir}/page_edits.parquet").to_pylist():
        edits.setdefault(e["edit_id"], e)
    valid = sorted(
        (e for e in edits.values()
         if e["action"] in ("create", "edit", "delete")
         and (e["line"] is not None or e["action"] == "delete")),
        key=lambda e: (e["title"], e["edit_ts"], e["edit_id"]),
    )
    want, prev = {}, {}
    for e in valid:
        targets = set() if e["action"] == "delete" else {
            x for x in brute.links_of(e["line"]) if x != ""
        }
        if e["title"] in prev and e["action"] in ("create", "edit"):
            old = prev[e["title"]]
            want[e["edit_id"]] = (
                sorted(targets - old, key=lambda s: s.encode()),
                sorted(old - targets, key=lambda s: s.encode()),
            )
        prev[e["title"]] = targets
    got = {r["edit_id"]: (list(r["added"]), list(r["removed"])) for r in
           Q.edit_link_changes(spark, small_dir).collect()}
    assert got == want


def test_sessions_end_at_pauses_of_exactly_thirty_minutes(spark):
    edits = spark.sql(
        "SELECT id AS edit_id, 1L AS editor_id, 'T' AS title, "
        "timestamp'2024-01-01' + make_dt_interval(0, 0, minute) AS edit_ts "
        "FROM VALUES (1L, 0), (2L, 30), (3L, 59), (4L, 89), (5L, 118) AS v(id, minute)"
    )
    sessions = E.editor_sessions(edits).orderBy("session_start").collect()
    assert [s["edits"] for s in sessions] == [1, 2, 2]
