"""Edit feed operators over a batch of edits.

An edit row has ``edit_id, title, action, edit_ts, arrived_ts, editor_id,
line, comment``.  Rows sharing an ``edit_id`` are re-deliveries of one
edit.  An edit is valid when ``action`` is exactly ``create``, ``edit`` or
``delete`` and ``line`` is present unless the edit is a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.markup import links_of, namespace_of, title_of
from linkloom.operators.corpus import one_per_line
from linkloom.operators.ordering import with_positions
from linkloom.session import scratch_path, write_and_read

ACTIONS = ("create", "edit", "delete")
EDIT_COLUMNS = ["edit_id", "title", "action", "edit_ts", "arrived_ts", "editor_id", "line"]


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_valid_edit() -> Column:
    action_ok = F.col("action").isin(*ACTIONS)
    return F.coalesce(
        action_ok & (F.col("line").isNotNull() | (F.col("action") == "delete")), F.lit(False)
    )


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (re-deliveries dropped)."""
    return edits.dropDuplicates(["edit_id"])


def valid_edits(edits: DataFrame) -> DataFrame:
    """Valid edits, once each, without the comment."""
    return distinct_edits(edits.select(*EDIT_COLUMNS)).where(is_valid_edit())


def latest_edits(valid: DataFrame) -> DataFrame:
    """Per title: its latest valid edit by ``(edit_ts, edit_id)`` and the count.

    A grouped maximum over a struct, aggregated partially before the
    shuffle, so a title edited on a third of all edits stays cheap.
    """
    return valid.groupBy("title").agg(
        F.max(F.struct("edit_ts", "edit_id", "action", "line")).alias("cur"),
        F.count(F.lit(1)).alias("edits"),
    ).select(
        "title",
        F.col("cur.edit_id").alias("edit_id"),
        F.col("cur.edit_ts").alias("edit_ts"),
        F.col("cur.action").alias("action"),
        F.col("cur.line").alias("line"),
        "edits",
    )


def corpus_table(corpus: DataFrame) -> DataFrame:
    """Page lines of a corpus in the stored form ``(title, line, line_id, edit_id, edit_ts)``.

    Rows sharing a ``line_id`` appear once; lines that are not pages are left
    out; the edit columns are NULL because no edit has touched them yet.
    """
    return one_per_line(page_lines_with_text(corpus)).select(
        "title", "line", "line_id", F.lit(None).cast("bigint").alias("edit_id"),
        F.lit(None).cast("timestamp").alias("edit_ts"),
    )


def new_versions(valid: DataFrame, merged: DataFrame) -> DataFrame:
    """Each edited title's latest edit as a table row, if it is newer than the last one merged.

    ``merged`` holds the rows of earlier merges.  The line of a deleted page is NULL.
    """
    version = F.struct("edit_ts", "edit_id")
    known = merged.groupBy("title").agg(F.max(version).alias("known"))
    latest = latest_edits(valid).join(known, "title", "left")
    return latest.where(F.col("known").isNull() | (version > F.col("known"))).select(
        "title",
        F.when(F.col("action") != "delete", F.col("line")).alias("line"),
        F.lit(None).cast("bigint").alias("line_id"),
        "edit_id",
        "edit_ts",
    )


def with_merges(table: DataFrame, merged: DataFrame) -> DataFrame:
    """A stored corpus table with the rows of all merges in place.

    Titles in ``merged`` lose their rows in ``table`` and, unless deleted,
    have the one row of their latest edit.  Rows of other titles stay.
    """
    columns = ["title", "line", "line_id", "edit_id"]
    kept = table.join(merged.select("title"), "title", "left_anti")
    last = merged.groupBy("title").agg(F.max(F.struct("edit_ts", "edit_id", "line")).alias("last"))
    added = last.where("last.line IS NOT NULL").select(
        "title", "last.line", F.lit(None).cast("bigint").alias("line_id"), "last.edit_id"
    )
    return kept.select(*columns).unionByName(added)


def page_lines_with_text(corpus: DataFrame) -> DataFrame:
    """Page lines (non-empty title) with their title and raw line."""
    return corpus.select("line_id", "line", title_of("line").alias("title")).where(
        F.col("title") != ""
    )


def merged_corpus(corpus: DataFrame, valid: DataFrame) -> DataFrame:
    """The corpus as it stands after the edits, one row per ``line``.

    Lines that are not pages stay, page lines of edited titles are replaced
    by the latest edit's line (or removed by a delete).  No line is held twice
    for being delivered twice, so the result needs no line ids.
    """
    latest = latest_edits(valid)
    lines = one_per_line(corpus.select("line_id", "line")).withColumn(
        "title", title_of("line")
    )
    untouched = lines.join(latest.select("title"), "title", "left_anti")
    added = latest.where(F.col("action") != "delete").select("line")
    return untouched.select("line").unionByName(added)


def late_edits_by_day(edits: DataFrame) -> DataFrame:
    """Per UTC day of ``edit_ts``: edits, late ones (over an hour), the
    largest delay in whole seconds and the late share.  All actions count."""
    delay_us = F.unix_micros("arrived_ts") - F.unix_micros("edit_ts")
    one = distinct_edits(edits).select(
        utc_day("edit_ts").alias("day"), delay_us.alias("delay_us")
    )
    return one.groupBy("day").agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum(F.when(F.col("delay_us") > 3_600_000_000, 1).otherwise(0)).cast("bigint").alias("late"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    ).withColumn("late_share", F.col("late") / F.col("edits"))


def previous_in_group(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Pair each row with the previous row of its group in ``order``.

    Instead of a window per group (which puts a hot group in one task), rows
    get global positions in ``(group, order)`` order by a range sort, and the
    previous row is the one at position - 1 when it has the same group; the
    join is on the position, which spreads evenly however large a group is.
    Returns ``df`` plus the previous row's columns prefixed ``prev_``.
    """
    placed = with_positions(df, [F.asc(group)] + [F.asc(c) for c in order], "_pos")
    prev = placed.select(
        *[F.col(c).alias(f"prev_{c}") for c in df.columns], (F.col("_pos") + 1).alias("_pos")
    )
    return (
        placed.join(prev, "_pos", "left")
        .withColumn(
            "_same", F.coalesce(F.col(group) == F.col(f"prev_{group}"), F.lit(False))
        )
        .select(
            *df.columns,
            *[
                F.when(F.col("_same"), F.col(f"prev_{c}")).alias(f"prev_{c}")
                for c in df.columns
            ],
        )
    )


def edit_link_changes(valid: DataFrame) -> DataFrame:
    """Link targets each create or edit added to or removed from its page,
    against the title's previous valid edit (a delete has no links)."""
    targets = F.array_distinct(F.filter(links_of("line"), lambda x: x != ""))
    edits = valid.select(
        "edit_id",
        "title",
        "action",
        "edit_ts",
        F.when(F.col("action") == "delete", F.array().cast("array<string>"))
        .otherwise(targets)
        .alias("targets"),
    )
    paired = previous_in_group(edits, "title", ["edit_ts", "edit_id"])
    return paired.where(
        F.col("prev_edit_id").isNotNull() & F.col("action").isin("create", "edit")
    ).select(
        "edit_id",
        "title",
        F.array_sort(F.array_except("targets", "prev_targets")).alias("added"),
        F.array_sort(F.array_except("prev_targets", "targets")).alias("removed"),
    )


def top_edited_pages_daily(valid: DataFrame, k: int = 5, salts: int = 16) -> DataFrame:
    """The ``k`` most edited titles of each UTC day (ties by title).

    Two-stage top-k: each (day, salt) bucket keeps its best ``k`` titles,
    then each day picks from at most ``k * salts`` candidates, so a day
    with very many titles never sits in one task.
    """
    counts = valid.groupBy(utc_day("edit_ts").alias("day"), "title").agg(
        F.count(F.lit(1)).alias("edits")
    )
    order = [F.desc("edits"), F.asc("title")]
    salted = counts.withColumn("_salt", F.abs(F.xxhash64("title")) % salts)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("day", "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return first.withColumn(
        "position", F.row_number().over(Window.partitionBy("day").orderBy(*order)).cast("int")
    ).where(F.col("position") <= k).select("day", "position", "title", "edits")


def with_runs(
    rows: DataFrame, keys: list[str], at: str, ties: list[str], pause_micros: int,
    block_rows: int = 100_000,
) -> DataFrame:
    """Number the runs of rows with equal ``keys`` that follow each other within a pause.

    A run ends where the next row comes ``pause_micros`` or more after it in ``at``.  Adds
    ``previous`` (the row before it in its run, else NULL) and ``run``, whose
    number is unique over all keys.

    Rows are numbered by key and time and cut into blocks of equal size, so a key
    with a fifth of all rows is spread over many tasks.  A block starts from the last
    row and the run count of the blocks before it.
    """
    order = [F.asc(c) for c in (*keys, at, *ties)]
    placed = with_positions(rows, order, "place").withColumn(
        "block", F.floor(F.col("place") / block_rows)
    )
    row = F.struct(*rows.columns)
    ends = placed.groupBy((F.col("block") + 1).alias("block")).agg(
        F.max_by(row, "place").alias("end_before")
    )
    inside = Window.partitionBy("block").orderBy("place")
    goes_on = F.unix_micros(at) - F.unix_micros(f"before.{at}") < pause_micros
    for key in keys:
        goes_on &= F.col(f"before.{key}") == F.col(key)
    marked = (
        placed.join(ends, "block", "left")
        .withColumn("before", F.coalesce(F.lag(row).over(inside), F.col("end_before")))
        .withColumn("previous", F.when(goes_on, F.col("before")))
        .withColumn("starts", F.col("previous").isNull().cast("int"))
        .withColumn("nth", F.sum("starts").over(inside))
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = marked.groupBy("block").agg(F.sum("starts").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    )
    return marked.join(counts, "block").select(
        *rows.columns, "previous", (F.col("base") + F.col("nth")).alias("run")
    )


def editor_sessions(
    edits: DataFrame, pause_minutes: int = 30, block_rows: int = 100_000
) -> DataFrame:
    """Each editor's sessions: edits split where a pause lasts ``pause_minutes`` or more."""
    timed = edits.where("editor_id IS NOT NULL AND edit_ts IS NOT NULL").select(
        "editor_id", "edit_ts", "edit_id", "title"
    )
    runs = with_runs(
        timed, ["editor_id"], "edit_ts", ["edit_id"], pause_minutes * 60_000_000, block_rows
    )
    return (
        runs.groupBy("editor_id", "run")
        .agg(
            F.min("edit_ts").alias("session_start"),
            F.max("edit_ts").alias("session_end"),
            F.count(F.lit(1)).alias("edits"),
            F.count_distinct("title").alias("pages"),
        )
        .drop("run")
    )


def link_holdings(valid: DataFrame) -> DataFrame:
    """Per valid edit, the distinct link targets that its page holds after it (none if deleted)."""
    targets = F.array_distinct(F.filter(links_of("line"), lambda x: x != ""))
    none = F.array().cast("array<string>")
    return valid.select(
        "edit_id", "title", "edit_ts", "editor_id",
        F.when(F.col("action") == "delete", none).otherwise(targets).alias("targets"),
    )


def edit_wars(holdings: DataFrame, pause_days: int = 7, block_rows: int = 100_000) -> DataFrame:
    """Links that different editors keep adding to a page and removing again.

    ``holdings`` comes from :func:`link_holdings`.  An edit switches a target that either it or
    the title's edit before it holds, but not both.  Switches of one target on one title
    belong together while each comes less than ``pause_days`` after the one before.  They
    are a war if at least two follow a switch of another editor; anonymous editors count as one.
    Columns: title, target, war_start, war_end, switches, editors.
    """
    paired = previous_in_group(holdings, "title", ["edit_ts", "edit_id"])
    switched = F.concat(
        F.array_except("targets", "prev_targets"), F.array_except("prev_targets", "targets")
    )
    switches = paired.where("prev_edit_id IS NOT NULL").select(
        "title", F.explode(switched).alias("target"), "edit_ts", "edit_id", "editor_id"
    )
    runs = with_runs(
        switches, ["title", "target"], "edit_ts", ["edit_id"], pause_days * MICROS_PER_DAY, block_rows
    )
    answers = F.col("previous").isNotNull() & ~F.col("editor_id").eqNullSafe(
        F.col("previous.editor_id")
    )
    return (
        runs.groupBy("title", "target", "run")
        .agg(
            F.min("edit_ts").alias("war_start"),
            F.max("edit_ts").alias("war_end"),
            F.count(F.lit(1)).alias("switches"),
            (F.count_distinct("editor_id") + F.max(F.col("editor_id").isNull().cast("int"))).alias(
                "editors"
            ),
            F.count_if(answers).alias("answers"),
        )
        .where("answers >= 2")
        .drop("run", "answers")
    )


def reviewed_versions(
    reviews: DataFrame, valid: DataFrame, block_rows: int = 100_000
) -> DataFrame:
    """Per review: the title's latest edit at that time, and how many came after it.

    Reviews and edits are put into one order by title and time and cut into blocks of
    equal size, so a title with a tenth of all edits is spread over many tasks.  A block
    starts from the last edit and the number of edits of the blocks before it.  Columns: title,
    is_spam, reviewed_ts, edit_id and edit_ts (NULL without an earlier edit), edits_since.
    A review without a title or a time has no edit and none since.
    """
    none = F.lit(None)
    asked = reviews.select(
        "title", F.col("reviewed_ts").alias("at"), F.lit(True).alias("is_review"),
        none.cast("long").alias("edit_id"), "is_spam",
    )
    made = valid.where("title IS NOT NULL AND edit_ts IS NOT NULL").select(
        "title", F.col("edit_ts").alias("at"), F.lit(False).alias("is_review"), "edit_id",
        none.cast(reviews.schema["is_spam"].dataType).alias("is_spam"),
    )
    order = [F.asc(c) for c in ("title", "at", "is_review", "edit_id")]
    placed = with_positions(asked.unionByName(made), order, "place").withColumn(
        "block", F.floor(F.col("place") / block_rows)
    )
    edit = F.when(~F.col("is_review"), F.struct("title", "edit_id", F.col("at").alias("edit_ts")))
    edits = F.count(edit)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("block").agg(
        F.max_by(edit, F.when(~F.col("is_review"), F.col("place"))).alias("last"), edits.alias("n")
    ).select(
        "block", F.last("last", ignorenulls=True).over(earlier).alias("last_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    )
    inside = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = write_and_read(
        placed.join(before, "block").select(
            "title", "is_spam", "at", "is_review",
            F.coalesce(F.last(edit, ignorenulls=True).over(inside), "last_before").alias("seen"),
            (F.col("n_before") + edits.over(inside)).alias("nth"),
        ),
        scratch_path(reviews.sparkSession, "reviews-among-edits"),
    )
    # Edits are counted through all titles, so the count at a title's end gives those still to come.
    ends = counted.groupBy("title").agg(F.max("nth").alias("end"))
    own = F.col("seen.title") == F.col("title")
    since = F.when(F.col("at").isNotNull(), F.col("end") - F.col("nth"))
    return counted.where("is_review").join(ends, "title", "left").select(
        "title", "is_spam", F.col("at").alias("reviewed_ts"),
        F.when(own, F.col("seen.edit_id")).alias("edit_id"),
        F.when(own, F.col("seen.edit_ts")).alias("edit_ts"),
        F.coalesce(since, F.lit(0)).alias("edits_since"),
    )


def edit_totals(valid: DataFrame) -> DataFrame:
    """Edits, edited pages and editors by day, action and namespace, with all subtotals.

    A column that a subtotal does not group by is NULL.  Edits are first added up by title
    and editor, so the eight groupings multiply small rows.
    """
    groups = [utc_day("edit_ts").alias("day"), "action", namespace_of("title").alias("namespace")]
    added = valid.groupBy(*groups, "title", "editor_id").agg(F.count(F.lit(1)).alias("edits"))
    return added.cube("day", "action", "namespace").agg(
        F.sum("edits").alias("edits"),
        F.count_distinct("title").alias("pages"),
        F.count_distinct("editor_id").alias("editors"),
    )
