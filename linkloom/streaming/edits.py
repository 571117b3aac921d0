"""The page-edit feed as Structured Streaming jobs.

Each job reads the feed with a fixed schema, keeps its state (seen edit
ids, per-title latest versions, hourly windows, editor sessions) in the
streaming checkpoint, and writes through an exactly-once sink, so a job
stopped at any point and started again with the same checkpoint neither
loses nor repeats an edit.

Sinks:

* ``ingest``: valid edits are appended to a Parquet table partitioned by
  day of ``edit_ts``; malformed edits go to a quarantine table.
* ``latest versions`` and ``hourly counts``: streaming aggregates in update
  mode.  Each micro-batch writes the rows that changed into its own folder
  (``batch=<id>``, overwritten if the batch is replayed), and readers take,
  per key, the row of the highest batch: a merge-on-read table.
* ``editor sessions`` and ``edit wars``: edits are appended once each; sessions and wars are
  formed on reading, since a late edit can bridge the gap between two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.operators.edits import EDIT_COLUMNS, is_valid_edit, utc_day
from linkloom.operators.edits import edit_wars as wars_of
from linkloom.operators.edits import editor_sessions as sessions_of
from linkloom.operators.edits import link_holdings

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("edit_ts", T.TimestampType(), True),
        T.StructField("arrived_ts", T.TimestampType(), True),
        T.StructField("editor_id", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("comment", T.StringType(), True),
    ]
)

SESSION_EDITS = T.StructType(
    [EDIT_SCHEMA[name] for name in ("edit_id", "editor_id", "edit_ts", "title")]
)


def watch_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches folders; a single Parquet file is watched through a
    glob that matches only that file.
    """
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_edit_stream(spark: SparkSession, path: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The edit feed as a stream, with its fixed schema, in file arrival order.

    A batch takes the files that have arrived, up to ``batch_bytes`` in all.  Every batch
    opens and stores the whole state once, however few edits it brings, so a feed
    of many small files is not read file by file.
    """
    return (
        spark.readStream.schema(EDIT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(watch_path(path))
    )


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_edit_feed(
    stream: DataFrame, table: str, quarantine: str, checkpoint_dir: str, available_now: bool = True
):
    """Append valid edits to ``table`` (partitioned by day) and quarantine the rest.

    Returns the two running queries.  Re-deliveries are dropped with the
    seen ``edit_id`` values kept in the streaming state.
    """
    once = stream.dropDuplicates(["edit_id"])
    valid = once.where(is_valid_edit()).select(*EDIT_COLUMNS).withColumn(
        "day", utc_day("edit_ts")
    )
    invalid = once.where(~is_valid_edit())
    q1 = _run(
        valid.writeStream.format("parquet").partitionBy("day").option("path", table),
        os.path.join(checkpoint_dir, "valid"),
        available_now,
    )
    q2 = _run(
        invalid.writeStream.format("parquet").option("path", quarantine),
        os.path.join(checkpoint_dir, "quarantine"),
        available_now,
    )
    return q1, q2


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested valid edits, with their original columns."""
    return spark.read.parquet(table).select(*EDIT_COLUMNS)


def _valid_once(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["edit_id"]).where(is_valid_edit())


def _append_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    return write


def _merge_on_read(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(table)
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, keys + ["batch"]).drop("batch")


def latest_page_versions(stream: DataFrame, table: str, checkpoint: str, available_now=True):
    """Keep each title's current version while the feed runs.

    The state per title is the greatest ``(edit_ts, edit_id)`` valid edit and
    the number of valid edits, so a late but newer edit still wins.
    """
    per_title = _valid_once(stream).groupBy("title").agg(
        F.max(F.struct("edit_ts", "edit_id", "action", "line")).alias("cur"),
        F.count(F.lit(1)).alias("edits"),
    )
    return _run(
        per_title.writeStream.outputMode("update").foreachBatch(_append_batch(table)),
        checkpoint,
        available_now,
    )


def read_latest_versions(spark: SparkSession, table: str) -> DataFrame:
    current = _merge_on_read(spark, table, ["title"])
    return current.where(F.col("cur.action") != "delete").select(
        "title",
        F.col("cur.edit_id").alias("edit_id"),
        F.col("cur.edit_ts").alias("edit_ts"),
        F.col("cur.line").alias("line"),
        "edits",
    )


def edits_per_hour(stream: DataFrame, table: str, checkpoint: str, available_now=True):
    """Hourly counts of valid edits in event time, late edits included.

    The state is one small row for each hour, title and editor, however busy
    an hour is; reading the table adds them up.
    """
    activity = _valid_once(stream).groupBy(
        F.window("edit_ts", "1 hour").alias("w"), "title", "editor_id"
    ).agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum(F.when(F.col("action") == "delete", 1).otherwise(0)).cast("bigint").alias("deletes"),
    )
    out = activity.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "title",
        "editor_id",
        "edits",
        "deletes",
    )
    return _run(
        out.writeStream.outputMode("update").foreachBatch(_append_batch(table)),
        checkpoint,
        available_now,
    )


def read_edits_per_hour(spark: SparkSession, table: str) -> DataFrame:
    """Per hour: edits, pages, editors and deletes, as of the last finished batch."""
    hour = ["window_start", "window_end"]
    current = (
        spark.read.parquet(table)
        .groupBy(*hour, "title", "editor_id")
        .agg(F.max(F.struct("batch", "edits", "deletes")).alias("now"))
    )
    return current.groupBy(*hour).agg(
        F.sum("now.edits").alias("edits"),
        F.count_distinct("title").alias("pages"),
        F.count_distinct("editor_id").alias("editors"),
        F.sum("now.deletes").alias("deletes"),
    )


def editor_sessions(stream: DataFrame, table: str, checkpoint: str, available_now=True):
    """Append the edits that sessions are made of to ``table``, each edit once.

    A late edit can join two sessions, so sessions are formed when the table
    is read, not rewritten for every batch.
    """
    named = _valid_once(stream).where(F.col("editor_id").isNotNull())
    return _run(
        named.select(*SESSION_EDITS.names).writeStream.format("parquet").option("path", table),
        checkpoint,
        available_now,
    )


def read_editor_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Each editor's sessions, split by pauses of thirty minutes or more."""
    return sessions_of(spark.read.schema(SESSION_EDITS).parquet(table))


def edit_wars(stream: DataFrame, table: str, checkpoint: str, available_now=True):
    """Append the links that each edit leaves on its page to ``table``, each edit once.

    A late edit changes what the edit after it added or removed, so wars are found when
    the table is read.  The lines are parsed here, once, and not stored.
    """
    held = link_holdings(_valid_once(stream))
    return _run(held.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def read_edit_wars(spark: SparkSession, table: str) -> DataFrame:
    """Links that different editors keep adding and removing, as of the last finished batch."""
    schema = "edit_id long, title string, edit_ts timestamp, editor_id long, targets array<string>"
    return wars_of(spark.read.schema(schema).parquet(table))


__all__ = [
    "EDIT_SCHEMA",
    "edit_wars",
    "editor_sessions",
    "edits_per_hour",
    "ingest_edit_feed",
    "latest_page_versions",
    "read_edit_stream",
    "read_edit_wars",
    "read_editor_sessions",
    "read_edits_per_hour",
    "read_ingested",
    "read_latest_versions",
    "watch_path",
]
