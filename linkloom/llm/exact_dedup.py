"""Exact duplicates, found by combining equal texts in skew-safe steps.

Equal texts are first combined inside each task, then in salted groups, then
the salt winners globally.  Every step groups by the whole text beside its
digest, so a digest collision never merges two different texts.  A text held
by a third of all rows costs each task one combined row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.session import scratch_path, write_and_read


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))


def exact_groups(
    docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Per row of ``docs``: doc_id, digest, keep_id, group_size, kept.

    A null text counts as empty.  Of equal texts the row with the largest
    ``doc_id`` stays; ``kept`` marks it.  Rows repeated under one ``doc_id``
    are marked alike, and null ids never win over others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", digest(F.col("text"))
    )
    salted = (
        texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("salt", "digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    spark = docs.sparkSession
    winners = write_and_read(
        groups.select("digest", "keep_id", "group_size"), scratch_path(spark, "equal-texts")
    )
    # Rows find their group by digest; only digests shared by different texts need the text too.
    clashes = winners.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = texts.select("doc_id", "digest")
    if clashes.isEmpty():
        found = rows.join(winners, "digest")
    else:
        shared = clashes.select("digest")
        found = (
            rows.join(shared, "digest", "left_anti")
            .join(winners, "digest")
            .unionByName(
                texts.join(shared, "digest", "left_semi")
                .join(groups, ["digest", "text"])
                .drop("text")
            )
        )
    return found.select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    dropped = exact_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
