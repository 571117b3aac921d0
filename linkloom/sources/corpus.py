"""Reading corpora and the project's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])


def split_paths(paths: str | list[str]) -> list[str]:
    """Split a comma-separated path list, leaving commas inside ``{}`` globs."""
    if not isinstance(paths, str):
        return [p for p in paths if p]
    out, depth, current = [], 0, []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(depth - 1, 0)
        if ch == "," and depth == 0:
            out.append("".join(current))
            current = []
        else:
            current.append(ch)
    out.append("".join(current))
    return [p for p in out if p]


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files or folders, exactly as written.

    Only ``\\n`` ends a line, so tabs, carriage-return-free Unicode separators
    and surrounding spaces stay in the row; an empty line is an empty string.
    """
    return (
        spark.read.schema(CORPUS_SCHEMA)
        .option("lineSep", "\n")
        .text(split_paths(paths))
    )


def read_page_dumps(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per page of XML dumps whose pages span many lines.

    ``line`` runs from ``<page>`` through the next ``</page>``, each line feed
    in it turned into a space.  Text between pages is dropped.  Files are split
    at the closing tags, so one large dump is read by many tasks; a page that a
    file leaves open ends with the file.
    """
    parts = spark.read.schema(CORPUS_SCHEMA).option("lineSep", "</page>").text(split_paths(paths))
    page = F.expr("substring(line, instr(line, '<page>'))")
    return parts.where(F.contains("line", F.lit("<page>"))).select(
        F.concat(F.translate(page, "\n", " "), F.lit("</page>")).alias("line")
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
