"""Long passages that repeat anywhere in a corpus, removed wherever they stand.

The index is a family of sorted levels over sampled suffixes.  A suffix is
sampled where its first ``PREFIX`` bytes have the smallest hash nearby, so every
passage of ``length`` bytes holds a sampled suffix, and equal passages hold it at
the same place.  A new batch becomes a level ordered by prefix hash; levels of
equal size merge, so each suffix is rewritten a logarithmic number of times.

Scanning the levels together shows which prefixes occur again.  If all that
surrounds a prefix occurs again too, every passage through it repeats.  Where
surroundings differ, each passage is looked up by its own hash, so the
result is exact to the byte (for 64-bit hashes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.session import delete_table, scratch_path, write_and_read

LENGTH, PREFIX = 400, 240
#: Batches in which a whole corpus enters the index.
BATCHES = 4
_BASE = 0x5851F42D4C957F2D
_BACK = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Collecting garbage then lets Spark delete the shuffle files behind it, which
    would otherwise pile up over the steps of this job.
    """
    table = write_and_read(df, scratch_path(df.sparkSession, name))
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


class Hasher:
    """Hashes of any stretches of a text, from one running sum over its bytes."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: bytes) -> None:
        n = len(data) + 1
        if Hasher._powers.shape[1] < n:
            steps = np.repeat(np.array([[_BASE], [_BACK]], np.uint64), 1 << n.bit_length(), axis=1)
            steps[:, 0] = 1
            Hasher._powers = np.multiply.accumulate(steps, axis=1)
        forth, self._back = Hasher._powers[:, :n]
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * forth[1:], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self._sums[end] - self._sums[start]) * self._back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row, from running minima inside blocks."""
    blocks = np.full((-(-len(values) // width), width), _TOP)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    many = len(values) - width + 1
    return np.minimum(behind[:many], ahead[width - 1 : width - 1 + many])


def sampled_suffixes(data: bytes, length: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Positions of the sampled suffixes, hashes of their prefixes and of their surroundings.

    Surroundings reach as far as a passage of ``length`` through the prefix can.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hasher, width = Hasher(data), length - prefix + 1
    keys = hasher.of(slice(0, len(data) - prefix + 1), slice(prefix, None))
    least = np.full(len(keys) + width - 1, _TOP)
    least[width - 1 : len(keys)] = ~_sliding_min(keys, width)
    at = np.flatnonzero(keys == ~_sliding_min(least, width))
    start, end = np.maximum(at - (length - prefix), 0), np.minimum(at + length, len(data))
    around = hasher.of(start, end) + (at - start).astype(np.uint64) * np.uint64(_BASE)
    return at, keys[at].view(np.int64), (around + end.astype(np.uint64) - at.astype(np.uint64)
                                         ).view(np.int64)


class SuffixIndex:
    """Levels of (key, least, most, n): a prefix, the range of its surroundings, its count."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, "suffix-levels")
        self._levels: list[tuple[int, str]] = []
        self._written = 0

    def add(self, suffixes: DataFrame) -> None:
        """Enter a batch (key, around); merge it with the levels of its size."""
        size, parts = 1, [
            suffixes.select("key", F.col("around").alias("least"), F.col("around").alias("most"),
                            F.lit(1).cast("long").alias("n"))
        ]
        merged = []
        while self._levels and self._levels[-1][0] == size:
            merged.append(self._levels.pop()[1])
            parts.append(self._spark.read.parquet(merged[-1]))
            size *= 2
        self._written += 1
        path = f"{self._folder}/{self._written}"
        self._merged(parts).sortWithinPartitions("key").write.parquet(path)
        self._levels.append((size, path))
        for old in merged:
            delete_table(self._spark, old)

    def delete(self) -> None:
        """Delete all levels from storage."""
        delete_table(self._spark, self._folder)
        self._levels = []

    @staticmethod
    def _merged(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).groupBy("key").agg(
            F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n")
        )

    def repeated(self) -> DataFrame:
        """Prefixes that occur twice or more: key, and whether their surroundings differ."""
        levels = [self._spark.read.parquet(path) for _, path in self._levels]
        whole = levels[0] if len(levels) == 1 else self._merged(levels)
        return whole.where("n > 1").select("key", (F.col("least") != F.col("most")).alias("mixed"))


def _bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def _starts(own: list, size: int, length: int, prefix: int) -> np.ndarray:
    """Marks the places where a passage through one of the suffixes in ``own`` can start."""
    edge = np.zeros(size - length + 2, np.int32)
    at = np.asarray(own, np.int64)
    np.add.at(edge, np.maximum(at - (length - prefix), 0), 1)
    np.add.at(edge, np.minimum(at, size - length) + 1, -1)
    return np.cumsum(edge[:-1]) > 0


def _runs(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    edge = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    return np.column_stack((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)))


def remove_repeats(
    docs: DataFrame,
    outputs: dict[str, Callable[[Column], Column]] | None = None,
    length: int = LENGTH,
    prefix: int = PREFIX,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove each byte covered by ``length`` bytes that also start anywhere else.

    Per document (``doc_id`` must be unique): doc_id, n_bytes, spans (the removed
    runs as start and end), and ``outputs`` computed from the remaining bytes, by
    default those bytes as ``kept``.  Texts are compared as UTF-8; null counts as
    empty.  Overlapping repeats count, and all are judged on the input.
    """
    spark = docs.sparkSession
    outputs = outputs or {"kept": lambda kept: kept}
    shape = "batch int, doc_id long, at int, key long, around long"

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sampled_suffixes(bytes(x), length, prefix) for x in frame["data"]]
            many = [len(x[0]) for x in found]
            at, key, around = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame(
                {"batch": np.repeat(frame["batch"], many), "doc_id": np.repeat(frame["doc_id"], many),
                 "at": at, "key": key, "around": around}
            )

    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    folder = scratch_path(spark, "sampled")
    data = _bytes(F.col("text")).alias("data")
    docs.select(batch, F.col("doc_id").cast("long"), data).mapInPandas(sample, shape).write.partitionBy(
        "batch").parquet(folder)
    suffixes = spark.read.schema(shape).parquet(folder)
    index = SuffixIndex(spark)
    for k in range(batches):
        index.add(suffixes.where(F.col("batch") == k))

    hits = _stored(suffixes.drop("batch").join(index.repeated(), "key"), "repeated")
    index.delete()
    delete_table(spark, folder)
    # Surroundings of mixed prefixes: those seen again repeat whole; one place stands for all.
    places = (
        hits.where("mixed").groupBy("key", "around")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("place"))
    )
    sure = hits.where("NOT mixed").select("doc_id", "at", F.lit(0).alias("kind"))
    again = hits.where("mixed").join(places, ["key", "around"]).select(
        "doc_id", "at",
        F.when(F.col("n") == 1, 2)
        .when(F.struct("doc_id", "at") == F.col("place"), 1).otherwise(0).alias("kind"),
    )
    marks = sure.unionByName(again).groupBy("doc_id").agg(
        *(F.collect_list(F.when(F.col("kind") == k, F.col("at"))).alias(name)
          for k, name in enumerate(("again", "stands", "open")))
    )
    touched = _stored(docs.select(F.col("doc_id").cast("long"), "text").join(marks, "doc_id")
        .select("doc_id", _bytes(F.col("text")).alias("data"), "again", "stands", "open"), "touched")

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hashes of the passages not yet decided (start >= 0), and of those they may equal.

        A passage known to repeat here may be undecided elsewhere, where other
        suffixes are sampled; so it is given too if it runs through an open suffix.
        """
        for frame in frames:
            for row in frame.itertuples():
                size, hasher = len(row.data), Hasher(bytes(row.data))
                stands = _starts(row.stands, size, length, prefix)
                known = stands | _starts(row.again, size, length, prefix)
                open_starts = _starts(row.open, size, length, prefix)
                for open_, start in (
                    (True, np.flatnonzero(open_starts & ~known)),
                    (False, np.flatnonzero(stands | (open_starts & known))),
                ):
                    yield pd.DataFrame(
                        {"doc_id": row.doc_id, "start": start if open_ else -1,
                         "passage": hasher.of(start, start + length).view(np.int64)}
                    )

    passages = _stored(touched.where("size(open) + size(stands) > 0")
        .mapInPandas(look_up, "doc_id long, start int, passage long"), "passages")
    twice = (
        passages.groupBy("passage")
        .agg(F.sum(F.when(F.col("start") < 0, 2).otherwise(1)).alias("n"))
        .where("n > 1").select("passage")
    )
    starts = (
        passages.where("start >= 0").join(twice, "passage", "left_semi")
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                text = np.frombuffer(bytes(row.data), np.uint8)
                start = _starts([*row.again, *row.stands], len(text), length, prefix)
                if row.starts is not None:
                    start[row.starts] = True
                edge = np.zeros(len(text) + 1, np.int32)
                edge[: len(start)] += start
                edge[length : length + len(start)] -= start
                gone = np.cumsum(edge[:-1]) > 0
                spans = [{"start": a, "end": b} for a, b in _runs(gone).tolist()]
                rows.append((row.doc_id, len(text), spans, text[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    spans = "array<struct<start:long,end:long>>"
    changed = touched.join(starts, "doc_id", "left").select(
        "doc_id", "data", "again", "stands", "starts"
    ).mapInPandas(cut, f"doc_id long, n_bytes long, spans {spans}, kept binary")
    unchanged = docs.select(
        F.col("doc_id").cast("long"), F.octet_length(data).cast("long").alias("n_bytes"),
        F.array().cast(spans).alias("spans"),
        *(make(_bytes(F.col("text"))).alias(name) for name, make in outputs.items()),
    ).join(touched.select("doc_id"), "doc_id", "left_anti")
    return unchanged.unionByName(
        changed.select("doc_id", "n_bytes", "spans",
                       *(make(F.col("kept")).alias(name) for name, make in outputs.items()))
    )
