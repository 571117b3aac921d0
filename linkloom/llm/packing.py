"""Documents packed into fixed-length token sequences with little padding.

A document longer than a sequence fills whole sequences first; only its
remainder is packed.  The remainders form a histogram of lengths, and filling
sequences from it is the cutting-stock problem: a linear program chooses how
often to use each pattern of lengths, and a knapsack dynamic program finds the
next pattern worth adding.  The program sees only the histogram, whose size
does not depend on the corpus.  Spark then ranks the pieces of each length
and hands every rank its place in a pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.encoding import encoder
from linkloom.session import scratch_path, write_and_read

CAPACITY = 4096
#: Lengths are rounded up to this many tokens when patterns are planned.
STEP = 16
#: Patterns are added until the linear program is this close to its best value.
TOLERANCE = 1e-3
PIECES = (
    "part int, size int, nth long, "
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
)


def best_pattern(value: np.ndarray, size: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, and how often it has each size."""
    total, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        total[room] = total[room - 1]
        fits = np.searchsorted(size, room, "right")
        if fits:
            offers = total[room - size[:fits]] + value[:fits]
            pick = int(offers.argmax())
            if offers[pick] > total[room]:
                total[room], choice[room] = offers[pick], pick
    times, room = np.zeros(len(size), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            times[choice[room]] += 1
            room -= size[choice[room]]
    return total[capacity], times


def plan_patterns(
    size: np.ndarray, need: np.ndarray, capacity: int, tolerance: float = TOLERANCE
) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, which together hold ``need`` pieces of each size.

    ``size`` is ascending.  Column generation solves the linear program; its
    solution is rounded down, and what remains is filled largest first.
    """
    fit = capacity // size
    patterns = np.diag(fit)  # column j is the pattern in place j of the basis
    inverse = np.diag(1.0 / fit)
    while True:
        worth, column = best_pattern(inverse.sum(axis=0), size, capacity)
        if worth <= 1 + tolerance:
            break
        amount, change = inverse @ need, inverse @ column
        ratio = np.full(len(size), np.inf)
        np.divide(amount, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        patterns[:, leaves] = column
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
    used = np.floor(inverse @ need + 1e-9).clip(0).astype(np.int64)
    plan, rest = [], need.copy()
    for column, times in zip(patterns.T, used, strict=True):
        held = column > 0
        times = min(int(times), int((rest[held] // column[held]).min()))
        if times:
            plan.append((column.copy(), times))
            rest -= column * times
    while rest.any():
        column, room = np.zeros(len(size), np.int64), capacity
        for k in np.flatnonzero(rest)[::-1]:
            column[k] = min(rest[k], room // size[k])
            room -= column[k] * size[k]
        held = column > 0
        times = int((rest[held] // column[held]).min())
        plan.append((column, times))
        rest -= column * times
    return plan


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, step: int = STEP,
    names_are_text: bool = False,
) -> DataFrame:
    """Token pieces of every document: whole sequences first, then the remainder.

    Each piece carries its size class, and its place (``nth``) among the pieces
    of that class in the same task (``part``).
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(tokenizer_path, names_are_text)
        seen = np.zeros(capacity // step + 2, np.int64)
        end = np.array([end_id], np.uint32)
        for frame in frames:
            rows = []
            for doc_id, found in zip(frame["doc_id"], encode.encode(frame["text"]), strict=True):
                ids = np.concatenate((found, end))
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    size = -(-len(piece) // step)
                    rows.append((part, size, seen[size], doc_id, start, len(piece),
                                 crc32(piece.astype("<u4").tobytes()), len(ids)))
                    seen[size] += 1
            columns = [x.split()[0] for x in PIECES.split(", ")]
            yield pd.DataFrame(rows, columns=columns)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def _placer(size: np.ndarray, plan: list[tuple[np.ndarray, int]]):
    """Function from (size, rank among pieces of that size) to the sequence of the piece."""
    first = np.cumsum([0, *(times for _, times in plan)])
    table = {}
    for k, own in enumerate(size):
        uses = [(column[k], times, first[p]) for p, (column, times) in enumerate(plan) if column[k]]
        each, times, base = (np.array(x) for x in zip(*uses, strict=True))
        table[int(own)] = (np.cumsum(each * times) - each * times, each, base)

    @F.pandas_udf("long")
    def sequence(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.zeros(len(sizes), np.int64)
        for own in sizes.unique():
            rows = (sizes == own).to_numpy()
            rank, (begin, each, base) = ranks[rows].to_numpy(), table[int(own)]
            use = np.searchsorted(begin, rank, "right") - 1
            out[rows] = base[use] + (rank - begin[use]) // each[use]
        return pd.Series(out)

    return sequence


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, step: int = STEP,
    names_are_text: bool = False,
) -> DataFrame:
    """Where each token of each document goes, one row per piece.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset.  Null texts count as empty;
    each document ends with ``end_id``, so none is without tokens.  Offsets
    in a sequence have no gaps; only its end is padded.  Names of special tokens in a
    text become these tokens, unless ``names_are_text``.
    """
    spark = docs.sparkSession
    pieces = write_and_read(
        cut_documents(docs, tokenizer_path, end_id, capacity, step, names_are_text),
        scratch_path(spark, "pieces")
    )
    counts = pieces.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    histogram = sorted(counts.groupBy("size").agg(F.sum("n")).collect())
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.col("start")}
                                  ).drop("part", "size", "nth")
    size, need = (np.array(x, np.int64) for x in zip(*histogram, strict=True))
    sequence = _placer(size, plan_patterns(size, need, capacity // step))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "part", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    placed = pieces.join(bases, ["part", "size"]).withColumn(
        "sequence_id", sequence("size", F.col("nth") + F.col("base"))
    )
    inside = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"),
    )
