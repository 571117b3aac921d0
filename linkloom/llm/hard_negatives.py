"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of integer vectors and must be exact.  Matrix products are fast
only in floating point, so the vectors are reduced modulo several small primes: each product
of residues fits float32 without rounding, and the Chinese remainder theorem puts the signed
score together again.

Anchors are divided into blocks and rows into stripes.  A task scores one block against one
stripe as it streams by in order of vec_id, and keeps the best few of each window of scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import scratch_path, write_and_read

#: Anchors in a block, rows that a stripe should hold at most, and sides of a tile of scores.
BLOCK, STRIPE, TILE = 16_384, 1 << 18, (512, 2048)
#: Components in one product, and the sum up to which float32 holds all integers.
_PART, _EXACT = 1024, 1 << 24
#: Squared length up to which all scores fit 64-bit arithmetic.
_LONGEST = float(1 << 48)


def moduli(size: int, largest: float) -> list[int]:
    """Primes whose residues multiply exactly in float32 and tell apart scores up to ``largest``."""
    found, product = [], 1
    candidate = 2 * math.isqrt(_EXACT // min(size, _PART)) - 1
    while product <= 2 * largest + 2:
        if all(candidate % k for k in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def _mod(x: np.ndarray, prime: int) -> np.ndarray:
    return x - x // prime * prime


def residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2, for exact float32 products."""
    low = prime // 2
    return (_mod(x + low, prime) - low).astype(np.float32)


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of the rows behind the residues ``a`` and ``b`` (one matrix per prime)."""
    total, product = None, 1
    for left, right, prime in zip(a, b, primes, strict=True):
        rest = sum(
            (left[:, k : k + _PART] @ right[:, k : k + _PART].T).astype(np.int64)
            for k in range(0, left.shape[1], _PART)
        )
        if total is None:
            total = _mod(rest, prime)
        else:
            step = _mod(_mod(rest - total, prime) * pow(product, -1, prime), prime)
            total += step * product
        product *= prime
    total[total > product // 2] -= product
    return total


class Windows:
    """The best ``keep`` rows for each anchor and each of its windows of scores."""

    def __init__(self, anchors: pd.DataFrame, keep: int, same_label: bool) -> None:
        self._keep, self._same = keep, same_label
        self._ids, self._labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self._vectors = np.stack(anchors["scaled"].to_list())
        self._length = np.linalg.norm(self._vectors.astype(np.float64), axis=1).max()
        slots = max(map(len, anchors["windows"]))
        #: Per anchor and window: what a row must exceed, and what it may reach.
        self._floor = np.full((len(anchors), slots), np.iinfo(np.int64).max)
        self._top = self._floor.copy()
        self._names = np.zeros((len(anchors), slots), np.int64)
        for k, windows in enumerate(anchors["windows"]):
            for slot, window in enumerate(windows):
                self._names[k, slot] = window["name"]
                self._floor[k, slot], self._top[k, slot] = window["low"] - 1, window["high"]
        #: Rows (anchor, slot, score, vec_id) kept so far.
        self._best = np.empty((0, 4), np.int64)

    def add(self, rows: pd.DataFrame) -> None:
        """Score rows, which come in order of vec_id."""
        vectors = np.stack(rows["scaled"].to_list())
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        length = np.linalg.norm(vectors.astype(np.float64), axis=1).max()
        primes = moduli(vectors.shape[1], self._length * length * 1.001)
        across = [residues(vectors, p) for p in primes]
        for low in range(0, len(self._ids), TILE[0]):
            down = slice(low, low + TILE[0])
            own = [residues(self._vectors[down], p) for p in primes]
            # Small first tiles raise the floors before the large ones are searched.
            at, width = 0, 64
            while at < len(ids):
                part = slice(at, at + width)
                scores = exact_scores(own, [x[part] for x in across], primes)
                fits = (self._labels[down, None] == labels[part]) == self._same
                fits &= self._ids[down, None] != ids[part]
                self._take(low, scores, fits, ids[part])
                at, width = at + width, min(2 * width, TILE[1])

    def _take(self, low: int, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        new = [self._best]
        for slot in range(self._floor.shape[1]):
            floor = self._floor[low : low + len(scores), slot, None]
            top = self._top[low : low + len(scores), slot, None]
            a, b = np.nonzero(fits & (scores > floor) & (scores <= top))
            new.append(np.column_stack((a + low, np.full(len(a), slot), scores[a, b], ids[b])))
        if sum(map(len, new)) == len(self._best):
            return
        rows = np.concatenate(new)
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        place = np.arange(len(rows))
        place -= np.maximum.accumulate(np.where(first, place, 0))
        self._best = rows[place < self._keep]
        # Later rows have larger ids, so they lose a tie with the last one kept.
        last = rows[place == self._keep - 1]
        self._floor[last[:, 0], last[:, 1]] = last[:, 2]

    def result(self) -> pd.DataFrame:
        anchor, slot, score, row = self._best.T
        return pd.DataFrame({"anchor_id": self._ids[anchor], "name": self._names[anchor, slot],
                             "vec_id": row, "score": score})


def scaled(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down to integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    length = F.aggregate(
        "embedding", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x.cast("double") * scale), 2.0)
    )
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    ).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & (F.size("embedding") > 0) & finite & (length < _LONGEST)
    ).select("vec_id", "label", scaled(F.col("embedding"), scale).alias("scaled"))


def _best_rows(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """Per anchor and window, the ``keep`` best rows: anchor_id, name, vec_id, score, place.

    ``anchors`` has vec_id, label, scaled and windows (name, low, high: the scores it takes).
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = math.ceil(anchors.count() / BLOCK) or 1
    stripes = max(math.ceil(rows.count() / STRIPE), math.ceil(parts / blocks))
    columns = ["size", "block", "stripe", "is_row", "vec_id", "label", "scaled", "windows"]

    def spread(df: DataFrame, own: str, many: int, other: str, others: int, is_row: bool) -> DataFrame:
        return df.select(
            "*", F.size("scaled").alias("size"), F.lit(is_row).alias("is_row"),
            F.pmod(F.xxhash64("vec_id"), F.lit(many)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        ).select(*columns)

    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    cells = (
        spread(anchors, "block", blocks, "stripe", stripes, False)
        .unionByName(spread(rows.withColumn("windows", none), "stripe", stripes, "block", blocks, True))
        .repartition(parts, "size", "block", "stripe")
        .sortWithinPartitions(*columns[:-1])
    )

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, before, waiting, windows = None, None, [], None
        for frame in frames:
            for key, group in frame.groupby(columns[:4], sort=False):
                if key[:3] != cell:
                    if windows:
                        yield windows.result()
                    cell, waiting, windows = key[:3], [], None
                if (key, group["vec_id"].iloc[0]) == before:
                    group = group[group["vec_id"] != before[1]]
                group = group.drop_duplicates("vec_id")
                if not len(group):
                    continue
                before = (key, group["vec_id"].iloc[-1])
                if not key[3]:
                    waiting.append(group)
                elif waiting or windows:
                    if waiting:
                        windows, waiting = Windows(pd.concat(waiting), keep, same_label), []
                    windows.add(group)
        if windows:
            yield windows.result()

    found = cells.mapInPandas(score, "anchor_id long, name long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Per anchor, positive and negative: their ids, the negative's rank and both scores.

    ``vectors`` has vec_id, label and embedding.  A score is the inner product of two
    vectors whose components were multiplied by ``scale`` and rounded down; of equal scores
    the smaller vec_id comes first.  An anchor's positives are the ``positives`` best other
    rows of its label.  The negatives of a positive are the ``negatives`` best rows of another
    label that score no higher than it and at least ``least_percent`` of it, so a positive
    below zero has none.

    Rows without a vec_id, label or vector, with an empty vector, with null or non-finite
    components, or too long for 64-bit scores take no part.  Vectors of different sizes
    are not compared.  Of rows repeated under one vec_id, the one with the smallest label
    (then the smallest vector) takes part.
    """
    spark = vectors.sparkSession
    rows = write_and_read(_usable(vectors, scale), scratch_path(spark, "scaled-vectors"))
    anchors = rows.where(is_anchor)
    edge = F.lit(1 << 62)
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("name"), (-edge).alias("low"),
                                 edge.alias("high")))
    best = write_and_read(
        _best_rows(anchors.withColumn("windows", any_score), rows, positives, True),
        scratch_path(spark, "positives"),
    )
    # Rounded up without overflow: the least score that reaches the share of the positive's.
    share = F.expr(
        f"score div 100 * {least_percent} + ceil((score % 100) * {least_percent} / 100D)"
    )
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("name"), share.alias("low"),
                                F.col("score").alias("high"))).alias("windows")
    )
    found = _best_rows(anchors.join(windows, "vec_id"), rows, negatives, False)
    return found.select(
        "anchor_id", F.col("name").alias("positive_id"), F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    ).join(
        best.select("anchor_id", F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")),
        ["anchor_id", "positive_id"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
