"""Near-duplicate embeddings, found with p-stable hashing for Euclidean distance.

Vectors are scaled to length one, where a cosine fixes the distance.  A hash takes several
random projections, each cut into steps of equal width: vectors close to each other mostly
fall into the same steps.  Several such tables find nearly all close pairs, and each found
pair is checked by its exact cosine.

Equal vectors stand for each other.  A bucket that many different vectors share is compared
in blocks spread over many tasks, which return link counts and the edges of a spanning
forest, never lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.near_duplicates import components
from linkloom.session import scratch_path, write_and_read

SIMILARITY = 0.9
RECALL = 0.995
#: Width of a step, unrelated vectors that a bucket may hold, and vectors in a block.
WIDTH, MATES, BLOCK = 3.0, 2048, 2048
#: Parts over which the copies of one vector are spread.
SALTS = 16
_STRIP = 256


def same_step(distance: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two vectors this far apart into the same step."""
    t = width / distance
    beyond = math.erfc(t / math.sqrt(2))
    return 1 - beyond - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def shape_of_tables(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Projections for each hash, and tables.

    More vectors need longer hashes, so that unrelated ones (at right angles) part; longer
    hashes need more tables, so that close ones still meet in one of them.
    """
    apart, near = same_step(math.sqrt(2)), same_step(math.sqrt(2 - 2 * similarity))
    projections = max(1, math.ceil(math.log(max(vectors / MATES, 1)) / -math.log(apart)))
    return projections, math.ceil(math.log(1 - recall) / math.log1p(-(near**projections)))


@cache
def _projections(size: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    many = projections * tables
    return random.standard_normal((size, many)), random.uniform(0, WIDTH, many)


def bucket_names(unit: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of each row of ``unit`` in each table, as a number."""
    along, offset = _projections(unit.shape[1], projections, tables)
    steps = np.floor((unit @ along + offset) / WIDTH).astype(np.int64).astype(np.uint64)
    name = np.full((len(unit), tables), unit.shape[1], np.uint64)
    for k in range(projections):
        name = (name ^ steps[:, k * tables : (k + 1) * tables]) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(32)
    return name.view(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors, all of one size, scaled to length one in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect the trees of ``a`` and ``b``; ``root`` points at each tree's first member."""
    while True:
        p, q = root[a], root[b]
        apart = p != q
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(p, q)[apart], np.minimum(p, q)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(similarity: float):
    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        table, _, low, high = key
        frame = frame.sort_values("vec_id")
        ids, copies = frame["vec_id"].to_numpy(), frame["copies"].to_numpy()
        unit, names = _unit(frame["embedding"]), np.stack(frame["names"].to_list())
        block = frame["block"].to_numpy()
        down, across = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(down), _STRIP):
            rows = down[at : at + _STRIP]
            a, b = np.nonzero(unit[rows] @ unit[across].T >= similarity)
            a, b = rows[a], across[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            # A pair may meet in several tables; only the first of them counts it.
            for earlier in range(table):
                new = names[a, earlier] != names[b, earlier]
                a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _join(root, a, b)
        linked = links > 0
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return compare


def near_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, component_id and n_links.

    Two vectors are linked if their cosine is at least ``similarity``; ``n_links`` counts the
    others linked to one, and ``component_id`` is the smallest vec_id that links reach.  A pair
    at the threshold is found with probability ``recall``, closer pairs more surely; no
    pair below it is linked.  Vectors that are null, empty or zero, or hold null or non-finite
    components, have no links, and vectors of different sizes are never linked.  Rows
    repeated under one vec_id count as vectors of their own; rows without one link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = write_and_read(
        rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        scratch_path(spark, "distinct-vectors"),
    )
    projections, tables = shape_of_tables(distinct.count(), similarity, recall)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, group in frame.groupby(frame["embedding"].str.len()):
                names = bucket_names(_unit(group["embedding"]), projections, tables)
                yield group.assign(names=list(names))

    kind = vectors.schema["embedding"].dataType.simpleString()
    signed = write_and_read(
        distinct.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(
            sign, f"embedding {kind}, vec_id long, copies long, names array<long>"
        ),
        scratch_path(spark, "signed-vectors"),
    )
    places = signed.select("vec_id", F.posexplode("names").alias("table", "name"))
    # The sizes are stored first, so that adaptive execution can split a bucket in the join.
    shared = write_and_read(
        places.groupBy("table", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
        scratch_path(spark, "vector-buckets"),
    )
    members = (
        places.join(shared, ["table", "name"])
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("vec_id", "table", "name", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(signed, "vec_id")
        .where(F.col("names")[F.col("table")] == F.col("name"))
    )
    found = write_and_read(
        members.groupBy("table", "name", "low", "high").applyInPandas(
            _compare(similarity), "vec_id long, links long, root long"
        ),
        scratch_path(spark, "vector-links"),
    )
    groups = components(
        found.where("root < vec_id").select(F.col("vec_id").alias("doc_id"), "root")
    ).withColumnRenamed("doc_id", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = links.join(groups, "vec_id", "left")
    salt = F.when(F.col("vec_id").isNotNull(), F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)))
    copied = distinct.where("copies > 1").join(linked, "vec_id", "left").select(
        "embedding", F.coalesce("root", "vec_id").alias("class_root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("class_links"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"),
    )
    return (
        rows.withColumn("salt", salt).join(copied, ["embedding", "salt"], "left")
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("class_root", "root", "vec_id").alias("component_id"),
                F.coalesce("class_links", "links", F.lit(0)).cast("long").alias("n_links"))
    )
