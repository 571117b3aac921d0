"""Near duplicates by Jaccard similarity, found with a chosen-path join.

Each text is a set of hashed five-word shingles.  In every run, sets are split
on a sampled shingle, the sets that share it on a second one, and so on until
a bucket is small enough to compare all its members.  Similar sets sample the
same shingle as often as their similarity says, so a few runs find nearly all
pairs, and every found pair is checked on the whole sets.

Texts with equal sets are joined first and stand for each other afterwards.
Buckets that never get small (a large group of near copies) are compared in
blocks that spread over many tasks.  Tasks return link counts and a spanning
forest, never lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.session import scratch_path, write_and_read

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Levels of splitting, sets that a bucket may hold before it is split, and sets in a block.
DEPTH, SMALL, BLOCK = 3, 64, 128
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ABSENT = np.iinfo(np.int64).max


def word_hashes(text: Column) -> Column:
    """One 64-bit hash for each lower-cased, space-separated word."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of each five words in a row; a shorter text is one shingle."""
    words = np.asarray(words, np.int64).view(np.uint64)
    width = min(WORDS, len(words))
    if not width:
        return words
    found = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        found = _mixed(found + words[k : len(words) - width + 1 + k])
    return np.unique(found)


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of the given similarity shares a bucket with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def paths(found: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """Bucket names of a set: for each run, one for each level of splitting."""
    node = _mixed(np.arange(1, runs + 1, dtype=np.uint64) * _MIX)
    out = np.empty((runs, depth), np.uint64)
    for level in range(depth):
        order = _mixed(_mixed(found[None, :] ^ node[:, None]))
        node = _mixed(_mixed(node + np.uint64(1)) ^ found[order.argmin(axis=1)])
        out[:, level] = node
    return out.ravel().view(np.int64)


def _signatures(docs: DataFrame, runs: int) -> DataFrame:
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(words) for words in frame["words"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "set_id": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets],
                    "path": [paths(s, runs, DEPTH) if len(s) else None for s in sets],
                }
            )

    words = docs.select(F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("words"))
    return words.mapInPandas(sign, "doc_id long, set_id binary, path array<long>")


def _buckets(sets: DataFrame, runs: int) -> DataFrame:
    """Rows (bucket, doc_id, n) of all buckets with two sets or more, each group of sets once."""
    spark = sets.sparkSession
    nodes = [F.slice("path", run * DEPTH + 1, DEPTH) for run in range(runs)]
    rest = sets.select("doc_id", F.explode(F.array(*nodes)).alias("node"))
    done = []
    for level in range(DEPTH):
        named = rest.select("doc_id", "node", F.col("node")[level].alias("bucket"))
        sizes = named.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = write_and_read(named.join(sizes, "bucket"), scratch_path(spark, "buckets"))
        ready = F.lit(True) if level == DEPTH - 1 else F.col("n") <= SMALL
        done.append(sized.where(ready).select("bucket", "doc_id", "n"))
        rest = sized.where(~ready).select("doc_id", "node")
    found = reduce(DataFrame.unionByName, done)
    # Close copies meet in nearly every run: a bucket with the members of another is left out.
    once = (
        found.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
             F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .groupBy("n", "members", "first", "last")
        .agg(F.min("bucket").alias("bucket"))
    )
    return write_and_read(
        found.join(once.select("bucket"), "bucket", "left_semi"), scratch_path(spark, "buckets")
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of 0/1 matrices in strips."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    of, token = of[shared[token]], place[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    of, token = of[order], token[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(token, (low, low + 4096))
        strip = np.zeros((len(sets), 4096), np.float32)
        strip[of[a:b], token[a:b] - low] = 1
        both += strip @ strip.T
    return both


def _compare(similarity: float):
    columns = ["doc_id", "links", "root"]

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        bucket, low, high = key
        frame = frame.drop_duplicates("doc_id")
        sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
        both, size = _overlaps(sets), np.array([len(s) for s in sets])
        alike = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-9
        block = frame["block"].to_numpy()
        if low != high:
            alike &= block[:, None] != block[None, :]
        a, b = np.nonzero(np.triu(alike, 1))
        if not len(a):
            return pd.DataFrame(columns=columns)
        ids, copies = frame["doc_id"].to_numpy(), frame["copies"].to_numpy()
        # A pair may meet in several buckets; only the first of them counts it.
        width = max(map(len, frame["buckets"]))
        own = np.full((len(ids), width), _ABSENT)
        for row, names in zip(own, frame["buckets"], strict=True):
            row[: len(names)] = names
        links = np.zeros(len(ids), np.int64)
        for at in range(0, len(a), 4096):
            p, q = a[at : at + 4096], b[at : at + 4096]
            common = own[p][:, :, None] == own[q][:, None, :]
            first = np.where(common.any(axis=2), own[p], _ABSENT).min(axis=1) == bucket
            np.add.at(links, p[first], copies[q[first]])
            np.add.at(links, q[first], copies[p[first]])
        root = ids.copy()
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            if (lower == root).all():
                break
            root = lower
        linked = np.union1d(a, b)
        return pd.DataFrame(dict(zip(columns, (ids[linked], links[linked], root[linked]),
                                     strict=True)))

    return compare


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id", "root"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Smallest id connected to each id, from edges (doc_id, root) with root < doc_id.

    Alternating star steps connect all neighbours of an id to the smallest
    of them; the number of steps grows with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    stars = write_and_read(edges.distinct(), scratch_path(spark, "stars"))
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(
            stars.select(F.col("root").alias("doc_id"), F.col("doc_id").alias("root"))
        )
        low = both.groupBy("doc_id").agg(F.least(F.min("root"), F.col("doc_id")).alias("low"))
        large = both.join(low, "doc_id").where("root > doc_id").select(
            F.col("root").alias("doc_id"), F.col("low").alias("root")
        )
        least = large.groupBy("doc_id").agg(F.min("root").alias("low"))
        small = large.join(least, "doc_id").where("root > low").select(
            F.col("root").alias("doc_id"), F.col("low").alias("root")
        )
        stars = write_and_read(
            small.union(least).distinct(), scratch_path(spark, "stars")
        )
    return stars


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Per row of ``docs``: doc_id, group_id and n_links.

    Documents are linked if their shingle sets have at least ``similarity``;
    ``n_links`` counts the other documents linked to one, copies included, and
    ``group_id`` is the smallest doc_id that a chain of links reaches.  A pair
    at the threshold is found with probability ``recall``, closer pairs more surely.
    A text without words (null, empty, blank) has no links and is its own group.
    """
    spark = docs.sparkSession
    runs = runs_for(recall, similarity, DEPTH)
    signed = write_and_read(_signatures(docs, runs), scratch_path(spark, "signatures"))
    sets = (
        signed.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
             F.first("path").alias("path"))
    )
    buckets = _buckets(sets, runs)
    members = (
        buckets.groupBy("doc_id")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("in"))
        .join(sets.select("doc_id", "copies"), "doc_id")
    )

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["shingles"] = [shingles(words).tobytes() for words in frame.pop("words")]
            yield frame

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    shape = "doc_id long, copies long, in array<struct<bucket:long,n:long>>, shingles binary"
    spread = (
        texts.select("doc_id", "copies", "in", word_hashes(F.col("text")).alias("words"))
        .mapInPandas(collect, shape)
        .select("doc_id", "copies", "shingles", F.col("in.bucket").alias("buckets"),
                F.explode("in").alias("at"))
        .withColumn("blocks", F.ceil(F.col("at.n") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "copies", "shingles", "buckets", "block",
                F.col("at.bucket").alias("bucket"),
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = write_and_read(
        spread.groupBy("bucket", "low", "high").applyInPandas(
            _compare(similarity), "doc_id long, links long, root long"
        ),
        scratch_path(spark, "links"),
    )
    groups = components(found.where("root < doc_id").select("doc_id", "root"))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        sets.select("set_id", F.col("doc_id").alias("first"), "copies")
        .join(links.withColumnRenamed("doc_id", "first"), "first", "left")
        .join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    )
    return signed.select("doc_id", "set_id").join(classes, "set_id", "left").select(
        "doc_id",
        F.coalesce("root", "first", "doc_id").alias("group_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id."""
    dropped = near_duplicates(docs, similarity).where("doc_id <> group_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
