"""The ready-made jobs and the whole pipeline on tables with odd rows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries


@pytest.fixture(scope="module")
def texts(odd_dir):
    rows = pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], (r["text"] or "").encode()) for r in rows]


def test_exact_copies(spark, odd_dir, texts):
    many, last = Counter(t for _, t in texts), {}
    for i, t in texts:
        last[t] = max(last.get(t, i), i)
    want = [(i, last[t], many[t], i == last[t], sha256(t).hexdigest()) for i, t in texts]
    assert sorted(map(tuple, queries.exact_copies(spark, odd_dir).collect())) == sorted(want)


def test_repeated_passages(spark, odd_dir, texts):
    length, counts = 400, Counter()
    for _, t in texts:
        counts.update(t[i : i + length] for i in range(len(t) - length + 1))
    want = {}
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        want[doc_id] = (len(t), sum(gone), spans, sha256(kept).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, odd_dir).collect()}
    assert got == want


def test_pipeline(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], odd_dir).cache())
    counts = [df.count() for df in kept]
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert all(df.columns == docs.columns for df in kept)
    ids = {r["doc_id"] for r in kept[-1].select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, odd_dir).collect()
    assert {r["doc_id"] for r in packed} == ids
    lengths = Counter()
    for r in packed:
        lengths[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert all(length == tokens for (_, tokens), length in lengths.items())
