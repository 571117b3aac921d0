"""Token files and packed sequences against encoding each text in one piece."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np

from linkloom.llm.encoding import encoder
from linkloom.llm.packing import pack, plan_patterns
from linkloom.llm.token_files import read_token_files, write_token_files

TEXTS = ["", None, "one", " two  spaces ", "line\n\n next\tand é ́x", "don't 12 345!", "a b " * 4000,
         "<|endoftext|> is plain text", "\x1c odd space "]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name: str, names_are_text: bool = False) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    if names_are_text:
        tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_word_encoder_equals_whole_text_encoding():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        for as_text in (False, True):
            found = encoder(vocabulary(name), as_text).encode([t or "" for t in TEXTS])
            assert [[*x.tolist(), 2] for x in found] == whole_ids(name, as_text)


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    folder = str(tmp_path / "tokens")
    manifest = write_token_files(docs.repartition(4), folder, vocabulary("byte_bpe_50k.json"), 2)
    start, want = 0, []
    for i, ids in enumerate(whole_ids("byte_bpe_50k.json")):
        want.append((i * 3, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(manifest, folder).collect())) == want


def test_token_files_hold_documents_without_an_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one"), (4, "two"), (None, "one")], "doc_id long, text string")
    folder = str(tmp_path / "tokens")
    manifest = write_token_files(docs, folder, vocabulary("byte_bpe_50k.json"), 2)
    rows = read_token_files(manifest, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 4]
    assert rows[0]["ids_crc32"] == rows[1]["ids_crc32"] == checksum(whole_ids("byte_bpe_50k.json")[2])


def test_every_token_is_packed_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pack(docs, vocabulary("word_bpe_49k.json"), 2, capacity=512).collect()
    for i, ids in enumerate(whole_ids("word_bpe_49k.json")):
        own = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        at = 0
        for start, length, crc in own:
            assert start == at and crc == checksum(ids[start : start + length])
            at += length
        assert at == len(ids)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512
    assert pack(docs.limit(0), vocabulary("word_bpe_49k.json"), 2).count() == 0


def test_patterns_hold_every_piece_near_the_best_number():
    size = np.array([3, 5, 7, 11, 32])
    need = np.array([40, 31, 57, 23, 4])
    plan = plan_patterns(size, need, 32)
    assert (sum(column * times for column, times in plan) == need).all()
    assert all(column @ size <= 32 for column, _ in plan)
    assert sum(times for _, times in plan) <= -(-int(size @ need) // 32) + 2
