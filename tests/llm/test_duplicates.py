"""Exact copies, near duplicates, repeated passages and benchmark leaks against plain rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linkloom.llm.exact_dedup import drop_exact_copies, exact_groups
from linkloom.llm.leaks import drop_leaks, find_leaks, nearest, pieces
from linkloom.llm.near_duplicates import components, near_duplicates
from linkloom.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, keep_id string, digest int"


def docs_of(spark, texts):
    """Documents with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def made_up_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


TEXTS = ["a b", "a b", None, "", "A b", "a b ", "a b", "long " * 30_000]


def test_exact_groups_compare_whole_texts(spark):
    docs = docs_of(spark, TEXTS)
    for digest in ({}, {"digest": lambda text: F.length(text) % 2}):  # the second one clashes
        got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
               for r in exact_groups(docs, **digest).collect()}
        plain = [t or "" for t in TEXTS]
        want = {i: (max(j for j, u in enumerate(plain) if u == t), plain.count(t),
                    t not in plain[i + 1 :]) for i, t in enumerate(plain)}
        assert got == want
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(plain))
    assert exact_groups(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = made_up_words(1, 120)
    edited = [base[:k] + ["changed"] + base[k + 1 :] for k in (5, 60, 119)]
    texts = [" ".join(w) for w in (base, base, *edited, made_up_words(2, 90), base[:60])]
    texts += [None, "", " \n", "one two", "one two", "One  TWO"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    got = {r["doc_id"]: r for r in near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["group_id"] for i in range(len(texts))] == [0] * 5 + [5, 6, 7, 8, 9, 10, 10, 10]


def test_components_join_long_chains(spark):
    edges = [(i + 1, i) for i in range(40)] + [(101, 100), (103, 101)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "doc_id long, root long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}


def without_repeats(texts: list[str | None], length: int) -> dict[int, bytes]:
    counts, want = {}, {}
    data = [(t or "").encode() for t in texts]
    for own in data:
        for i in range(len(own) - length + 1):
            counts[own[i : i + length]] = counts.get(own[i : i + length], 0) + 1
    for i, own in enumerate(data):
        gone = bytearray(len(own))
        for s in range(len(own) - length + 1):
            if counts[own[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        want[i] = bytes(b for b, g in zip(own, gone, strict=True) if not g)
    return want


def test_repeats_are_removed_to_the_byte(spark):
    shared = " ".join(made_up_words(3, 40))
    texts = [f"start {shared} end", f"é {shared}", shared[:90], "x" * 300, None, "", shared[20:160]]
    for batches in (1, 3):
        found = remove_repeats(docs_of(spark, texts), length=80, prefix=30, batches=batches)
        assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == without_repeats(texts, 80)


def test_repeats_shared_to_different_lengths(spark):
    texts = []
    for seed in range(100, 140):
        shared, *other = (" ".join(made_up_words(seed + k, 50)) for k in (0, 100, 200, 300))
        part = shared[: 80 + seed % 33] if seed % 2 else shared[-80 - seed % 33 :]
        texts += [other[0] + shared, other[1] + shared + other[0][:50],
                  part + other[2] if seed % 2 else other[2] + part]
    found = remove_repeats(docs_of(spark, texts), length=80, prefix=30)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == without_repeats(texts, 80)


def test_edit_distance_and_pieces():
    assert nearest("abcd", "xxabxdyy") == (1, 6)
    assert nearest("abc", "") == (3, 0)
    for budget in range(12):
        cut = [(a, b) for a, b, _ in pieces(0, 100, budget)]
        assert len(cut) == budget + 1
        assert [a for a, _ in cut[1:]] == [b for _, b in cut[:-1]]


def test_leaks_are_found_with_edits(spark):
    item = " ".join(made_up_words(4, 20))
    edited = item[:30] + "#" + item[31:60] + item[62:]
    filler = " ".join(made_up_words(5, 50))
    texts = [f"{filler} {item.upper()}  {filler}", f"{filler}\n{edited}", filler, None, "", item[:40]]
    bench = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    docs = docs_of(spark, texts)
    for block in (10, 2_000_000):
        got = {(r["doc_id"], r["item_id"]): r["distance"]
               for r in find_leaks(docs, bench, block_chars=block).collect()}
        assert got == {(0, 7): 0, (1, 7): 3}
    assert sorted(r["doc_id"] for r in drop_leaks(docs, bench).collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, bench.limit(0)).count() == 0


def fewest_edits(item, text):
    """Edits between ``item`` and the most similar part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (char != other)))
    return min(row)


def test_leaks_equal_a_full_comparison(spark):
    pick = random.Random(8)
    items = [" ".join(made_up_words(seed, 8)) for seed in range(300, 306)]
    texts = []
    for k in range(48):  # items with up to eight random edits between other words
        copy = list(items[k % 6])
        for _ in range(k // 6):
            copy[pick.randrange(len(copy))] = pick.choice(["", "x", "yz"])
        texts.append(" ".join([*made_up_words(k, 9), "".join(copy), *made_up_words(k + 50, 9)]))
    texts += [texts[0], texts[0] * 40]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["distance"]
           for r in find_leaks(docs_of(spark, texts), bench).collect()}
    expected = {(d, i): fewest_edits(item, " ".join(text.split()))
                for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {pair: n for pair, n in expected.items() if n <= len(items[pair[1]]) // 10}
    assert 0 < len(got) < len(texts)


def test_short_items_match_whole_words_and_drop_nothing(spark):
    docs = docs_of(spark, ["a banana", "(An) apple", "an", "plan", "\u4eca\u65e5\u306f\u6674\u308c"])
    bench = spark.createDataFrame([(1, "an"), (2, "\u65e5")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()) == [(1, 1), (2, 1), (4, 2)]
    assert drop_leaks(docs, bench).count() == 5
