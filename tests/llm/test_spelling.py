"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkloom.llm import spelling
from linkloom.llm.spelling import document_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(words: list[str], min_length: int = 5, min_count: int = 3) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 2 * n[w]:
            form[w] = best
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return out


def of(spark, words):
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len({r["word"] for r in got}) == len(got)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Ärger, ÉTÉ's naïve-x1\nOK", "x"), (2, None, "x"), (3, "", "x"), (4, "1 2", "x")],
        "doc_id long, text string, word string",
    )
    got = [(r["doc_id"], r["word"]) for r in document_words(docs).collect()]
    assert sorted(got) == sorted((1, w) for w in ("Ärger", "ÉtÉ", "s", "naïve", "x", "ok"))


@pytest.mark.parametrize("cell", [20_000, 5])
def test_variants_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 4)
    pick = random.Random(7)
    words = []
    for _ in range(60):
        base = "".join(pick.choices("abceé", k=pick.randint(5, 9)))
        for times in (24, 9, 4, 3):
            words += [base] * times
            at = pick.randrange(len(base))
            base = pick.choice([base[:at] + base[at + 1 :], base[:at] + "c" + base[at:],
                                base[:at] + "à" + base[at + 1 :]])
    # ties for the best form, too rare or short words, swapped letters, a very long word, nulls
    words += ["tieda"] * 6 + ["tiedb"] * 6 + ["tiedc"] * 3 + ["rarely"] * 2 + ["abcd"] * 9
    words += ["swaped"] * 9 + ["swapde"] * 3 + ["z" * 5000] * 3 + ["z" * 4999 + "y"] * 7 + [None] * 4
    want = variants([w for w in words if w])
    assert want["tiedc"][0] == "tieda" and want["z" * 5000][0] == "z" * 4999 + "y"
    assert of(spark, words) == want


def test_forms_lead_to_the_last_one(spark):
    chain = ["aaaaaaaa"[:k] + "bbbbbbbb"[k:] for k in range(9)]
    words = [w for k, w in enumerate(chain) for _ in range(3 * 2**k)]
    got = of(spark, words)
    assert {r[1] for r in got.values()} == {"aaaaaaaa"} and got == variants(words)


def test_no_words(spark):
    assert of(spark, []) == {} and of(spark, ["short"]) == {}
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), ratio=1)
