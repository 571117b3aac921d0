"""Spelling variants: words one edit apart, each led back to its most frequent form.

Every word is a vector of letter counts.  One inserted or deleted letter moves the
vector by one, one replaced letter by at most two, so the near words of a word lie
in a small box around it.  K-d trees over the vectors, one for each word length,
find what lies in that box; the order of the letters is checked afterwards.

The upper levels of the trees divide the words into cells, which Spark spreads over
tasks.  A word is stored in one cell and looked up in each cell that its box touches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.session import scratch_path, write_and_read

#: Letters and accented letters, as far as Latin-1 goes.
RUN = r"[A-Za-zÀ-ÿ]+"
#: Words that a cell should hold, points in a leaf of its tree, and about how many
#: words (their first 64 letters) the driver sees to place the cells.
CELL, LEAF, SAMPLE = 20_000, 32, 50_000
_COUNTERS = 32
_STEP = 1 << 21


def document_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of letters in the texts, with A-Z in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", lower.alias("text")).select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word")
    )


def code_points(words: list[str], size: int) -> np.ndarray:
    """The words, all of one length, as rows of code points."""
    return np.array(words, f"U{size}").view(np.uint32).reshape(len(words), size)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row; a few accented letters share a counter."""
    counts = np.zeros((len(letters), _COUNTERS), np.int32)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, column % _COUNTERS] += 1
    return counts


class LetterTree:
    """A k-d tree over letter counts.  A leaf holds up to ``leaf`` vectors, or equal ones."""

    def __init__(self, counts: np.ndarray, leaf: int) -> None:
        #: Per inner node: counter, greatest count on the left, left and right node.
        self._nodes: list[tuple[int, int, int, int] | None] = []
        #: Per leaf node: the rows of ``counts`` that it holds.
        self.leaves: dict[int, np.ndarray] = {}
        todo = [(self._new(), np.arange(len(counts)))]
        while todo:
            node, rows = todo.pop()
            held = counts[rows]
            spread = held.std(axis=0) if len(rows) > leaf else np.zeros(1)
            if not spread.any():
                self.leaves[node] = rows
                continue
            letter = int(spread.argmax())
            column = held[:, letter]
            cut = min(int(np.median(column)), int(column.max()) - 1)
            left, right = self._new(), self._new()
            self._nodes[node] = (letter, cut, left, right)
            todo += [(left, rows[column <= cut]), (right, rows[column > cut])]

    def _new(self) -> int:
        self._nodes.append(None)
        return len(self._nodes) - 1

    def search(
        self, counts: np.ndarray, more: int, fewer: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the rows of ``counts`` whose box reaches them.

        The box holds the vectors with up to ``more`` letters that the row lacks and
        without up to ``fewer`` of its own.
        """
        every = np.arange(len(counts))
        low, high = np.zeros(_COUNTERS, np.int64), np.full(_COUNTERS, np.iinfo(np.int32).max)
        todo = [(0, every, np.full(len(every), more), np.full(len(every), fewer), low, high)]
        while todo:
            node, rows, more_left, fewer_left, low, high = todo.pop()
            if not len(rows):
                continue
            if self._nodes[node] is None:
                yield node, rows
                continue
            letter, cut, left, right = self._nodes[node]
            own = counts[rows, letter]
            spent = np.maximum(own - cut, 0) - np.maximum(own - high[letter], 0)
            below, ok = high.copy(), fewer_left >= spent
            below[letter] = cut
            todo.append((left, rows[ok], more_left[ok], (fewer_left - spent)[ok], low, below))
            spent = np.maximum(cut + 1 - own, 0) - np.maximum(low[letter] - own, 0)
            above, ok = low.copy(), more_left >= spent
            above[letter] = cut + 1
            todo.append((right, rows[ok], (more_left - spent)[ok], fewer_left[ok], above, high))


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``b`` (across) differ from which rows of ``a`` (down) in exactly one place."""
    differ = np.zeros((len(a), len(b)), np.int32)
    for own, other in zip(a.T, b.T, strict=True):
        differ += own[:, None] != other
    return differ == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``long`` (across) are which rows of ``short`` (down) with one letter more."""
    alike = np.ones((len(short), len(long)), bool)
    found = alike.copy()
    for own, same, following in zip(short.T, long.T, long.T[1:], strict=False):
        alike &= own[:, None] == same
        found &= own[:, None] == following
        found |= alike
    return found


def near_words(
    words: list[str], home: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, near word), as places in ``words``, that a cell of words of ``size`` finds.

    Words marked ``home`` are stored in the cell.  The others are looked up: those of the same
    length find their near words, those that are shorter find and are found.
    """
    lengths = np.array([len(w) for w in words])
    points = np.flatnonzero(home)
    found = [(np.empty(0, np.int64),) * 2]
    if not len(points):
        return found[0]
    letters = code_points([words[i] for i in points], size)
    counts = letter_counts(letters)
    tree = LetterTree(counts, LEAF)
    for length, fewer, alike in ((size, 1, _one_replaced), (size - 1, 0, _one_inserted)):
        asking = np.flatnonzero(lengths == length)
        if not len(asking) or not length:
            continue
        own = code_points([words[i] for i in asking], length)
        vectors = letter_counts(own)
        for leaf, rows in tree.search(vectors, 1, fewer):
            held = tree.leaves[leaf]
            step = max(1, _STEP // len(held))
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                p, q = np.nonzero(alike(own[some], letters[held]))
                p, q = asking[some[p]], points[held[q]]
                found += [(p, q)] if fewer else [(p, q), (q, p)]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _find_near(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    words, n = frame["word"].to_numpy(), frame["n"].to_numpy()
    word, near = near_words(words.tolist(), frame["home"].to_numpy(), key[0])
    found = pd.DataFrame({"word": words[word], "near": words[near], "near_n": n[near]})
    found = found.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = found.drop_duplicates("word")
    many = found.groupby("word", sort=True).size().to_numpy()
    return best.assign(n_near=many)[["word", "n_near", "near", "near_n"]]


def _in_cells(words: DataFrame) -> DataFrame:
    """Rows (size, cell, home, word, n): each word where it is stored and where it is looked up."""
    total = words.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE
    sample = words.where(chosen).select(
        F.char_length("word").alias("size"), F.substring("word", 1, 64).alias("start")
    ).toPandas()
    leaf = max(1, CELL * len(sample) // max(total, 1))
    trees = {
        size: LetterTree(letter_counts(code_points(list(some), min(size, 64))), leaf)
        for size, some in sample.groupby("size")["start"]
    }
    for tree in trees.values():
        tree.leaves = {}
    alone = LetterTree(np.zeros((0, _COUNTERS), np.int32), 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, group in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(code_points(list(group["word"]), size))
                here = trees.get(size, alone)
                homes = np.zeros(len(group), np.int64)
                for cell, rows in here.search(counts, 0, 0):
                    homes[rows] = cell
                for other, tree, fewer in ((size, here, 1), (size + 1, trees.get(size + 1, alone), 0)):
                    for cell, rows in tree.search(counts, 1, fewer):
                        yield group.iloc[rows].assign(
                            size=other, cell=cell, home=(homes[rows] == cell) & (other == size)
                        )[["size", "cell", "home", "word", "n"]]

    # Few bytes mean much work here, so the partitions are not left to follow their size.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        words.select("word", "n").repartition(parts)
        .mapInPandas(place, "size int, cell int, home boolean, word string, n long")
        .repartition(parts, "size", "cell")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): from each word with a form, its last form.

    Each step doubles the distance looked ahead, so few steps reach the end of any chain.
    """
    spark = forms.sparkSession
    ahead = write_and_read(forms.select("word", F.col("form").alias("root")),
                           scratch_path(spark, "word-forms"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = write_and_read(ahead.join(further, "root", "left"), scratch_path(spark, "word-forms"))
        ahead = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next IS NOT NULL").isEmpty():
            return ahead


def spelling_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has one row for each occurrence (column ``word``).  Words below ``min_length``
    code points or ``min_count`` occurrences are left out, and so are nulls.  ``n`` counts
    the occurrences and ``n_near`` the words one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of these (of equals, the first in code-point order) if it
    occurs at least ``ratio`` times as often (more than once), else null.  ``root`` is where
    following the forms ends: the word itself if it has none.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    spark = words.sparkSession
    counted = write_and_read(
        words.where(F.char_length("word") >= min_length)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        scratch_path(spark, "words"),
    )
    found = _in_cells(counted).groupBy("size", "cell").applyInPandas(
        _find_near, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    judged = write_and_read(
        counted.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        scratch_path(spark, "near-words"),
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

