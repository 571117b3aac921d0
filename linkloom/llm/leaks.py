"""Benchmark passages inside documents, found by approximate matching.

An item may differ from a passage by an error budget of k character edits.
Cut into k + 1 pieces, at least one piece then occurs unchanged (the
pigeonhole rule).  One Aho-Corasick pass over each whole text finds all exact
pieces; Myers' bit-parallel edit distance checks ever larger parts around each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.session import scratch_path

ERROR_RATE = 0.1
#: Shorter items, such as one-word answers, occur in ordinary texts too and drop no document.
TELLING_CHARS = 30
#: Characters of benchmark text that one pass holds in each task.
BLOCK_CHARS = 2_000_000
LEAKS = "doc_id long, item_id long, distance int, budget int, start long, end long"


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def nearest(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where that part ends."""
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    at: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        at[char] |= 1 << i
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        same = at.get(char, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise = down | ~(across | up)
        fall = up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        reach = same | down
        up, down = (fall | ~(reach | rise)) & full, rise & reach & full
        if score < best[0]:
            best = (score, end)
    return best


Part = tuple[int, int, int]


def pieces(start: int, end: int, budget: int) -> Iterator[tuple[int, int, list[Part]]]:
    """Cut ``start:end`` into ``budget + 1`` pieces; yield each with the parts around it.

    A stretch with k edits is halved into parts with budgets that add up to
    k - 1, so one half keeps within its own budget, and so on down to a piece
    without edits.  A true match therefore has a piece whose surrounding
    parts (start, end, budget), smallest first, all keep within theirs.
    """
    if budget == 0:
        yield start, end, []
        return
    left = (budget - 1) // 2
    middle = start + (end - start) * (left + 1) // (budget + 1)
    for a, b, k in ((start, middle, left), (middle, end, budget - 1 - left)):
        for first, last, around in pieces(a, b, k):
            yield first, last, [*around, (a, b, k)] if k else around


def _holds(item: str, text: str, start: int, around: list[Part]) -> bool:
    """Whether the parts around a hit match nearby, if the item starts at ``start``."""
    return all(
        nearest(item[a:b], text[max(0, start + a - k) : max(0, start + b + k)])[0] <= k
        for a, b, k in around
    )


def _splits_word(text: str, at: int) -> bool:
    """Whether ``at`` lies inside a word, in scripts that put spaces between words."""
    return 0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1 : at + 1])


def _find(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    budgets = [int(len(text) * error_rate) for _, text in items]

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        owners: dict[str, list[tuple[int, int, list[Part]]]] = defaultdict(list)
        for k, (_, item) in enumerate(items):
            for a, b, around in pieces(0, len(item), budgets[k]):
                owners[item[a:b]].append((k, a, around))
        search = ahocorasick.Automaton()
        for piece, own in owners.items():
            search.add_word(piece, (len(piece), own))
        search.make_automaton()
        for frame in frames:
            found = []
            for doc_id, raw in zip(frame["doc_id"], frame["text"], strict=True):
                text = plain(raw)
                starts = defaultdict(set)
                for last, (length, own) in search.iter(text):
                    for k, offset, around in own:
                        start = last + 1 - length - offset
                        if not budgets[k] and (_splits_word(text, start) or _splits_word(text, last + 1)):
                            continue
                        if start not in starts[k] and _holds(items[k][1], text, start, around):
                            starts[k].add(start)
                for k, hits in ((k, hits) for k, hits in starts.items() if hits):
                    item_id, item = items[k]
                    best = _best_nearby(item, text, sorted(hits), budgets[k])
                    if best[0] <= budgets[k]:
                        begin = max(0, best[1] - len(item))
                        found.append((doc_id, item_id, best[0], budgets[k], begin, best[1]))
            columns = ["doc_id", "item_id", "distance", "budget", "start", "end"]
            yield pd.DataFrame(found, columns=columns)

    return docs.mapInPandas(find, LEAKS)


def _best_nearby(item: str, text: str, starts: list[int], budget: int) -> tuple[int, int]:
    """The nearest match around any of the places where a piece says that the item starts."""
    best = (len(item) + 1, 0)
    at = 0
    while at < len(starts) and best[0]:
        a = b = starts[at]
        while at < len(starts) and starts[at] <= b + len(item):  # overlapping stretches in one go
            b = starts[at]
            at += 1
        a = max(0, a - budget)
        distance, end = nearest(item, text[a : b + len(item) + budget])
        best = min(best, (distance, a + end))
    return best


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Case and white space do not count.  ``distance`` is the number of edits,
    at most ``error_rate`` of the item's length (``budget``); ``end`` is where
    the best match ends in the lower-cased, single-spaced text and ``start``
    is one item length before it.  Null and blank texts and items match nothing; repeated
    items each match.  Items too short for an edit must stand as words of their own: "an" is
    not found in "banana".  Benchmarks beyond ``block_chars`` are matched in several passes,
    each stored before the next, so neither a task nor the driver holds more than one block.
    """
    spark = docs.sparkSession
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // block_chars + 1
    path = scratch_path(spark, "leaks")
    spark.createDataFrame([], LEAKS).write.parquet(path)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        kept = [(i, text) for i, text in ((r[0], plain(r[1])) for r in rows) if text]
        if kept:
            _find(texts, kept, error_rate).write.mode("append").parquet(path)
    return spark.read.schema(LEAKS).parquet(path)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    telling_chars: int = TELLING_CHARS,
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``telling_chars`` or more."""
    telling = benchmark.where(F.length(F.trim("text")) >= telling_chars)
    leaked = find_leaks(docs, telling, error_rate).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
