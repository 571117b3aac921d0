"""Language of each text, from one character model per language.

Four-character sequences of all training texts are counted with Spark.  Each
language gets an interpolated Kneser-Ney model: a sequence seen rarely leaves
probability to its shorter endings, weighted by how many different characters
come before those.  Languages share sorted arrays of 64-bit keys (four UTF-16
units each), so one binary search finds a sequence's value in all of them.

Every sequence counts, however large the models get.  They are stored in shards
that tasks build and read one at a time: a shard holds some languages, or the
part of one language around some characters, and the shards' sums add up.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import letters_only
from linkloom.session import scratch_path, write_and_read

ORDER = 4
#: Values (sequences times languages) in one shard of the models.
SHARD_VALUES = 4_000_000
#: Characters that a task holds while it reads one shard after the other.
HELD = 16_000_000
#: Characters handled at once in a task.
STRETCH = 1_000_000
#: Share of a language's own training texts that may lie beyond its limit.
REJECTED = 0.001
_UNIT = np.uint64(16)
_NONE = "und"


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all four-unit sequences inside the texts, and the text each is from."""
    lead = "\0" * (ORDER - 1) + " " * (ORDER - 1)
    units = [np.frombuffer(f"{lead}{t} ".encode("utf-16-le", "surrogatepass"), "<u2")
             for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(u) for u in units])
    flat = np.concatenate([*units, np.zeros(ORDER - 1, "<u2")]).astype(np.uint64)
    key, whole = np.zeros(len(owner), np.uint64), np.ones(len(owner), bool)
    for k in range(ORDER):
        unit = flat[k : k + len(owner)]
        key = (key << _UNIT) | unit
        whole &= unit != 0
    return key[whole], owner[whole]


def stretches(texts: pd.Series) -> Iterator[slice]:
    """Slices of the texts with about ``STRETCH`` characters each."""
    group = (texts.str.len().cumsum() // STRETCH).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


@dataclass
class Level:
    """Sequences of one length: log-probability of the last unit, and what their contexts leave."""

    keys: np.ndarray
    values: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney models of several languages over shared sorted keys."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray,
        units: tuple[np.ndarray, np.ndarray],
    ) -> None:
        """``keys`` ascending; ``counts`` has a row per key and a column per language.

        The keys must hold all sequences around their third units.  ``discounts``
        (a row per length) and ``units`` (keys and counts of single units) are
        those of the whole languages.
        """
        self.levels: list[Level] = []
        seen = [(keys, counts)]
        for order in range(ORDER - 1, 1, -1):  # how many different units come before each ending
            keys, place = np.unique(keys & np.uint64((1 << 16 * order) - 1), return_inverse=True)
            before = np.zeros((len(keys), counts.shape[1]))
            np.add.at(before, place, counts > 0)
            counts = before
            seen.append((keys, counts))
        seen.append(units)
        for keys, counts in reversed(seen):
            contexts, place = np.unique(keys >> _UNIT, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), counts.shape[1]))
            np.add.at(total, place, counts)
            np.add.at(kinds, place, counts > 0)
            cut = discounts[len(self.levels)]
            left = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1.0)
            own = np.maximum(counts - cut, 0) / np.maximum(total, 1)[place]
            shorter = np.exp(self.log_probability(keys & np.uint64((1 << 16 * len(self.levels)) - 1)))
            values = np.log(own + left[place] * shorter)
            self.levels.append(
                Level(keys, values.astype(np.float32), contexts, np.log(left).astype(np.float32))
            )

    def log_probability(self, keys: np.ndarray, order: int | None = None) -> np.ndarray:
        """Log-probability of each key's last unit after the others, one column per language."""
        order = len(self.levels) if order is None else order
        if not order:
            return np.full((len(keys), self.levels[0].values.shape[1] if self.levels else 1),
                           -16 * np.log(2), np.float32)
        level = self.levels[order - 1]
        at, known = _find(level.keys, keys)
        out = level.values[at]
        if not known.all():
            rest = keys[~known]
            context, met = _find(level.contexts, rest >> _UNIT)
            left = np.where(met[:, None], level.left[context], 0)
            shorter = rest & np.uint64((1 << 16 * (order - 1)) - 1)
            out[~known] = left + self.log_probability(shorter, order - 1)
        return out


@dataclass
class Shard:
    """Languages (as columns) and third units, from ``low`` to below ``high``, of a stored model."""

    columns: list[int]
    low: int = 0
    high: int = 1 << 16
    path: str = ""


@lru_cache(maxsize=1)
def _load(path: str) -> KneserNey:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        return pickle.loads(file.readall())


@dataclass
class LanguageModels:
    """Models of all languages, stored in shards."""

    languages: list[str]
    shards: list[Shard]

    def cross_entropy(self, texts: pd.Series) -> np.ndarray:
        """Mean negative log-probability per unit, a row per text and a column per language."""
        sums, units = np.zeros((len(texts), len(self.languages))), np.ones(len(texts))
        for shard in self.shards:
            model = _load(shard.path)
            for part in stretches(texts):
                keys, owner = sequences(list(texts.iloc[part]))
                many = part.stop - part.start
                units[part] = np.maximum(np.bincount(owner, minlength=many), 1)
                if shard.high - shard.low < 1 << 16:
                    third = (keys >> _UNIT) & np.uint64(0xFFFF)
                    own = (third >= shard.low) & (third < shard.high)
                    keys, owner = keys[own], owner[own]
                for column, found in zip(shard.columns, model.log_probability(keys).T, strict=True):
                    sums[part, column] += np.bincount(owner, found, many)
        return -sums / units[:, None]


def count_sequences(training: DataFrame) -> DataFrame:
    """How often each language has each sequence: lang, key, n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                for part in stretches(own["text"]):
                    keys, n = np.unique(sequences(list(own["text"].iloc[part]))[0],
                                        return_counts=True)
                    yield pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": n})

    texts = training.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), letters_only(F.col("text")).alias("text")
    )
    parts = texts.where("text <> ''").mapInPandas(count, "lang string, key long, n long")
    return parts.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def plan_shards(spread: pd.DataFrame, languages: list[str], shard_values: int) -> list[Shard]:
    """Shards of about ``shard_values``, from the sequences (n) by lang and third unit.

    Small languages share a shard; a large one is split between its third units.
    """
    shards, group, held = [], [], 0
    for lang, own in spread.sort_values(["lang", "unit"]).groupby("lang"):
        column, n = languages.index(lang), int(own["n"].sum())
        if n > shard_values:
            cuts = np.flatnonzero(np.diff(own["n"].cumsum() // shard_values)) + 1
            edges = [0, *own["unit"].iloc[cuts].tolist(), 1 << 16]
            shards += [Shard([column], low, high) for low, high in pairwise(edges)]
            continue
        if group and (held + n) * (len(group) + 1) > shard_values:
            shards.append(Shard(group))
            group, held = [], 0
        group, held = [*group, column], held + n
    return [*shards, Shard(group)] if group else shards


def train_language_model(
    training: DataFrame, shard_values: int = SHARD_VALUES
) -> LanguageModels | None:
    """Models of all languages in ``training`` (text, lang); None if there is no text."""
    spark = training.sparkSession
    counts = write_and_read(count_sequences(training), scratch_path(spark, "sequences"))
    third = F.shiftrightunsigned("key", 16).bitwiseAND(F.lit(0xFFFF)).cast("int")
    spread = counts.groupBy("lang", third.alias("unit")).agg(F.count("*").alias("n")).toPandas()
    languages = sorted(set(spread["lang"]))
    if not languages:
        return None
    shards = plan_shards(spread, languages, shard_values)

    level, discounts = counts, np.zeros((ORDER, len(languages)))
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            ending = F.col("key").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("key")
            level = level.groupBy("lang", ending).agg(F.count("*").alias("n"))
        for lang, once, twice in level.groupBy("lang").agg(
            F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        ).collect():
            share = once / max(once + 2 * twice, 1)
            discounts[order - 1, languages.index(lang)] = min(max(share, 0.1), 0.9)

    def matrix(keys: pd.Series, columns: np.ndarray, n: pd.Series, width: int) -> tuple:
        found, place = np.unique(keys.to_numpy().view(np.uint64), return_inverse=True)
        table = np.zeros((len(found), width))
        table[place, columns] = n
        return found, table

    single = level.toPandas()
    units, unit_counts = matrix(single["key"], np.searchsorted(languages, single["lang"]),
                                single["n"], len(languages))
    folder = scratch_path(spark, "language-models")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        number = int(frame["shard"].iloc[0])
        own = shards[number].columns
        keys, table = matrix(frame["key"], frame["place"].to_numpy(), frame["n"], len(own))
        model = KneserNey(keys, table, discounts[:, own], (units, unit_counts[:, own]))
        path = f"{folder}/{number}-{uuid.uuid4().hex}"
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        with store.open_output_stream(place) as file:
            file.write(pickle.dumps(model))
        return pd.DataFrame({"shard": [number], "path": [path]})

    plan = spark.createDataFrame(
        [(k, languages[column], place, shard.low, shard.high)
         for k, shard in enumerate(shards) for place, column in enumerate(shard.columns)],
        "shard int, lang string, place int, low int, high int",
    )
    dealt = counts.withColumn("unit", third).join(F.broadcast(plan), "lang").where(
        "unit >= low AND unit < high").select("shard", "place", "key", "n")
    for number, path in dealt.groupBy("shard").applyInPandas(build, "shard int, path string").collect():
        shards[number].path = path
    return LanguageModels(languages, shards)


def _held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in groups of about ``HELD`` characters."""
    group, size = [], 0
    for frame in frames:
        group.append(frame)
        size += int(frame["text"].str.len().sum())
        if size >= HELD:
            yield pd.concat(group, ignore_index=True)
            group, size = [], 0
    if group:
        yield pd.concat(group, ignore_index=True)


def identify(docs: DataFrame, model: LanguageModels | None) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1), cross_entropy.

    The language with the lowest cross-entropy per character wins, the first
    by name on ties.  Texts without a letter get ``und`` and score 0.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in _held(frames):
            blank = (own["text"].fillna("") == "").to_numpy()
            if model is None:
                entropy, names = np.zeros((len(own), 1)), np.array([_NONE])
                blank[:] = True
            else:
                entropy, names = model.cross_entropy(own["text"]), np.array(model.languages)
            best = entropy.min(axis=1)
            odds = np.exp(10 * (best[:, None] - entropy)).sum(axis=1)
            yield pd.DataFrame(
                {
                    "doc_id": own["doc_id"],
                    "lang_pred": np.where(blank, _NONE, names[entropy.argmin(axis=1)]),
                    "score": np.where(blank, 0.0, 1 / odds),
                    "cross_entropy": np.where(blank, np.nan, best),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), letters_only(F.col("text")).alias("text"))
    return texts.mapInPandas(
        score, "doc_id long, lang_pred string, score double, cross_entropy double"
    )


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Languages of ``docs`` by models of ``training`` (doc_id, text, lang), with rejection.

    ``rejected`` marks texts that fit their language worse than all but
    ``REJECTED`` of its own training texts, and texts without letters.
    """
    found = write_and_read(
        identify(docs, train_language_model(training)),
        scratch_path(docs.sparkSession, "languages"),
    )
    own = training.where("lang IS NOT NULL").select("doc_id", F.col("lang").alias("lang_pred"))
    limits = (
        found.join(own, ["doc_id", "lang_pred"], "left_semi")
        .groupBy("lang_pred")
        .agg(F.percentile_approx("cross_entropy", 1 - REJECTED, 10_000).alias("limit"))
    )
    beyond = F.col("cross_entropy") > F.col("limit")
    return found.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id", "lang_pred", "score", "cross_entropy",
        F.when(F.col("lang_pred") == _NONE, True).otherwise(F.coalesce(beyond, F.lit(False)))
        .alias("rejected"),
    )
