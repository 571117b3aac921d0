"""Toxicity scores learned by weak supervision.

Many weak voters, each a word or a word beginning that toxic texts favour, say
"toxic" or abstain.  A generative model estimates from their votes, and from the
reviewers' labels as one more noisy voter, how accurate each of them is and
which ones repeat each other.  Its posterior labels then train a linear
classifier, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import letters_only
from linkloom.session import scratch_path, write_and_read

#: Labelled documents that are learned from, and voters, at most.
MAX_LABELLED, MAX_VOTERS = 20_000, 600
#: Lengths of word beginnings, and labelled documents that a voter must fire on.
BEGINNINGS, SUPPORT = (3, 4, 5, 6, 7), 4
#: Share of labels that reviewers are taken to get wrong.
REVIEW_ERRORS = 0.05


def terms(text: str) -> set[str]:
    """Words of a letters-only text, and their beginnings marked with ``*``."""
    words = set(text.split())
    return words | {w[:k] + "*" for k in BEGINNINGS for w in words if len(w) >= k}


def choose_voters(sample: DataFrame, limit: int = MAX_VOTERS) -> list[str]:
    """Terms that toxic texts of ``sample`` (text, label) hold clearly more often than others."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                if text:
                    yield pd.DataFrame({"term": sorted(terms(text)), "label": label})

    total, toxic = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    counts = (
        sample.mapInPandas(spread, "term string, label double")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .where(F.col("toxic") >= SUPPORT)
    )
    share = toxic / total
    excess = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    ranked = counts.where((excess > 4) & (F.col("toxic") > F.col("n") * max(0.3, 2 * share)))
    return [r[0] for r in ranked.orderBy(F.desc(excess), "term").limit(limit).collect()]


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each row is toxic, from 0/1 ``votes`` and reviewers' labels.

    Expectation maximisation over how often each voter fires on toxic and on
    harmless rows; a voter that does not fire says nothing.  Voters that fire
    together on toxic rows add little to each other, so each counts less the
    more it correlates with the rest.  Reviewers err in ``REVIEW_ERRORS`` of rows.
    """
    votes = votes.astype(np.float64)
    prior = np.log(1 / REVIEW_ERRORS - 1) * np.where(label, 1, -1)
    belief = 1 / (1 + np.exp(-prior))
    for _ in range(rounds):
        weight = np.stack((1 - belief, belief))
        mass = weight.sum(axis=1)
        rate = (weight @ votes + np.array([[0.5], [0.5 * mass[1] / mass[0]]])) / mass[:, None]
        centred = (votes - rate[1]) * np.sqrt(belief)[:, None]
        spread = centred.T @ centred / mass[1]
        scale = np.sqrt(np.diag(spread)) + 1e-9
        overlap = np.clip(spread / np.outer(scale, scale), 0, 1)
        overlap[overlap < 0.2] = 0
        odds = np.log(rate[1] / rate[0]) / np.maximum(overlap.sum(axis=0), 1)
        after = 1 / (1 + np.exp(-(prior + votes @ odds).clip(-30, 30)))
        done = np.abs(after - belief).max() < 1e-4
        belief = after
        if done:
            break
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression on probabilities as targets; the last weight is the intercept."""
    x = np.column_stack((features, np.ones(len(features)))).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
                   ) -> tuple[dict[str, float], float]:
    """Weights of terms and an intercept, learned from ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labelled documents are used.  Without toxic and
    harmless ones among them, there are no weights and every text scores 0.5.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = write_and_read(
        docs.select("doc_id", "text").join(chosen, "doc_id")
        .select(letters_only(F.col("text")).alias("text"), "label")
        .groupBy("text").agg(F.max("label").alias("label")),  # copies are no further evidence
        scratch_path(docs.sparkSession, "toxic-labels"),
    )
    if sample.select("label").distinct().count() < 2:
        return {}, 0.0
    voters = choose_voters(sample)
    place = {term: k for k, term in enumerate(voters)}

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fired = [sorted(place[t] for t in terms(text) & place.keys()) for text in frame["text"]]
            yield pd.DataFrame({"fired": fired, "label": frame["label"]})

    table = sample.mapInPandas(vote, "fired array<int>, label double").toPandas()
    votes = np.zeros((len(table), len(voters)), bool)
    for row, fired in enumerate(table["fired"]):
        votes[row, fired] = True
    weights = fit_linear(votes, label_model(votes, table["label"].to_numpy() == 1))
    return dict(zip(voters, weights[:-1].tolist(), strict=True)), float(weights[-1])


def toxicity_scores(docs: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """Per row of ``docs``: doc_id and score (0 to 1); null texts count as empty."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total = [sum(weights[t] for t in terms(text) & weights.keys()) for text in frame["text"]]
            odds = (np.array(total, np.float64) + intercept).clip(-30, 30)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-odds))})

    texts = docs.select(F.col("doc_id").cast("long"), letters_only(F.col("text")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")
