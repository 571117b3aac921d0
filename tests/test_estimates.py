"""Estimating queries: held-out accuracy of the spam scorer and the random
walk estimate against the rank rule's fixed point."""

from __future__ import annotations

import os
import random

import brute
from linkloom.operators import spam, walks
from linkloom.operators.spam import FEATURES
from linkloom.plans import queries as Q


def test_spam_scorer_learns_a_clear_signal(spark):
    # Made-up pages: spam pages send most links to one target.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        is_spam = i % 4 == 0
        share = rng.uniform(0.6, 1.0) if is_spam else rng.uniform(0.0, 0.4)
        values = [rng.random() for _ in FEATURES]
        values[FEATURES.index("top_target_share")] = share
        rows.append((f"P{i}", *values))
        labels.append((f"P{i}", 1.0 if is_spam else 0.0))
    schema = "title string, " + ", ".join(f"{f} double" for f in FEATURES)
    features = spark.createDataFrame(rows, schema)
    result = spam.train_spam_classifier(
        features, spark.createDataFrame(labels, "title string, label double")
    )
    assert result.holdout_auc > 0.95
    scores = result.scores.collect()
    assert len(scores) == 400
    assert all(0.0 <= r["spam_score"] <= 1.0 for r in scores)


def test_spam_scorer_on_reviewed_pages(spark, data_root):
    result = Q.spam_model(spark, os.path.join(data_root, "sf0.1"))
    assert result.holdout_auc >= 0.8
    assert result.pooled_auc >= 0.8


def test_random_walks_approach_the_fixed_point(spark):
    # Made-up graph: a cycle with a hub, a dangling page and a lost link.
    pages = {
        "A": ["B", "C", "Gone"],
        "B": ["C"],
        "C": ["A", "H"],
        "H": ["A", "B", "C"],
        "D": ["H"],
        "E": [],
    }
    df = spark.createDataFrame(
        [(t, links, 1) for t, links in pages.items()],
        "title string, links array<string>, line_count bigint",
    )
    got = {r["title"]: r["rank"] for r in walks.random_walk_rank(df, walks=4000).collect()}
    state = [(t, 1.0, links) for t, links in pages.items()]
    for _ in range(200):
        ranks = brute.step(state)
        state = [(t, ranks[t], links) for t, _, links in state]
    for t, r in ranks.items():
        assert abs(got[t] - r) <= 0.05 * r, (t, got[t], r)
