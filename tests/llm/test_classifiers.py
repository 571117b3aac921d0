"""Quality, toxicity and language: held-out accuracy and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkloom.llm.language import identify, identify_languages, train_language_model
from linkloom.llm.quality import drop_low_quality, quality_scores, site_posteriors
from linkloom.llm.toxicity import toxicity_scores, train_toxicity

ODD = [(-1, None), (-2, ""), (-3, "123 !!"), (-4, "\U00010400 x"), (-5, "\u2764\ufe0f \u20e3")]


def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_quality_follows_the_labels(spark, data_root):
    docs, labels = tables(spark, data_root)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    scores = quality_scores(docs.unionByName(odd, True), labels.where("doc_id % 2 = 0")).cache()
    assert scores.count() == docs.count() + len(ODD)
    held = scores.join(labels.where("doc_id % 2 = 1"), "doc_id")
    wrong = held.where(F.col("keep").cast("int") != F.col("quality")).count()
    assert wrong <= 0.04 * held.count()
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_sites_tell_only_of_their_other_documents(spark):
    """Made-up scores: the evidence for each document, worked out one by one."""
    rows = [("a", "x", 0.9), ("a", "x", 0.8), ("a", "x", 0.95), ("a", "y", 0.1), ("b", "", 0.2),
            ("b", "", 0.1), ("b", "", 0.15), ("c", "", 0.7), ("c", "z", 0.3), ("d", "", 0.99)]
    got = site_posteriors(spark.createDataFrame(rows, "host string, path string, score double"))
    site = {(r["host"], r["path"], r["score"]): r["site"] for r in got.collect()}
    mean = sum(r[2] for r in rows) / len(rows)
    assert abs(site["d", "", 0.99] - mean) < 1e-9  # nothing else is known of this host

    def spread(groups, center):
        parts = []
        for key, own in groups.items():
            n, m = len(own), sum(own) / len(own)
            if n > 1:
                noise = (sum(s * s for s in own) / n - m * m) / (n - 1)
                parts.append((n, n * ((m - center(key)) ** 2 - noise)))
        between = sum(p[1] for p in parts) / sum(p[0] for p in parts)
        return 1e6 if between <= 1e-6 else max(1.0, mean * (1 - mean) / between - 1)

    hosts, paths = {}, {}
    for host, path, score in rows:
        hosts.setdefault(host, []).append(score)
        paths.setdefault((host, path), []).append(score)
    prior = spread(hosts, lambda _: mean)
    middle = {h: (sum(s) + prior * mean) / (len(s) + prior) for h, s in hosts.items()}
    inner = spread(paths, lambda key: middle[key[0]])
    for host, path, score in rows:
        up = (sum(hosts[host]) - score + prior * mean) / (len(hosts[host]) - 1 + prior)
        own = paths[host, path]
        want = (sum(own) - score + inner * up) / (len(own) - 1 + inner)
        assert abs(site[host, path, score] - want) < 1e-9


def test_toxicity_ranks_held_out_documents(spark, data_root):
    docs, labels = tables(spark, data_root)
    blank = spark.createDataFrame([(-9, "", 0)], "doc_id long, text string, toxic int")
    weights, base = train_toxicity(
        docs.unionByName(blank.select("doc_id", "text"), True),
        labels.where("doc_id % 3 > 0").unionByName(blank.select("doc_id", "toxic"), True),
    )
    rows = toxicity_scores(docs, weights, base).join(labels.where("doc_id % 3 = 0"), "doc_id")
    toxic, fine = ([r["score"] for r in rows.where(f"toxic = {k}").collect()] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in fine)
    assert wins > 0.8 * len(toxic) * len(fine)
    odd = toxicity_scores(spark.createDataFrame(ODD, "doc_id long, text string"), weights, base)
    assert all(r["score"] < 0.3 for r in odd.collect())


def test_language_of_held_out_documents(spark, data_root):
    docs, _ = tables(spark, data_root)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    found = identify_languages(docs.unionByName(odd, True), docs.where("doc_id % 3 > 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert [got[i] for i in (-1, -2, -3, -5)] == ["und"] * 4 and got[-4] != "und"
    held = docs.where("doc_id % 3 = 0").select("doc_id", "lang").collect()
    assert sum(got[r["doc_id"]] == r["lang"] for r in held) >= 0.98 * len(held)
    nothing = identify_languages(odd, docs.limit(0)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_language_models_keep_every_sequence_at_any_size(spark, data_root):
    docs, _ = tables(spark, data_root)
    whole, *parts = (
        {r["doc_id"]: (r["lang_pred"], round(r["cross_entropy"], 4))
         for r in identify(docs, train_language_model(docs, values)).collect()}
        for values in (10_000_000, 150_000, 9_000)
    )
    for part in parts:
        assert part.keys() == whole.keys()
        assert all(part[i][0] == whole[i][0] and abs(part[i][1] - whole[i][1]) < 0.001 for i in whole)
