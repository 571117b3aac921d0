"""Link-spam scoring learned from review labels.

Features describe how a page links, computed with Spark from the corpus and
its link graph only (never from the page's own label): how many links it
has, how concentrated they are on few targets, how many point nowhere,
how many pages link to it, and how often its title repeats.  A logistic
regression from Spark ML is trained on four fifths of the labelled titles;
the remaining fifth of each label (every fifth title by a hash of title and seed, so the same
inputs and seed give the same split and scores) measures the area under
the ROC curve.  A fifth of few labels says little, so the area is also measured
over all labels, each scored by a model trained on the other four fifths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import out_degree_of
from linkloom.operators.corpus import kept_edges
from linkloom.operators.ordering import with_positions
from linkloom.session import checkpoint

FEATURES = [
    "log_out_degree",
    "distinct_share",
    "top_target_share",
    "missing_share",
    "log_in_links",
    "log_line_count",
    "log_text_len",
    "empty_share",
]
#: Equal parts of the labels; each is held out once.
FOLDS = 5


def review_labels(reviews: DataFrame) -> DataFrame:
    """Label per title: ``is_spam`` of its latest review, ties resolved to 1."""
    latest = reviews.groupBy("title").agg(
        F.max(F.struct("reviewed_ts", "is_spam")).alias("r")
    )
    return latest.select("title", F.col("r.is_spam").cast("double").alias("label"))


def page_features(pages: DataFrame, text_len: DataFrame | None = None) -> DataFrame:
    """Numeric link features per title of ``pages`` (``unique_pages`` output)."""
    edges = kept_edges(pages)
    titles = pages.select(F.col("title").alias("dst"))
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
    shape = per_pair.groupBy("src").agg(
        F.sum("k").alias("links_n"),
        F.count(F.lit(1)).alias("distinct_n"),
        F.max("k").alias("top_k"),
    )
    missing = (
        edges.join(titles, "dst", "left_anti").groupBy("src").agg(F.count(F.lit(1)).alias("miss"))
    )
    incoming = edges.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("in_n"))
    base = pages.select(
        F.col("title").alias("src"),
        out_degree_of("links").alias("deg"),
        F.size("links").alias("slots"),
        "line_count",
    )
    feats = (
        base.join(shape, "src", "left")
        .join(missing, "src", "left")
        .join(incoming, "src", "left")
        .na.fill(0, ["links_n", "distinct_n", "top_k", "miss", "in_n"])
    )
    if text_len is not None:
        feats = feats.join(text_len.withColumnRenamed("title", "src"), "src", "left")
    else:
        feats = feats.withColumn("text_len", F.lit(0))
    n = F.greatest(F.col("links_n"), F.lit(1))
    return feats.select(
        F.col("src").alias("title"),
        F.log1p("deg").alias("log_out_degree"),
        (F.col("distinct_n") / n).alias("distinct_share"),
        (F.col("top_k") / n).alias("top_target_share"),
        (F.col("miss") / n).alias("missing_share"),
        F.log1p("in_n").alias("log_in_links"),
        F.log1p("line_count").alias("log_line_count"),
        F.log1p(F.coalesce("text_len", F.lit(0))).alias("log_text_len"),
        ((F.col("slots") - F.col("links_n")) / F.greatest(F.col("slots"), F.lit(1))).alias(
            "empty_share"
        ),
    )


@dataclass
class SpamModel:
    model: PipelineModel
    holdout_auc: float
    pooled_auc: float
    scores: DataFrame


def train_spam_classifier(
    features: DataFrame, labels: DataFrame, seed: int = 42, model_path: str | None = None
) -> SpamModel:
    """Train on four fifths of each label, measure the ROC areas and score every title.

    With ``model_path``, the model is stored there and the areas in a table
    beside it, ``<model_path>-areas``.
    """
    features = checkpoint(features)
    order = [F.col("label"), F.xxhash64(F.col("title"), F.lit(seed)), F.col("title")]
    labelled = checkpoint(with_positions(features.join(labels, "title"), order))
    fold = F.col("position") % FOLDS
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.01, labelCol="label"),
        ]
    )
    models = [pipeline.fit(labelled.where(fold != k)) for k in range(FOLDS)]
    held = [
        m.transform(labelled.where(fold == k)).select(
            "label", vector_to_array("probability")[1].alias("score")
        )
        for k, m in enumerate(models)
    ]
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate
    model, auc, pooled = models[0], area(held[0]), area(reduce(DataFrame.unionByName, held))
    if model_path:
        model.write().overwrite().save(model_path)
        areas = features.sparkSession.createDataFrame(
            [(auc, pooled)], "holdout_auc double, pooled_auc double"
        )
        areas.write.mode("overwrite").parquet(f"{model_path}-areas")
    scored = model.transform(features).select(
        "title", vector_to_array("probability")[1].alias("spam_score")
    )
    return SpamModel(model, auc, pooled, scored)
