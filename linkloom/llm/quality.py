"""Document quality from a text classifier and the record of its site.

A logistic regression scores each text.  Sites (hosts, and the first path
level below them) add what is known from their other documents: the mean score
of a path is shrunk toward its host and that of a host toward the whole
corpus, the more so the fewer documents it has.  How strongly is estimated
from the spread between sites (empirical Bayes), with grouped sums only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.session import scratch_path, write_and_read

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 20_000
_SITE = r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)(?:/([^/?#]*))?"


def text_features(text: Column) -> dict[str, Column]:
    """Shares of symbols, capitals, distinct and repeated words, and word length."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    many = F.greatest(F.size(words), F.lit(1))
    long = F.greatest(F.length(text), F.lit(1))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    again = F.zip_with(words, F.slice(words, 2, many), lambda a, b: a.eqNullSafe(b))
    return {
        "letters": letters / long,
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
        / F.greatest(letters, F.lit(1)),
        "symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")) / long,
        "distinct": F.size(F.array_distinct(words)) / F.pow(many.cast("double"), F.lit(0.8)),
        "repeated": F.size(F.filter(again, lambda same: same)) / many,
        "word_length": F.log1p(F.length(text) / many),
        "size": F.log1p(many.cast("double")),
    }


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(between: float | None, mean: float) -> float:
    """Documents that the prior counts for: large if sites hardly differ beyond chance."""
    if between is None or between <= 1e-6:
        return 1e6
    return max(1.0, mean * (1 - mean) / between - 1)


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``scored`` (host, path, score) with ``site`` and ``overall``.

    ``site`` is the mean score of the other documents of the path, shrunk toward that of the
    other documents of the host, and this toward the corpus mean ``overall``.  A document
    alone on its host gets ``overall``.
    """
    paths = scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum"),
        F.sum(F.col("score") * F.col("score")).alias("squares"),
    )
    paths = write_and_read(paths, scratch_path(scored.sparkSession, "sites"))
    hosts = paths.groupBy("host").agg(
        *(F.sum(c).alias(f"host_{c}") for c in ("n", "sum", "squares"))
    )
    total = hosts.agg(F.sum("host_n"), F.sum("host_sum")).first()
    mean = total[1] / total[0] if total[0] else 0.5

    def between(level: DataFrame, n: str, total: str, squares: str, center: Column) -> float | None:
        """Spread of site means around ``center`` beyond what their documents' own spread gives."""
        own = F.col(total) / F.col(n)
        noise = (F.col(squares) / F.col(n) - own * own) / (F.col(n) - 1)
        return level.where(F.col(n) > 1).agg(
            F.sum(F.col(n) * ((own - center) * (own - center) - noise)) / F.sum(n)
        ).first()[0]

    def shrunk(n: Column, total: Column, prior: float, center: Column) -> Column:
        return (total + prior * center) / (n + prior)

    prior = _strength(between(hosts, "host_n", "host_sum", "host_squares", F.lit(mean)), mean)
    host_mean = shrunk(F.col("host_n"), F.col("host_sum"), prior, F.lit(mean))
    both = write_and_read(paths.join(hosts, "host"), scratch_path(scored.sparkSession, "sites"))
    inner = _strength(between(both, "n", "sum", "squares", host_mean), mean)
    own = F.col("score")
    others = shrunk(F.col("host_n") - 1, F.col("host_sum") - own, prior, F.lit(mean))
    return scored.join(both, ["host", "path"]).select(
        *scored.columns,
        shrunk(F.col("n") - 1, F.col("sum") - own, inner, others).alias("site"),
        F.lit(mean).alias("overall"),
    )


def quality_scores(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Per row of ``docs``: doc_id, host, path, text_score, site_score, score, keep.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).
    ``source`` may be a URL or a plain name.  Null texts count as empty, null
    sources as one site without a name.  Without labels of both kinds every
    text scores 0.5 and all documents stay.
    """
    spark = docs.sparkSession
    text, source = F.coalesce("text", F.lit("")), F.lower(F.coalesce("source", F.lit("")))
    features = text_features(text)
    rows = write_and_read(
        docs.select(
            "doc_id", F.regexp_extract(source, _SITE, 1).alias("host"),
            F.regexp_extract(source, _SITE, 2).alias("path"),
            *(c.cast("double").alias(name) for name, c in features.items()),
        ),
        scratch_path(spark, "quality-features"),
    )
    known = labels.where("quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sample = write_and_read(
        rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled),
        scratch_path(spark, "quality-labels"),
    )
    if sample.select("label").distinct().count() == 2:
        gather = VectorAssembler(inputCols=list(features), outputCol="features")
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(gather.transform(sample))
        scored = model.transform(gather.transform(rows)).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = rows.withColumn("score", F.lit(0.5))
    scored = write_and_read(
        scored.select("doc_id", "host", "path", "score"), scratch_path(spark, "quality-scores")
    )
    odds = _log_odds(F.col("score")) + _log_odds(F.col("site")) - _log_odds(F.col("overall"))
    final = 1 / (1 + F.exp(-odds))
    return site_posteriors(scored).select(
        "doc_id", "host", "path", F.col("score").alias("text_score"),
        F.col("site").alias("site_score"), final.alias("score"),
        (final >= 0.5 - 1e-9).alias("keep"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as bad."""
    dropped = quality_scores(docs, labels).where(~F.col("keep")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
