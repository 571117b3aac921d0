"""A search index of the corpus: which pages hold a term, how often, and how telling it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.markup import text_blocks_of, title_of
from linkloom.operators.corpus import without_copies
from linkloom.session import checkpoint, scratch_path, write_and_read

_ENTITY = r"&[A-Za-z0-9#]*;"
_BETWEEN_TERMS = r"[^\p{L}\p{M}\p{Nd}]+"


def terms_of(text: str | Column) -> Column:
    """Lower-cased runs of letters, marks and digits; entities separate like spaces."""
    words = F.split(F.regexp_replace(text, _ENTITY, " "), _BETWEEN_TERMS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.lower(w))


def page_terms(corpus: DataFrame) -> DataFrame:
    """How often each title's text holds each term: (term, title, occurrences).

    The text is the title, once, and the text blocks of all its page lines.
    """
    lines = without_copies(corpus, title=title_of("line"), blocks=text_blocks_of("line")).where(
        "title <> ''"
    )
    bodies = F.transform("blocks", lambda b: F.try_element_at(F.split(b, ">", 2), F.lit(2)))
    texts = lines.select("title", F.concat_ws(" ", bodies).alias("text")).unionByName(
        lines.select("title").distinct().withColumn("text", F.col("title"))
    )
    # Texts meet by title first: they take less room in a shuffle than a row for each term.
    return (
        texts.repartition("title")
        .select("title", F.explode(terms_of("text")).alias("term"))
        .groupBy("term", "title")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def build_search_index(corpus: DataFrame, ranks: DataFrame, path: str) -> DataFrame:
    """Write the index of a corpus to ``path``: term, title, occurrences, weight, rank.

    ``weight`` is the occurrences times the log of all titles over those that
    hold the term.  ``ranks`` has one row per title.  Files are sorted by term,
    so :func:`look_up` skips what other terms take in them.
    """
    spark = corpus.sparkSession
    ranks = checkpoint(ranks.select("title", "rank"))
    found = write_and_read(
        page_terms(corpus).join(ranks, "title"), scratch_path(spark, "page-terms")
    )
    holders = checkpoint(found.groupBy("term").agg(F.count(F.lit(1)).alias("holders")))
    weight = F.col("occurrences") * F.log(F.lit(float(ranks.count())) / F.col("holders"))
    index = found.join(holders, "term").select(
        "term", "title", "occurrences", weight.alias("weight"), "rank"
    )
    return write_and_read(index.sortWithinPartitions("term", "title"), path)


def look_up(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Pages that hold ``term``, the most telling first and equal ones by rank.

    The condition reaches the file scan, which reads only row groups and pages
    whose range of terms includes this one.
    """
    rows = spark.read.parquet(path).where(F.col("term") == term.lower())
    return rows.orderBy(F.desc("weight"), F.desc("rank"), "title")
