"""Training-text jobs over a folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.exact_dedup import exact_groups
from linkloom.llm.language import identify_languages
from linkloom.llm.leaks import find_leaks
from linkloom.llm.near_duplicates import near_duplicates
from linkloom.llm.near_vectors import near_vectors
from linkloom.llm.packing import pack
from linkloom.llm.quality import quality_scores
from linkloom.llm.repeats import remove_repeats
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.toxicity import toxicity_scores, train_toxicity
from linkloom.session import scratch_path

END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """Which of ``parts`` equal parts a document falls into, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files, read them back, and report each document's place."""
    folder = scratch_path(spark, "tokens")
    manifest = write_token_files(
        table(spark, tables_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), END_ID
    )
    return read_token_files(manifest, folder)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site's record, and whether it stays."""
    return quality_scores(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and how large the group is."""
    return exact_groups(table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles, with link counts."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), END_ID)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the training."""
    docs, held_out = table(spark, tables_dir, "documents"), _remainder(4) == 2
    weights, intercept = train_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, weights, intercept).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with a few edits."""
    return find_leaks(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the training."""
    docs, held_out = table(spark, tables_dir, "documents"), _remainder(3) == 1
    return identify_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur elsewhere too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(
        table(spark, tables_dir, "documents"), {"kept_sha256": lambda kept: F.sha2(kept, 256)}
    ).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256",
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, and which one of each group stays."""
    return near_vectors(table(spark, tables_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
