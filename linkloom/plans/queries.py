"""Ready-made analyses over a folder of the project's Parquet tables.

Every function takes a Spark session and the folder holding the tables
(``wiki_lines``, ``page_edits``, ``saved_state``, ``page_reviews``,
``topic_portals``, each as ``<name>.parquet``) and returns a DataFrame.  Jobs
that must also store something (ranked text, states, quarantines, streaming
sinks) write under a fresh folder in the session's shared checkpoint folder
and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import approx, cohesion, corpus as C, edits as E, graph as G, rank as R
from linkloom.operators import reports, spam, state_checks, walks
from linkloom.operators.ordering import with_positions
from linkloom.operators.rank_changes import rank_changes
from linkloom.operators.redirects import rank_with_redirects
from linkloom.operators.rings import link_spam_rings as spam_rings
from linkloom.operators.search import build_search_index
from linkloom.plans import jobs
from linkloom.session import scratch_path, write_and_read
from linkloom.sources.corpus import read_table
from linkloom.streaming import edits as S


def _wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_lines")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.unique_pages(C.link_graph(_wiki(spark, tables_dir)))


def _page_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages as a stored table, for reports that join them by link target.

    The corpus is parsed once, and adaptive execution can split the links of a
    hub page, since neither side of such a join is partitioned beforehand.
    """
    return write_and_read(_pages(spark, tables_dir), scratch_path(spark, "pages"))


def _ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rank_corpus(_wiki(spark, tables_dir))


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_state")


def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_edits")


def _edit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_edit_stream(spark, os.path.join(tables_dir, "page_edits.parquet"))


# -- corpus and extraction -------------------------------------------------


def non_empty_lines(spark, tables_dir):
    return C.non_empty_lines(_wiki(spark, tables_dir))


def extract_titles(spark, tables_dir):
    return C.extract_titles(_wiki(spark, tables_dir))


def extract_text_blocks(spark, tables_dir):
    return C.extract_text_blocks(_wiki(spark, tables_dir))


def extract_links(spark, tables_dir):
    return C.extract_links(_wiki(spark, tables_dir))


def link_graph(spark, tables_dir):
    return C.link_graph(_wiki(spark, tables_dir))


def out_degrees(spark, tables_dir):
    return C.out_degrees(C.link_graph(_wiki(spark, tables_dir)))


def line_counts(spark, tables_dir):
    return C.line_counts(_wiki(spark, tables_dir))


def count_corpus_pages(spark, tables_dir):
    return C.page_count(_wiki(spark, tables_dir))


def unique_pages(spark, tables_dir):
    return _pages(spark, tables_dir)


def duplicate_lines(spark, tables_dir):
    return C.duplicate_lines(_wiki(spark, tables_dir))


def rejected_lines(spark, tables_dir):
    return jobs.quarantine_rejected_lines(
        _wiki(spark, tables_dir), scratch_path(spark, "rejected_lines")
    )


def repeated_titles(spark, tables_dir):
    return C.repeated_titles(C.link_graph(_wiki(spark, tables_dir)))


def file_ingest_report(spark, tables_dir):
    return C.file_ingest_report(_wiki(spark, tables_dir))


def corpus_profile(spark, tables_dir):
    return C.corpus_profile(_wiki(spark, tables_dir))


def search_index(spark, tables_dir):
    return build_search_index(
        _wiki(spark, tables_dir), _ranks(spark, tables_dir), scratch_path(spark, "search_index")
    )


def seed_link_graph(spark, tables_dir):
    return jobs.seed_graph_job(_wiki(spark, tables_dir), scratch_path(spark, "seed_link_graph"))


# -- ranking ---------------------------------------------------------------


def rank_corpus(spark, tables_dir):
    return jobs.rank_lines_job(_wiki(spark, tables_dir), scratch_path(spark, "rank_corpus"))


def rank_round(spark, tables_dir):
    state_path = os.path.join(tables_dir, "saved_state.parquet")
    return jobs.rank_round_job(spark, state_path, scratch_path(spark, "rank_round"))


def resume_ranking(spark, tables_dir):
    return jobs.resume_ranking_job(
        spark,
        os.path.join(tables_dir, "saved_state.parquet"),
        scratch_path(spark, "resume_state"),
        scratch_path(spark, "resume_ranks"),
    )


def rank_history(spark, tables_dir):
    return jobs.rank_history_job(_wiki(spark, tables_dir), scratch_path(spark, "rank_history"))


def final_rank_state(spark, tables_dir):
    return jobs.final_rank_state_job(
        _wiki(spark, tables_dir), scratch_path(spark, "final_rank_state")
    )


def state_round_trip(spark, tables_dir):
    return jobs.state_round_trip(_saved(spark, tables_dir), scratch_path(spark, "state_round_trip"))


def redirect_resolution(spark, tables_dir):
    return rank_with_redirects(_wiki(spark, tables_dir))


def rank_until_converged(spark, tables_dir):
    return R.rank_until_converged(_wiki(spark, tables_dir))


def damping_sweep(spark, tables_dir):
    ranks = R.damping_sweep(_wiki(spark, tables_dir))
    placed = with_positions(ranks, [F.asc("damping"), F.desc("rank"), F.asc("title")], "_g")
    first = placed.groupBy("damping").agg(F.min("_g").alias("_first"))
    return placed.join(F.broadcast(first), "damping").select(
        "title", "damping", "rank", (F.col("_g") - F.col("_first") + 1).alias("position")
    )


def rank_percentiles(spark, tables_dir):
    return reports.rank_percentiles(_ranks(spark, tables_dir))


def top_ranked_pages(spark, tables_dir):
    return reports.top_ranked_pages(_ranks(spark, tables_dir))


def rank_by_namespace(spark, tables_dir):
    return reports.rank_by_namespace(_ranks(spark, tables_dir))


def normalized_ranks(spark, tables_dir):
    return reports.normalized_ranks(_ranks(spark, tables_dir))


def best_outlink(spark, tables_dir):
    return reports.best_outlink(_page_table(spark, tables_dir), _ranks(spark, tables_dir))


def rank_convergence(spark, tables_dir):
    return reports.rank_convergence(_wiki(spark, tables_dir))


def rank_mass_by_round(spark, tables_dir):
    return reports.rank_mass_by_round(_wiki(spark, tables_dir))


def rank_drift(spark, tables_dir):
    return reports.rank_drift(_saved(spark, tables_dir), _ranks(spark, tables_dir))


def approx_rank_quantiles(spark, tables_dir):
    return approx.approx_rank_quantiles(_ranks(spark, tables_dir))


def random_walk_rank(spark, tables_dir):
    return walks.random_walk_rank(_pages(spark, tables_dir))


def textbook_rank(spark, tables_dir):
    return G.textbook_rank(_page_table(spark, tables_dir))


def topic_rank(spark, tables_dir):
    return G.topic_rank(_page_table(spark, tables_dir), read_table(spark, tables_dir, "topic_portals"))


# -- graph reports ---------------------------------------------------------


def link_edges(spark, tables_dir):
    path = scratch_path(spark, "link_edges")
    G.link_edges(_page_table(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def in_degrees(spark, tables_dir):
    return G.in_degrees(_page_table(spark, tables_dir))


def wanted_pages(spark, tables_dir):
    return G.wanted_pages(_page_table(spark, tables_dir))


def orphan_pages(spark, tables_dir):
    return G.orphan_pages(_page_table(spark, tables_dir))


def dead_end_pages(spark, tables_dir):
    return G.dead_end_pages(_pages(spark, tables_dir))


def self_linking_pages(spark, tables_dir):
    return G.self_linking_pages(_pages(spark, tables_dir))


def reciprocal_links(spark, tables_dir):
    return G.reciprocal_links(_page_table(spark, tables_dir))


def out_degree_histogram(spark, tables_dir):
    return G.out_degree_histogram(_pages(spark, tables_dir))


def case_mismatched_links(spark, tables_dir):
    return G.case_mismatched_links(_page_table(spark, tables_dir))


def anchor_text_index(spark, tables_dir):
    edges = C.kept_edges(_pages(spark, tables_dir)).where(F.instr("dst", "|") > 0)
    return (
        edges.select(
            "src",
            F.substring_index("dst", "|", 1).alias("page"),
            F.expr("substr(dst, instr(dst, '|') + 1)").alias("label"),
        )
        .groupBy("page", "label")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("src").alias("linking_pages"),
        )
    )


def hits_scores(spark, tables_dir):
    return G.hits_scores(_page_table(spark, tables_dir))


def weak_components(spark, tables_dir):
    return G.weak_components(_page_table(spark, tables_dir))


def strong_components(spark, tables_dir):
    return G.strong_components(_page_table(spark, tables_dir))


def link_triangles(spark, tables_dir):
    return cohesion.link_triangles(_page_table(spark, tables_dir))


def core_pages(spark, tables_dir):
    return cohesion.core_pages(_page_table(spark, tables_dir))


def link_communities(spark, tables_dir):
    return jobs.link_communities_job(
        _page_table(spark, tables_dir), scratch_path(spark, "link_communities")
    )


def seed_reach(spark, tables_dir):
    return G.seed_reach(_page_table(spark, tables_dir), read_table(spark, tables_dir, "topic_portals"))


def two_hop_reach(spark, tables_dir):
    return G.two_hop_reach(_page_table(spark, tables_dir))


def approx_distinct_targets(spark, tables_dir):
    return approx.approx_distinct_targets(C.link_graph(_wiki(spark, tables_dir)))


def heavy_link_targets(spark, tables_dir):
    return approx.heavy_link_targets(C.link_graph(_wiki(spark, tables_dir)))


# -- stored state ------------------------------------------------------------


def validate_saved_state(spark, tables_dir):
    path = scratch_path(spark, "state_quarantine")
    state_checks.validate_saved_state(_saved(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def state_vs_corpus(spark, tables_dir):
    return state_checks.state_vs_corpus(_saved(spark, tables_dir), _pages(spark, tables_dir))


# -- spam ------------------------------------------------------------------


def spam_model(spark: SparkSession, tables_dir: str) -> spam.SpamModel:
    """The stored spam model with its held-out ROC areas and the scores of all pages."""
    wiki = _wiki(spark, tables_dir)
    pages = C.unique_pages(C.link_graph(wiki))
    text_len = (
        E.page_lines_with_text(wiki)
        .groupBy("title")
        .agg(F.max(F.octet_length("line")).alias("text_len"))
    )
    features = spam.page_features(pages, text_len)
    labels = spam.review_labels(read_table(spark, tables_dir, "page_reviews"))
    return spam.train_spam_classifier(
        features, labels, model_path=scratch_path(spark, "spam_model")
    )


def spam_classifier(spark, tables_dir):
    return spam_model(spark, tables_dir).scores


def link_spam_rings(spark, tables_dir):
    return spam_rings(_page_table(spark, tables_dir))


# -- edit feed -------------------------------------------------------------


def ingest_edit_feed(spark, tables_dir):
    table = scratch_path(spark, "edits")
    quarantine = scratch_path(spark, "edit_quarantine")
    for q in S.ingest_edit_feed(
        _edit_stream(spark, tables_dir), table, quarantine, scratch_path(spark, "edits_ckpt")
    ):
        q.awaitTermination()
    return S.read_ingested(spark, table)


def latest_page_versions(spark, tables_dir):
    table = scratch_path(spark, "latest_versions")
    S.latest_page_versions(
        _edit_stream(spark, tables_dir), table, scratch_path(spark, "latest_ckpt")
    ).awaitTermination()
    return S.read_latest_versions(spark, table)


def edits_per_hour(spark, tables_dir):
    table = scratch_path(spark, "edits_per_hour")
    S.edits_per_hour(
        _edit_stream(spark, tables_dir), table, scratch_path(spark, "hourly_ckpt")
    ).awaitTermination()
    return S.read_edits_per_hour(spark, table)


def editor_sessions(spark, tables_dir):
    table = scratch_path(spark, "editor_sessions")
    S.editor_sessions(
        _edit_stream(spark, tables_dir), table, scratch_path(spark, "sessions_ckpt")
    ).awaitTermination()
    return S.read_editor_sessions(spark, table)


def edit_wars(spark, tables_dir):
    table = scratch_path(spark, "edit_wars")
    S.edit_wars(_edit_stream(spark, tables_dir), table, scratch_path(spark, "wars_ckpt")).awaitTermination()
    return S.read_edit_wars(spark, table)


def merge_edits_into_corpus(spark, tables_dir):
    table = scratch_path(spark, "corpus_table")
    jobs.store_corpus_table(_wiki(spark, tables_dir), table)
    return jobs.merge_edits_job(spark, table, _edits(spark, tables_dir))


def rerank_after_edits(spark, tables_dir):
    merged = E.merged_corpus(_wiki(spark, tables_dir), E.valid_edits(_edits(spark, tables_dir)))
    merged = write_and_read(merged, scratch_path(spark, "edited_corpus"))
    return jobs.rank_lines_job(merged, scratch_path(spark, "rerank_after_edits"))


def page_rank_changes_after_edits(spark, tables_dir):
    return rank_changes(_wiki(spark, tables_dir), E.valid_edits(_edits(spark, tables_dir)))


def reviewed_versions(spark, tables_dir):
    reviews = read_table(spark, tables_dir, "page_reviews")
    return E.reviewed_versions(reviews, E.valid_edits(_edits(spark, tables_dir)))


def edit_totals(spark, tables_dir):
    return E.edit_totals(E.valid_edits(_edits(spark, tables_dir)))


def late_edits_by_day(spark, tables_dir):
    return E.late_edits_by_day(_edits(spark, tables_dir))


def edit_link_changes(spark, tables_dir):
    return E.edit_link_changes(E.valid_edits(_edits(spark, tables_dir)))


def top_edited_pages_daily(spark, tables_dir):
    return E.top_edited_pages_daily(E.valid_edits(_edits(spark, tables_dir)))
