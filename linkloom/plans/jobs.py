"""End-to-end jobs: read inputs, run operators, write outputs.

These are the entry points a scheduled pipeline calls.  Each job writes its
result (ranked text, rank states, quarantine tables) to the folders it is
given and returns a DataFrame over what it wrote, so callers read back the
stored result rather than recomputing it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import DAMPING, ROUNDS
from linkloom.operators import rank as R
from linkloom.operators.communities import link_communities
from linkloom.operators.corpus import link_graph, page_count, rejected_lines, unique_pages
from linkloom.operators.edits import corpus_table, new_versions, valid_edits, with_merges
from linkloom.session import checkpoint, write_and_read
from linkloom.sources.corpus import read_corpus, read_page_dumps
from linkloom.sources.state import (
    STATE_SCHEMA,
    clean_state,
    read_rank_lines,
    read_state,
    split_rank_line,
    write_ranks,
    write_state,
)


def rank_corpus_job(
    spark: SparkSession,
    input_paths: str | list[str],
    output_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    single_file: bool = False,
) -> DataFrame:
    """Rank a corpus kept as text files and replace ``output_dir`` with the
    ``title<TAB>rank`` lines, highest first.  Returns the written ranks."""
    return rank_lines_job(read_corpus(spark, input_paths), output_dir, rounds, damping, single_file)


def rank_lines_job(
    corpus: DataFrame,
    output_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    single_file: bool = False,
) -> DataFrame:
    """Rank a corpus DataFrame and write the sorted text output."""
    ranks = R.rank_corpus(corpus, rounds, damping)
    write_ranks(ranks, output_dir, single_file)
    return split_rank_line(corpus.sparkSession.read.option("lineSep", "\n").text(output_dir))


def seed_graph_job(corpus: DataFrame, path: str) -> DataFrame:
    """Store the seeded link graph (rank 1/N per page line) as a table."""
    seeded = R.seed_link_graph(corpus)
    cols = [c for c in ("line_id", "title", "rank", "links") if c in seeded.columns]
    seeded.select(*cols).write.mode("overwrite").parquet(path)
    return corpus.sparkSession.read.parquet(path)


def rank_round_job(
    spark: SparkSession, state_path: str, output_path: str, damping: float = DAMPING
) -> DataFrame:
    """Advance a stored state by one round and store the new state."""
    state = clean_state(read_state(spark, state_path))
    write_state(R.rank_step(state, damping), output_path)
    return read_state(spark, output_path)


def final_state(ranks: DataFrame, pages: DataFrame, rounds_done: int) -> DataFrame:
    """Ranks joined to the kept link lists, ready to be stored."""
    return ranks.join(pages.select("title", "links"), "title").select(
        "title", "rank", "links", F.lit(rounds_done).cast("int").alias("rounds_done")
    )


def final_rank_state_job(
    corpus: DataFrame, path: str, rounds: int = ROUNDS, damping: float = DAMPING
) -> DataFrame:
    """Rank a corpus and store the ranked link graph for later runs."""
    spark = corpus.sparkSession
    seeded = R.seeded_state(corpus)
    ranks = R.pagerank(seeded, rounds, damping)
    pages = seeded.groupBy("title").agg(F.max("links").alias("links"))
    write_state(final_state(ranks, pages, rounds), path)
    return read_state(spark, path)


def rank_history_job(
    corpus: DataFrame, history_dir: str, rounds: int = ROUNDS, damping: float = DAMPING
) -> DataFrame:
    """Rank a corpus, storing every round's state in its own folder.

    Each ``round=<k>`` folder holds a complete state (ranks with kept links
    and ``rounds_done = k``), so any round can be inspected or resumed.
    Returns ``(title, round, rank)`` over all stored rounds.
    """
    spark = corpus.sparkSession
    seeded = R.seeded_state(corpus)
    pages = checkpoint(seeded.groupBy("title").agg(F.max("links").alias("links")))

    def store(k: int, ranks: DataFrame) -> DataFrame:
        path = os.path.join(history_dir, f"round={k}")
        write_state(final_state(ranks, pages, k), path)
        return read_state(spark, path).select("title", "rank")

    R.pagerank(seeded, rounds, damping, on_round=store)
    return (
        spark.read.parquet(history_dir)
        .select("title", F.col("round").cast("int").alias("round"), "rank")
    )


def resume_ranking_job(
    spark: SparkSession,
    state_path: str,
    work_dir: str,
    output_dir: str,
    total_rounds: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """Resume a stopped ranking from its stored state.

    The remaining round count is ``total_rounds`` minus the stored
    ``rounds_done``.  The state is stored after every round under
    ``work_dir/round=<k>`` so a new stop can resume from there; the final
    ranks are written as sorted text to ``output_dir``.
    """
    state = checkpoint(clean_state(read_state(spark, state_path)))
    done = state.agg(F.max("rounds_done").alias("d")).first()["d"] or 0
    remaining = total_rounds - int(done)
    if remaining <= 0:
        ranks = state.select("title", "rank")
    else:
        def store(k: int, ranks: DataFrame) -> DataFrame:
            path = os.path.join(work_dir, f"round={done + k}")
            write_state(final_state(ranks, state, done + k), path)
            return read_state(spark, path).select("title", "rank")

        ranks = R.pagerank(state, remaining, damping, store)
    write_ranks(ranks, output_dir)
    return split_rank_line(spark.read.option("lineSep", "\n").text(output_dir))


def flatten_dumps_job(
    spark: SparkSession, input_paths: str | list[str], output_dir: str
) -> DataFrame:
    """Write the pages of XML dumps as a text corpus with one page per line."""
    pages = read_page_dumps(spark, input_paths)
    pages.write.mode("overwrite").option("lineSep", "\n").text(output_dir)
    return read_corpus(spark, output_dir)


def store_corpus_table(corpus: DataFrame, table: str) -> DataFrame:
    """Store the corpus page lines as a table that edits can be merged into.

    The folder ``merge=0`` holds the corpus.  Every later merge adds a folder.
    """
    corpus_table(corpus).write.mode("overwrite").parquet(os.path.join(table, "merge=0"))
    return read_corpus_table(corpus.sparkSession, table)


def read_corpus_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored corpus after all merges: ``(title, line, line_id, edit_id)``."""
    rows = spark.read.parquet(table)
    return with_merges(rows.where("merge = 0"), rows.where("merge > 0"))


def merge_edits_job(spark: SparkSession, table: str, edits: DataFrame) -> DataFrame:
    """Merge the valid edits into the stored corpus table at ``table``.

    Only the edited titles are written, one row each; readers put them in
    place of the title's older rows.  The corpus itself is never rewritten, so
    the table can be read at any time.  An edit that arrives after a newer one of
    its title was merged changes nothing.  Rerunning with the same edits adds no rows,
    and completes a merge that was cut short: the merge without rows that it
    may have left behind is written anew.
    """
    rows = spark.read.parquet(table)
    last = rows.agg(F.max("merge")).first()[0] or 0
    changed = new_versions(valid_edits(edits), rows.where("merge > 0"))
    changed.write.mode("overwrite").parquet(os.path.join(table, f"merge={last + 1}"))
    return read_corpus_table(spark, table)


def write_rank_text_job(ranks: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Write sorted ``title<TAB>rank`` lines and return them with their place."""
    write_ranks(ranks, output_dir, single_file)
    return read_rank_lines(ranks.sparkSession, output_dir)


def link_communities_job(pages: DataFrame, output_dir: str) -> DataFrame:
    """Store the communities of ``pages`` and, as a table of one row, the quality reached.

    They are written to ``communities`` and ``quality`` under ``output_dir``.
    """
    spark = pages.sparkSession
    communities, quality = link_communities(pages)
    spark.range(1).select(F.lit(quality).alias("quality")).write.mode("overwrite").parquet(
        os.path.join(output_dir, "quality")
    )
    return write_and_read(communities, os.path.join(output_dir, "communities"))


def quarantine_rejected_lines(corpus: DataFrame, path: str) -> DataFrame:
    """Write the lines that yield no page, with their reason, to ``path``."""
    rejected_lines(corpus).write.mode("overwrite").parquet(path)
    return corpus.sparkSession.read.parquet(path)


def state_round_trip(state: DataFrame, path: str) -> DataFrame:
    """Store a state as a table at ``path`` (replacing it) and read it back."""
    write_state(state, path)
    return state.sparkSession.read.schema(STATE_SCHEMA).parquet(path)


__all__ = [
    "final_rank_state_job",
    "link_communities_job",
    "link_graph",
    "merge_edits_job",
    "store_corpus_table",
    "page_count",
    "quarantine_rejected_lines",
    "rank_corpus_job",
    "rank_history_job",
    "rank_lines_job",
    "rank_round_job",
    "resume_ranking_job",
    "seed_graph_job",
    "state_round_trip",
    "unique_pages",
    "write_rank_text_job",
]
