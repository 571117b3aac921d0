"""Corpus operators: line filters, markup extraction, the link graph and
corpus health reports.

A corpus is a DataFrame with a ``line`` column.  When it also has a
``line_id`` column, rows sharing a ``line_id`` are re-deliveries of one line:
operators project the columns they need first and only then drop the copies,
so the shuffle that removes them carries titles and links, not whole pages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import (
    links_of,
    links_of_blocks,
    non_empty,
    out_degree_of,
    text_blocks_of,
    title_of,
)
from linkloom.session import scratch_path, write_and_read

KEY = "line_id"


def _key(corpus: DataFrame) -> list[str]:
    return [KEY] if KEY in corpus.columns else []


def one_per_line(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies (rows sharing a ``line_id``)."""
    return df.dropDuplicates([KEY]) if KEY in df.columns else df


def without_copies(corpus: DataFrame, **columns: Column) -> DataFrame:
    """The named columns of the corpus, with re-delivered copies dropped.

    The line ids delivered more than once come from an aggregate over the id
    column alone.  The place (file, row) of each one's first copy is written to
    the shared folder, so its size is known when the planner chooses how to
    join it to the lines, whatever the size of the corpus.  Only the requested
    columns take part in that join.  Frames that are not file scans have no
    such places; their copies are dropped by a shuffle on the line id.
    """
    if KEY not in corpus.columns:
        return corpus.select(*(c.alias(name) for name, c in columns.items()))
    wanted = [F.col(KEY), *(c.alias(name) for name, c in columns.items() if name != KEY)]
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    try:
        located = corpus.select(*wanted, place)
        located.schema
    except AnalysisException:
        return one_per_line(corpus.select(*wanted))
    firsts = write_and_read(
        corpus.select(KEY, place)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_first"))
        .where("_copies > 1")
        .select(KEY, "_first"),
        scratch_path(corpus.sparkSession, "first-copies"),
    )
    keep = F.col("_first").isNull() | (F.col("_first") == F.col("_place"))
    return located.join(firsts, KEY, "left").where(keep).drop("_first", "_place")


def non_empty_lines(corpus: DataFrame) -> DataFrame:
    """Lines holding at least one character; blank lines are kept."""
    return without_copies(corpus, line=F.col("line")).where(non_empty("line"))


def extract_titles(corpus: DataFrame) -> DataFrame:
    """Each line's last title, dropping lines without a non-empty one."""
    return without_copies(corpus, title=title_of("line")).where(F.col("title") != "")


def extract_text_blocks(corpus: DataFrame) -> DataFrame:
    """The raw text blocks of each line, in order (possibly none)."""
    return without_copies(corpus, blocks=text_blocks_of("line"))


def extract_links(corpus: DataFrame) -> DataFrame:
    """Each line's link targets in page order, exactly as written."""
    return without_copies(corpus, links=links_of("line"))


def link_graph(corpus: DataFrame) -> DataFrame:
    """One adjacency row per page line: title and ordered links.

    Lines whose title repeats stay separate rows; lines without links get an
    empty list.  This is a narrow projection plus filter over the corpus
    without its re-delivered copies (see :func:`without_copies`).
    """
    return without_copies(corpus, title=title_of("line"), links=links_of("line")).where(
        F.col("title") != ""
    )


def out_degrees(graph: DataFrame) -> DataFrame:
    """Number of slots each page line divides its rank into."""
    return graph.select(*_key(graph), "title", out_degree_of("links").alias("out_degree"))


def line_counts(corpus: DataFrame) -> DataFrame:
    """Occurrences of each distinct non-empty line (binary comparison)."""
    lines = non_empty_lines(corpus)
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def page_count(corpus: DataFrame) -> DataFrame:
    """One row holding N, the number of non-empty lines."""
    kept = corpus.where(non_empty("line"))
    if KEY in corpus.columns:
        n = F.count_distinct(KEY)
    else:
        n = F.count(F.lit(1))
    return kept.agg(n.cast("bigint").alias("n_pages"))


def unique_pages(graph: DataFrame) -> DataFrame:
    """One page per title, keeping the greatest of its link lists.

    Lists compare element by element in binary order, a list being smaller
    than any longer list it begins, so a non-empty list beats an empty one;
    lists are never merged.  The aggregate is computed partially before the
    shuffle, so a title repeated on a third of all lines costs one row per
    partition, not one task holding all its lines.
    """
    return graph.groupBy("title").agg(
        F.max("links").alias("links"), F.count(F.lit(1)).alias("line_count")
    )


def duplicate_lines(corpus: DataFrame) -> DataFrame:
    """Non-empty lines held under two or more line ids, with the id to keep."""
    lines = non_empty_lines(corpus)
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list(KEY)).alias("line_ids"),
            F.min(KEY).alias("keep_id"),
        )
        .where(F.col("copies") >= 2)
    )


def rejected_lines(corpus: DataFrame) -> DataFrame:
    """Lines that yield no page, with the first reason that applies."""
    titles = F.regexp_extract_all(F.col("line"), F.lit(r"<title>(.*?)</title>"), 1)
    reason = (
        F.when(F.col("line").isNull(), "null")
        .when(F.col("line") == "", "empty")
        .when(F.col("line").rlike(r"^[ \t]+\z"), "blank")
        .when(F.size(titles) == 0, "no_title")
        .when(F.try_element_at(titles, F.lit(-1)) == "", "empty_title")
    )
    cols = [c for c in (KEY, "source_file", "byte_offset") if c in corpus.columns]
    rejected = corpus.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
    return one_per_line(rejected)


def repeated_titles(graph: DataFrame) -> DataFrame:
    """Titles carried by several page lines and how their link lists differ."""
    return (
        graph.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("links").alias("distinct_lists"),
            F.sum(F.when(out_degree_of("links") == 0, 1).otherwise(0))
            .cast("bigint")
            .alias("empty_lists"),
        )
        .where(F.col("lines") >= 2)
    )


def file_ingest_report(corpus: DataFrame) -> DataFrame:
    """Per dump file: rows delivered, distinct lines, re-deliveries, page
    lines and the UTF-8 bytes of the distinct lines plus their newlines."""
    per_line = corpus.select(
        "source_file",
        KEY,
        (F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("nbytes"),
        F.coalesce(title_of("line") != "", F.lit(False)).alias("is_page"),
    )
    lines = per_line.groupBy("source_file", KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("nbytes").alias("nbytes"),
        F.max("is_page").alias("is_page"),
    )
    return lines.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.sum(F.col("is_page").cast("int")).cast("bigint").alias("page_lines"),
        F.sum("nbytes").cast("bigint").alias("bytes"),
    )


def link_slots(pages: DataFrame, *keep: str) -> DataFrame:
    """Non-empty link occurrences ``(src, *keep, out_degree, position, dst)``.

    The out-degree is computed in its own projection before the explode, so
    it is evaluated once per page rather than once per link occurrence (which
    would be quadratic in the length of a list page's link list).
    """
    with_degree = pages.select(
        F.col("title").alias("src"), *keep, "links", out_degree_of("links").alias("out_degree")
    )
    return (
        with_degree.select(
            "src", *keep, "out_degree", F.posexplode("links").alias("pos", "dst")
        )
        .where(F.col("dst") != "")
        .select("src", *keep, "out_degree", (F.col("pos") + 1).cast("int").alias("position"), "dst")
    )


def kept_edges(pages: DataFrame) -> DataFrame:
    """Link occurrences of the kept lists: (src, position, dst), non-empty only."""
    return pages.select(
        F.col("title").alias("src"), F.posexplode("links").alias("pos", "dst")
    ).where(F.col("dst") != "").select("src", (F.col("pos") + 1).alias("position"), "dst")


def corpus_profile(corpus: DataFrame) -> DataFrame:
    """One-row health summary of a corpus with line ids."""
    deliveries = corpus.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("lines"),
    )
    n = page_count(corpus)
    graph = link_graph(corpus)
    pages_stats = graph.agg(
        F.count(F.lit(1)).alias("page_lines"),
        F.count_distinct("title").alias("titles"),
        F.coalesce(F.sum(out_degree_of("links")), F.lit(0)).cast("bigint").alias("link_slots"),
    )
    pages = unique_pages(graph)
    targets = kept_edges(pages).select("dst").distinct()
    unknown = targets.join(
        pages.select(F.col("title").alias("dst")), "dst", "left_anti"
    ).agg(F.count(F.lit(1)).alias("unknown_targets"))
    return (
        deliveries.crossJoin(n)
        .crossJoin(pages_stats)
        .crossJoin(unknown)
        .select(
            F.col("rows").cast("bigint"),
            F.col("lines").cast("bigint"),
            (F.col("rows") - F.col("lines")).cast("bigint").alias("redelivered"),
            "n_pages",
            F.col("page_lines").cast("bigint"),
            F.col("titles").cast("bigint"),
            "link_slots",
            F.col("unknown_targets").cast("bigint"),
        )
    )


__all__ = [
    "corpus_profile",
    "duplicate_lines",
    "extract_links",
    "extract_text_blocks",
    "extract_titles",
    "file_ingest_report",
    "kept_edges",
    "link_slots",
    "line_counts",
    "link_graph",
    "links_of_blocks",
    "non_empty_lines",
    "one_per_line",
    "without_copies",
    "out_degrees",
    "page_count",
    "rejected_lines",
    "repeated_titles",
    "unique_pages",
]
