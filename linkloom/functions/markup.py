"""Column expressions that parse the page markup.

All parsing stays in Spark's JVM-side regular-expression and higher-order
array functions, so it runs inside whole-stage code generation and never
leaves the executors.  The patterns use Java regex semantics: ``.`` does not
match the line terminators U+0085, U+2028 and U+2029, so a title, text block
or link that would span one of them is not matched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup patterns: a page title, a text block (from "<text" so that the tag's
# attributes are part of the block), and a link target between double brackets.
TITLE_PATTERN = r"<title>(.*?)</title>"
TEXT_BLOCK_PATTERN = r"<text(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_of(line: str | Column = "line") -> Column:
    """The text of the last ``<title>...</title>`` pair, or NULL when none."""
    titles = F.regexp_extract_all(_col(line), F.lit(TITLE_PATTERN), 1)
    return F.try_element_at(titles, F.lit(-1))


def text_blocks_of(line: str | Column = "line") -> Column:
    """Every text block of the line, in order (empty array for a NULL line)."""
    return F.coalesce(
        F.regexp_extract_all(_col(line), F.lit(TEXT_BLOCK_PATTERN), 1),
        F.array().cast("array<string>"),
    )


def links_of_blocks(blocks: str | Column) -> Column:
    """Link targets of the given blocks in page order, bracket pairs removed."""
    per_block = F.transform(
        _col(blocks), lambda b: F.regexp_extract_all(b, F.lit(LINK_PATTERN), 1)
    )
    return F.transform(
        F.flatten(per_block),
        lambda x: F.replace(F.replace(x, F.lit("[["), F.lit("")), F.lit("]]"), F.lit("")),
    )


def links_of(line: str | Column = "line") -> Column:
    """Link targets of a raw line, exactly as written, in page order."""
    return links_of_blocks(text_blocks_of(line))


def out_degree_of(links: str | Column = "links") -> Column:
    """1-based position of the last non-empty link, or 0.

    Empty links count when a non-empty link follows them; trailing empty
    links do not.  NULL lists have out-degree 0.
    """
    slots = F.transform(
        F.coalesce(_col(links), F.array().cast("array<string>")),
        lambda x, i: F.when(x != "", i + 1).otherwise(F.lit(0)),
    )
    return F.coalesce(F.array_max(slots), F.lit(0)).cast("bigint")


def non_empty(line: str | Column = "line") -> Column:
    """True when the line holds at least one character (no trimming)."""
    return _col(line).isNotNull() & (F.length(_col(line)) > 0)


def empty_list() -> Column:
    return F.array().cast("array<string>")


def namespace_of(title: str | Column = "title") -> Column:
    """Namespace prefix of a title, or the empty string for main pages."""
    prefix = F.substring_index(_col(title), ":", 1)
    has_colon = F.instr(_col(title), ":") > 0
    return F.when(
        has_colon & prefix.isin(*NAMESPACES), prefix
    ).otherwise(F.lit(""))


# Namespaces recognised as title prefixes before the first ':'.
NAMESPACES = ("Category", "File", "Template", "Help", "Portal", "Project")
