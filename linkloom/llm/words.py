"""Text reduced to its letters, as the language and toxicity models read it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letters_only(text: Column) -> Column:
    """Lower-case runs of letters with one space between them; empty for null.

    Accents stay with their letters.  A text without any letter is empty, even if it holds such
    marks, as many emoji do.
    """
    runs = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), runs).otherwise(F.lit(""))
