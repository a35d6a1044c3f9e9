"""Word splitting for the word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on the space character U+0020 only.

    Empty tokens (from repeated, leading or trailing spaces) are dropped; tabs,
    line breaks and punctuation stay inside tokens.  No case folding or Unicode
    normalization: composed and decomposed forms are different words.
    """
    return F.filter(F.split(text, " ", -1), lambda t: t != F.lit(""))
