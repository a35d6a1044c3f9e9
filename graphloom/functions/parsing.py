"""Column expressions that read numbers out of untrusted text.

They return null instead of failing, so one bad line or parameter never stops
a job; callers decide whether a null means "skip" or "quarantine".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits: the text form of a 64-bit id.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number with an optional exponent, e.g. 0.001, 1e-4, .5, 2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space (blank, tab, line breaks).
EDGE_BLANKS = r"^\s+|\s+$"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, EDGE_BLANKS, "")


def int64_or_null(text: Column) -> Column:
    """The 64-bit integer spelled by ``text`` (already trimmed), else null.

    Decimals, exponents, words and numbers outside the 64-bit range give null.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def number_or_null(text: Column) -> Column:
    """The finite decimal number spelled by ``text`` (already trimmed), else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` has integer form (it may still overflow 64 bits)."""
    return text.rlike(INTEGER_PATTERN)
