"""What counts as a word: a run of characters other than ASCII white space.

ASCII white space is the space and the six controls from tab (0x09) to carriage
return (0x0D).  Python's ``bytes.split()`` cuts at the same characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")
