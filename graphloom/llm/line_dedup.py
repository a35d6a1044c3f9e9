"""Removal of lines that several documents share.

1. Each text is cut into lines.  A line's key is the line without white space
   at both ends and with A-Z in lower case; 128 bits of hash stand for the key.
2. Documents are counted for each hash, in partial aggregations, so a line that
   a third of all documents have costs each task one row.
3. The places of shared lines go back to their documents, where the lines that
   stay are joined again by position.

Texts are moved once, for the last step; before it only hashes are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hot_keys import join_counted
from graphloom.llm.words import SPACE_CHARACTERS, text_or_empty
from graphloom.session import cut_lineage, keep, scratch

LEAST_DOCUMENTS = 2
LEAST_CHARACTERS = 10


def line_key(line: str) -> Column:
    """The line without ASCII white space at both ends, A-Z in lower case."""
    bare = F.btrim(F.col(line), F.lit(SPACE_CHARACTERS))
    # Of plain ASCII, lower() changes nothing but A-Z and is much faster than translate().
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase)))


def shared_lines(docs: DataFrame, least_documents: int, least_characters: int) -> DataFrame:
    """``doc_id, version, places``: where each document has lines that go.

    ``version`` is a hash of the text, which tells rows with the same id apart.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line"))
             .select("doc_id", "version", "place", line_key("line").alias("key"))
             .where(F.char_length("key") >= least_characters)
             .select("doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    with scratch(docs.sparkSession):
        lines = cut_lineage(lines)
        shared = cut_lineage(lines.groupBy("h1", "h2", "doc_id").agg(F.count(F.lit(1)).alias("n"))
                             .groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
                             .where(F.col("documents") >= least_documents).select("h1", "h2", "n", "first"))
        gone = join_counted(lines, shared, ["h1", "h2"], "n").where(~F.col("doc_id").eqNullSafe(F.col("first")))
        return keep(gone.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")))


def drop_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with shared lines cut out of ``text``, and with ``n_lines`` (before) and ``n_dropped``.

    A line goes if at least ``least_documents`` documents have its key and the
    key has at least ``least_characters`` characters; it stays, as often as it
    is there, in the document with the lowest id.  A null or empty text is one
    empty line and comes back empty.  Rows that repeat an id count as one
    document, and so do all rows without id, which come last.  Columns named
    ``n_lines`` or ``n_dropped`` are replaced; all others stay as they are.
    """
    gone = (shared_lines(docs, least_documents, least_characters)
            .select(F.col("doc_id").alias("_gone_id"), F.col("version").alias("_gone_version"), "places"))
    others = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct("doc_id", *[c for c in others if c.lower() != "doc_id"]).alias("row"), F.xxhash64("text").alias("version"),
                       F.split(text_or_empty(), "\n").alias("lines"))
    met = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("_gone_id")) & (F.col("version") == F.col("_gone_version")), "left")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    staying = F.when(F.col("places").isNull(), every).otherwise(F.array_except(every, F.col("places")))
    text = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    return (met.select("row", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
            .select(*[F.col("text") if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns if c in others or c.lower() == "text"],
                    "n_lines", "n_dropped"))


def line_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` of every document."""
    return (drop_shared_lines(docs.select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
