"""Exact duplicates through an extendible-hash index in shared files.

The index has one entry for each different text, keyed by a 64-bit hash.  Its
directory starts with one bucket; a bucket with more than ``capacity`` keys
splits by the next bit of the hash, which doubles the directory, until all fit.

1. Keys are counted, and the directory is laid out for them.
2. Texts go to their buckets.  Copies meet there: texts of equal key are a
   chain, in which bytes are compared and each different text gets a link of its
   own.  A partial aggregation comes before, so a text that makes up a third of
   the corpus costs one row from each task.
3. Owner tasks take a range of buckets each and write their links in order.
4. Documents look up their bucket, key and digest.  Links with very many
   documents go to every task, so no group is ever gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hot_keys import join_counted
from graphloom.llm.words import SPACES, text_or_empty
from graphloom.session import cut_lineage, keep, scratch

CAPACITY = 1_000_000
#: Bits of a key that the directory can tell apart: 65,536 buckets.
MAX_DEPTH = 16


def normalised(column: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(text_or_empty(column), SPACES, " ")


def directory(entries: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``cell, bucket``: the bucket that each leading ``max_depth`` bits of a key belong to.

    ``bucket`` is the first cell of its range, so buckets order as keys do.
    """
    cells = cut_lineage(entries.groupBy(_cell("key", max_depth).alias("cell")).agg(F.count(F.lit(1)).alias("n")))
    # Every depth at which a cell could stop splitting: it stops at the first where its bucket is not overfull.
    at = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    at = at.withColumn("bucket", F.expr(f"shiftleft(shiftright(cell, {max_depth} - depth), {max_depth} - depth)"))
    fitting = (at.groupBy("depth", "bucket").agg(F.sum("n").alias("entries"))
               .where((F.col("entries") <= capacity) | (F.col("depth") == max_depth)))
    return (at.join(fitting, ["depth", "bucket"]).groupBy("cell")
            .agg(F.min_by("bucket", "depth").alias("bucket")))


def _cell(key: str, max_depth: int) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - max_depth).cast("int")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64(normalised()).alias("key"), F.sha2(normalised(), 256).alias("text_sha256"))


def _placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows with the ``bucket`` of their key; the directory has at most 2 ** MAX_DEPTH short rows."""
    return rows.withColumn("cell", _cell("key", MAX_DEPTH)).join(F.broadcast(cells), "cell").drop("cell")


def build_index(docs: DataFrame, keys: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """The directory (``cell, bucket``), and one link for each different text: bucket, key, text_sha256, keep_id, group_size.

    ``keys`` has the ``key`` of every document.
    """
    cells = cut_lineage(directory(keys.select("key").distinct(), capacity))
    texts = docs.select("doc_id", normalised().alias("text")).withColumn("key", F.xxhash64("text"))
    links = (_placed(texts, cells).groupBy("bucket", "key", "text")
             .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Written before they are put in order, as finding the ranges reads them once more.
    return cells, cut_lineage(cut_lineage(links).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))


def find_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are after white space is normalised.  The smallest
    id of equal texts stays; rows that repeat that id with that text count as
    members of the group and stay too.  Ids that are null lose to any other.
    """
    with scratch(docs.sparkSession):
        keyed = cut_lineage(_keyed(docs))
        cells, index = build_index(docs, keyed, capacity)
        found = join_counted(_placed(keyed, cells), index, ["bucket", "key", "text_sha256"], "group_size")
        return keep(found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The documents that stay, one for each different text, with all their columns.

    Of rows that repeat both the id and the text, one stays.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    with scratch(docs.sparkSession):
        _, index = build_index(docs, _keyed(docs), capacity)
        staying = keep(index.withColumnRenamed("keep_id", "doc_id").select(name.alias("name"), "key", F.col("text_sha256").alias("sha")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), name.alias("name"), F.xxhash64(normalised()).alias("key"),
                       F.sha2(normalised(), 256).alias("sha"))
    # The id is part of the join's key, so the copies of one text go to many tasks.
    keys = ["name", "key", "sha"]
    return rows.join(staying, keys, "left_semi").dropDuplicates(keys).select("row.*")
