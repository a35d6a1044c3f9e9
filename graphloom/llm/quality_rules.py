"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once.  The measures of all documents of one language and
source go into quantile sketches: counts of values by logarithmic bucket, each
value known to ``ACCURACY``.  Sketches of parts of a corpus merge by adding
counts, so they grow with the number of groups, not of documents.  A group's
thresholds come from its own quantiles: a document is an outlier where a
measure lies further above the group's upper quartile (or, for word length,
outside both quartiles) than ``SPREADS`` times the distance between quartiles.
The thresholds are then joined to the documents they belong to.

Quartiles of a few documents say little: of three, the worst is its own upper
quartile.  A group of fewer than ``LEAST_GROUP`` documents therefore goes by the
merged sketches of its language, and a language as small by those of all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.words import SPACE_CHARACTERS, SPACES, text_or_empty
from graphloom.session import cut_lineage, keep, scratch

SYMBOLS = "#*$%&|<>"
ACCURACY = 0.01
SPREADS = 6.0
#: Documents that a group needs for thresholds of its own.
LEAST_GROUP = 40
#: Measures compared within a group, and the least distance between quartiles assumed for each:
#: a group where nearly all texts agree must not turn tiny differences into outliers.
LEAST_SPREAD = {"symbol_share": 0.01, "shout_share": 0.02, "dup_line_share": 0.04, "repeat_share": 0.04, "word_length": 0.3}


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns with n_words, word_chars, n_symbols, n_shouts (exclamation marks), n_dup_lines and n_repeat_words of each text."""
    text = text_or_empty()
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    rows = docs.select(*keep, words.alias("_words"), lines.alias("_lines"),
                       (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                       (F.length(text) - F.length(F.replace(text, F.lit("!")))).cast("long").alias("n_shouts"))
    rows = rows.select(*keep, F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols", "n_shouts",
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    for gap in (1, 2, 4):  # hashes of 2, 4 and then 8 words from each position
        rows = rows.withColumn("_h", _hash_with_later("_h", gap))
    return rows.withColumn("n_repeat_words", _repeated_words()).drop("_h")


def _hash_with_later(column: str, gap: int) -> Column:
    """Each element hashed with the one ``gap`` places later; the last ``gap`` elements go."""
    left = F.greatest(F.size(column) - gap, F.lit(0))
    return F.zip_with(F.slice(column, F.lit(1), left), F.slice(column, F.lit(gap + 1), left), lambda a, b: F.xxhash64(a, b))


def _repeated_words() -> Column:
    """Number of words inside windows whose hash occurs more than once in ``_h``."""
    return F.expr("""
        CASE WHEN size(array_distinct(_h)) = size(_h) THEN 0L ELSE
          aggregate(
            array(array_sort(transform(_h, (h, i) -> struct(h, i)))), 0L, (total, found) -> total + aggregate(
              array(array_sort(filter(
                transform(found, (x, k) -> IF(x.h = get(found, k - 1).h OR x.h = get(found, k + 1).h, x.i, NULL)),
                i -> i IS NOT NULL))), 0L, (sum, starts) -> sum + aggregate(
                  transform(starts, (s, k) -> least(8, coalesce(get(starts, k + 1) - s, 8))), 0L, (a, b) -> a + b)))
        END""")


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "shout_share": F.col("n_shouts") / words,
            "dup_line_share": F.col("n_dup_lines") / words, "repeat_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def sketch(measured: DataFrame, *group: str) -> DataFrame:
    """Quantile sketches ``group..., measure, bucket, n``; merge several by summing ``n``."""
    each = F.explode(F.map_from_arrays(F.array(*[F.lit(k) for k in LEAST_SPREAD]), F.array(*[_shares()[k] for k in LEAST_SPREAD])))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / math.log1p(2 * ACCURACY)))
    return (measured.select(*group, each.alias("measure", "value"))
            .groupBy(*group, "measure", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


def quantiles(sketches: DataFrame, *group: str, points: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """``group..., measure, q0, q1, ...``: the value below which each share of a group's documents lies."""
    whole = Window.partitionBy(*group, "measure")
    ranked = (sketches.withColumn("upto", F.sum("n").over(whole.orderBy(F.asc_nulls_first("bucket"))))
              .withColumn("total", F.sum("n").over(whole))
              .withColumn("value", F.coalesce(F.exp((F.col("bucket") - 0.5) * math.log1p(2 * ACCURACY)), F.lit(0.0))))
    return ranked.groupBy(*group, "measure").agg(
        *[F.min(F.when(F.col("upto") >= p * F.col("total"), F.col("value"))).alias(f"q{i}") for i, p in enumerate(points)])


def thresholds(sketches: DataFrame, *group: str) -> DataFrame:
    """``group..., n`` (documents) with the most, and for word length the least, that each measure may be in a group."""
    least = F.create_map(*[F.lit(x) for item in LEAST_SPREAD.items() for x in item])[F.col("measure")]
    spread = SPREADS * F.greatest(F.col("q1") - F.col("q0"), least)
    size = sketches.where(F.col("measure") == "word_length").groupBy(*group).agg(F.sum("n").alias("n"))
    limits = (quantiles(sketches.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n")), *group)
              .groupBy(*[F.col(g).alias(f"_{g}") for g in group])
              .agg(*[F.max(F.when(F.col("measure") == m, F.col("q1") + spread)).alias(f"_most_{m}") for m in LEAST_SPREAD],
                   F.max(F.when(F.col("measure") == "word_length", F.col("q0") - spread)).alias("_least_word_length")))
    return size.join(limits, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]).drop(*group)


def judge(measured: DataFrame, *group: str, least_group: int = LEAST_GROUP) -> DataFrame:
    """``measured`` with base_failed and kept, thresholds taken from the rows that pass the base rules.

    A group with fewer such rows than ``least_group`` goes by the thresholds of
    the wider group without its last column, and so on up to all rows.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed)
    # All rows are one group by a column that is the same everywhere.
    sketches = cut_lineage(sketch(rows.where(~F.col("base_failed")).withColumn("all", F.lit(1)), "all", *group))
    levels = ["all", *group]
    limits = thresholds(sketches, *levels)
    names = [c for c in limits.columns if c.startswith(("_most", "_least"))]
    for width in range(len(levels) - 1, 0, -1):
        wider = thresholds(sketches, *levels[:width]).withColumnsRenamed({c: f"wider{c}" for c in ["n", *names]} | {f"_{g}": f"wider_{g}" for g in levels})
        limits = limits.join(wider, [F.col(f"_{g}").eqNullSafe(F.col(f"wider_{g}")) for g in levels[:width]])
        small = F.col("n") < least_group
        limits = limits.select(*[f"_{g}" for g in levels], F.when(small, F.col("widern")).otherwise(F.col("n")).alias("n"),
                               *[F.when(small, F.col(f"wider{c}")).otherwise(F.col(c)).alias(c) for c in names])
    limits = limits.drop("_all", "n")
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    inside = F.col("_least_word_length") <= _shares()["word_length"]
    for name, share in _shares().items():
        inside = inside & (share <= F.col(f"_most_{name}"))
    return (rows.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .select(*measured.columns, "base_failed", "kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in eight-word windows found twice or more), base_failed (under 20
    words, or over 30% repeated words) and kept.  A null text counts as empty.
    Rows with a null language or source form groups of their own.
    """
    with scratch(docs.sparkSession):
        measured = cut_lineage(measure(docs, "doc_id", "lang", "source"))
        return keep(judge(measured, "lang", "source").select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
