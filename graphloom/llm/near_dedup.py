"""Near duplicates by MinHash with tensored banding.

A text's set is its distinct shingles of a few lower-cased words (three unless
told otherwise), each a 64-bit hash.  Two texts are linked where their sets' Jaccard similarity reaches a
threshold, and linked texts form components, of which the lowest id stays.

*Tensoring*: instead of drawing fresh minhashes for every hash table, a text
gets some half keys of ``HALF_SIZE`` minhashes, and each table combines two of
them.  So for a threshold of 0.85, 20 minhashes serve 45 tables of four, where
separate tables would take 180.  There are as many half keys as it takes for
texts at the threshold to share a table but for a probability of ``MISSED``.

Every candidate is confirmed on full sets.  To keep big groups linear:

1. texts of equal sets count as one (found by a digest of the set);
2. within a table's bucket, all members are compared with its lowest and its
   highest id, which joins a group of near copies into few components;
3. only members of a bucket that are still in different components are then
   compared with each other, after an odd sketch has ruled out most of them: the
   bits in which two sketches differ never outnumber the shingles that only one
   of the texts has, so no link is lost (Mitzenmacher et al., "Efficient
   estimation for high similarities using odd sketches", 2014).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hashing import scrambled
from graphloom.operators.components import star_forest
from graphloom.session import cut_lineage, keep, scratch

SHINGLE_WORDS = 3
HALF_SIZE = 2
#: Most probability with which two texts that are just similar enough share no table.
MISSED = 0.0001
#: Bits of an odd sketch; each tells whether an even or odd number of shingles fall on it.
SKETCH_BITS = 1024
_REMEMBERED = 300_000


def _odd_numbers(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 62, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def halves_for(percent: int) -> int:
    """The number of half keys that a threshold of ``percent`` similarity needs."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    same, halves = (percent / 100) ** HALF_SIZE, 2
    # A table is shared where two half keys are.
    while (1 - same) ** halves + halves * same * (1 - same) ** (halves - 1) > MISSED:
        halves += 1
    return halves


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: dict, factors: np.ndarray) -> np.ndarray:
    """Hashes of the distinct shingles of a text, ascending; fewer words than a shingle has make one shingle.

    ``factors`` has an odd number for each word of a shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > _REMEMBERED:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(len(h), len(factors))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for place in range(size):
        total = scrambled(total + h[place:len(h) - size + 1 + place] * factors[place])
    return np.unique(total)


def half_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The half keys of a set: hashes of ``HALF_SIZE`` minhashes each, one for each of ``factors``."""
    least = np.array([(found * factor).min() for factor in factors], np.uint64).reshape(-1, HALF_SIZE)
    total = np.arange(len(least), dtype=np.uint64)
    for column in least.T:
        total = scrambled(total + column)
    return total.view(np.int64)


def odd_sketch(found: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each of ``SKETCH_BITS`` classes, packed in 64-bit values."""
    counts = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).view(np.int64)


def _signatures(shingle_words: int, halves: int):
    places, factors = _odd_numbers(20_021, shingle_words), _odd_numbers(20_011, halves * HALF_SIZE)

    @F.pandas_udf("n_shingles long, digest binary, halves array<long>, sketch array<long>")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text, hashes, places)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), half_keys(found, factors), odd_sketch(found))
                            if len(found) else (0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "halves", "sketch"])

    return signatures


def _shingle_sets(shingle_words: int):
    places = _odd_numbers(20_021, shingle_words)

    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([shingles(t, hashes, places).view(np.int64) for t in texts], dtype=object)

    return sets


def _bucket_members(classes: DataFrame, halves: int) -> DataFrame:
    """``bucket, id, low, high``: members of buckets that hold several sets, with its lowest and highest id."""
    pairs = [F.xxhash64(F.lit(halves * i + j), F.col("halves")[i], F.col("halves")[j]) for i, j in combinations(range(halves), 2)]
    keys = classes.select("id", F.explode(F.array(*pairs)).alias("bucket"))
    shared = (keys.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where(F.col("low") < F.col("high")))
    return keys.join(shared, "bucket")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose sets are similar enough."""
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
            .join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src")
            .where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("src", "dst").distinct())


def _similar_sizes(a, b, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the lowest id reachable over links of at least
    ``percent`` similarity, by shingles of ``shingle_words`` words; ``kept`` marks the document with that id.  Texts that
    are null or have no word have no shingle, link to nothing and stay.  Rows
    that repeat an id count as one document; a row without id joins its
    component but stays only if it is alone.
    """
    halves = halves_for(percent)
    signature, shingle_set = _signatures(shingle_words, halves), _shingle_sets(shingle_words)
    with scratch(docs.sparkSession):
        signed = cut_lineage(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
        classes = cut_lineage(signed.where(F.col("n_shingles") > 0).groupBy("digest")
                              .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves"),
                                   F.first("sketch").alias("sketch")))
        members = cut_lineage(_bucket_members(classes, halves))
        wanted = members.select("id").distinct()
        sets = cut_lineage(docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi")
                           .select(F.col("doc_id").alias("id"), shingle_set("text").alias("shingles")))

        sizes = classes.groupBy("id").agg(F.max("n").alias("n"))
        stars = members.select("id", F.explode(F.array("low", "high")).alias("end")).where(F.col("id") != F.col("end"))
        stars = stars.select(F.least("id", "end").alias("src"), F.greatest("id", "end").alias("dst")).distinct()
        stars = (stars.join(sizes.select(F.col("id").alias("src"), F.col("n").alias("n1")), "src")
                 .join(sizes.select(F.col("id").alias("dst"), F.col("n").alias("n2")), "dst")
                 .where(_similar_sizes(F.col("n1"), F.col("n2"), percent)).select("src", "dst"))
        links = cut_lineage(_confirmed(stars, sets, percent))

        rest = cut_lineage(_confirmed(_open_pairs(members, classes, star_forest(links), percent), sets, percent))
        forest = star_forest(links.unionByName(rest))
        lowest = (classes.join(forest, classes["id"] == forest["x"], "left")
                  .select("digest", F.coalesce("p", "id").alias("component_id")))
        return keep(signed.join(lowest, "digest", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                    .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _open_pairs(members: DataFrame, classes: DataFrame, forest: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, may be similar enough, and are in no common component and not compared so far."""
    placed = (members.join(forest, members["id"] == forest["x"], "left")
              .select("bucket", "id", "low", "high", F.coalesce("p", "id").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2"))
             .where(F.col("c1") < F.col("c2")).select("bucket"))
    placed = (placed.where((F.col("id") != F.col("low")) & (F.col("id") != F.col("high"))).join(mixed, "bucket", "left_semi")
              .join(classes.select("id", "n", "sketch"), "id"))
    other = placed.select("bucket", F.col("id").alias("dst"), F.col("n").alias("n2"), F.col("component").alias("c2"),
                          F.col("sketch").alias("s2"))
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("s2")[i])) for i in range(SKETCH_BITS // 64))
    return (placed.join(other, "bucket")
            .where((F.col("id") < F.col("dst")) & (F.col("component") != F.col("c2")) & _similar_sizes(F.col("n"), F.col("n2"), percent)
                   & (differing * (100 + percent) <= (F.col("n") + F.col("n2")) * (100 - percent)))
            .select(F.col("id").alias("src"), "dst").distinct())


def drop_near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component, with all its columns; documents without words all stay."""
    gone = near_duplicates(docs, percent, shingle_words).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
