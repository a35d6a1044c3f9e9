"""Short codes for embeddings: product quantisation by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of that part's codebook.  All arithmetic is on whole numbers
(components times ``SCALE``, rounded down), so results don't depend on the order
of rows or tasks.

*Ball k-means* (Xia et al., "A fast adaptive k-means with no bounds", 2020)
spares most comparisons after the first round.  The parts that chose an entry
are its ball, and their greatest distance to it is the radius:

- entries further away than twice the radius can't take anything from the ball,
  so only the nearer ones are its *neighbours*;
- if neither the entry nor a neighbour has moved, the whole ball stays;
- parts closer to the entry than half way to the nearest neighbour are its
  *stable core* and stay;
- the others lie in *rings*, of which each borders on one more neighbour, and
  are compared with the neighbours that their ring reaches only.

Each round reads the vectors with their last choice, and writes them with the
new one.  Only the codebooks and their sums go through the driver: a few hundred
entries, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hot_keys import join_counted
from graphloom.session import cut_lineage, keep, scratch

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Parts compared at once; rings are searched in slices of this size.
_SLICE = 256


@dataclass(frozen=True)
class VectorCodes:
    """``codes``: the vectors' rows with ``code`` (an entry for each part) and ``error`` in place of the vector; ``codebooks``: part, entry, position."""

    codes: DataFrame
    codebooks: np.ndarray


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every entry."""
    most = int(max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * most * most * x.shape[1] < 1 << 53:  # doubles are exact, and fast
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - entry) ** 2).sum(1) for entry in entries], axis=1)


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, ties to the lower one, and its squared distance; compares all."""
    choice, error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for at in range(0, len(x), 16 * _SLICE):
        squared = _squared(x[at:at + 16 * _SLICE], entries)
        choice[at:at + 16 * _SLICE] = best = squared.argmin(1)
        error[at:at + 16 * _SLICE] = squared[np.arange(len(best)), best]
    return choice, error


class BallSearch:
    """Finds nearest entries from the choice of the last round, when the entries were ``before``."""

    def __init__(self, entries: np.ndarray, before: np.ndarray):
        self.entries = entries
        self.moved = (entries != before).any(1)
        between = _squared(entries, entries)
        self.nearby = between.argsort(1, kind="stable")
        self.apart = np.take_along_axis(between, self.nearby, 1)

    def __call__(self, x: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = ((x - self.entries[last]) ** 2).sum(1)
        choice, error = last.astype(np.int64), own.copy()
        rows = np.lexsort((own, last))
        for ball in np.split(rows, np.flatnonzero(np.diff(last[rows])) + 1):
            if not len(ball):
                continue
            centre = last[ball[0]]
            # Squares of distances: twice a distance is four times its square.
            rings = np.searchsorted(self.apart[centre], 4 * own[ball], side="right")
            if not self.moved[centre] and not self.moved[self.nearby[centre, :rings[-1]]].any():
                continue
            outside = ball[np.searchsorted(rings, 2):]  # the rest reaches no entry but its own
            for at in range(0, len(outside), _SLICE):
                part = outside[at:at + _SLICE]
                reached = np.sort(self.nearby[centre, :rings[len(ball) - len(outside) + at + len(part) - 1]])
                squared = _squared(x[part], self.entries[reached])
                best = squared.argmin(1)
                choice[part], error[part] = reached[best], squared[np.arange(len(part)), best]
        return choice, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assigned(vectors: DataFrame, codebooks: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``row, whole, code, error`` with the nearest entries of ``codebooks``; ``before`` has those that ``code`` refers to."""
    parts, _, size = codebooks.shape
    schema = "row struct<" + vectors.schema["row"].dataType.simpleString()[len("struct<"):]
    names = ["row", "whole", "code", "error"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search: list[Callable] = ([BallSearch(codebooks[p], before[p]) for p in range(parts)] if before is not None
                                  else [lambda x, _, p=p: nearest_entries(x, codebooks[p]) for p in range(parts)])
        for batch in batches:
            x = _matrix(batch.column("whole"), parts * size)
            last = _matrix(batch.column("code"), parts) if before is not None else np.zeros((len(x), parts), np.int64)
            found = [search[p](x[:, p * size:(p + 1) * size], last[:, p]) for p in range(parts)]
            code = np.stack([choice for choice, _ in found], axis=1).astype(np.int32)
            codes = pa.ListArray.from_arrays(np.arange(0, code.size + 1, parts, dtype=np.int32), code.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("whole"), codes, pa.array(sum(e for _, e in found))], names)

    return vectors.mapInArrow(assign, f"{schema}, whole array<int>, code array<int>, error long")


def _updated(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, _, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            x, code = _matrix(batch.column("whole"), parts * size), _matrix(batch.column("code"), parts)
            for p in range(parts):
                np.add.at(total[p], code[:, p], x[:, p * size:(p + 1) * size])
                count[p] += np.bincount(code[:, p], minlength=count.shape[1])
        part, entry = count.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), *map(pa.array, total[part, entry].T)],
                                         ["part", "entry", "n", *[f"s{i}" for i in range(size)]])

    columns = ["n", *[f"s{i}" for i in range(size)]]
    found = (assigned.select("whole", "code").mapInArrow(sums, ", ".join(f"{c} long" for c in ["part", "entry", *columns]))
             .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns]))
    updated = codebooks.copy()
    for part, entry, n, *total in found.collect():  # at most one row for each entry
        updated[part, entry] = np.array(total, np.int64) // n
    return updated


def whole_vectors(vectors: DataFrame, embedding: str, limit: int) -> DataFrame:
    """``row, whole``: the other columns of the rows that have a usable vector, and its components times ``SCALE`` rounded down."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col(embedding).isNotNull() & F.forall(embedding, finite))
    scaled = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(limit)), F.lit(-limit)).cast("int")
    return usable.select(F.struct(*[c for c in vectors.columns if c.lower() not in (embedding.lower(), "code", "error")]).alias("row"),
                         F.transform(embedding, scaled).alias("whole"))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     vec_id: str = "vec_id", embedding: str = "embedding") -> VectorCodes:
    """Learn codebooks from all ``vectors`` and code every vector by them.

    Each codebook starts with the parts of the vectors with the lowest ids (of
    equal ids, the lower vector first; without id last); ``rounds`` times, parts choose their
    nearest entry and entries move to the mean of their parts.  Rows whose
    vector is null or holds a null or a component that is not finite are left
    out.  With fewer vectors than ``entries`` there are fewer entries, without
    any there is no codebook.  Vectors of different lengths, or of a length that
    ``parts`` doesn't divide, are an error.  Components count as at most 2^28
    (2^18 before scaling) on either side of zero, or less for very long vectors,
    so that distances fit 64 bits.  Columns named ``code`` or ``error`` are replaced.
    """
    with scratch(vectors.sparkSession):
        lengths = [r[0] for r in vectors.where(F.size(embedding) >= 0).select(F.size(embedding)).distinct().limit(2).collect()]
        if len(lengths) > 1 or any(n % parts or not n for n in lengths):
            raise ValueError(f"vectors must have one length, a multiple of {parts}; found {lengths}")
        size = lengths[0] // parts if lengths else 1
        state = cut_lineage(whole_vectors(vectors, embedding, min(1 << 28, isqrt((1 << 60) // (size * parts)))))
        first = state.orderBy(F.col(f"row.{vec_id}").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
        start = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, size)
        codebooks, before = np.ascontiguousarray(start.transpose(1, 0, 2)), None
        for _ in range(rounds):
            state = cut_lineage(_assigned(state, codebooks, before))
            before, codebooks = codebooks, _updated(state, codebooks)
        return VectorCodes(keep(_assigned(state, codebooks, before).select("row.*", "code", "error")), codebooks)


def code_report(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every coded vector.

    The code is in hex digits, two for each part; ``label_error`` sums the errors of equal labels.
    """
    found = compress_vectors(vectors.select("vec_id", "embedding", "label"))
    labels = cut_lineage(found.codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (join_counted(found.codes, labels, ["label"], "n")
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
