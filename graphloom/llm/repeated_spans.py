"""Removal of passages that occur earlier in the corpus.

Texts are bytes.  A byte is removed if any string of ``SPAN`` bytes that covers
it also starts earlier: in a document of smaller id, or earlier in the same.

Comparing every window of ``SPAN`` bytes would move many times the corpus.
Instead each window is filed under its *anchor*, the lowest hash among the
``ANCHOR``-byte strings in it.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so a text becomes a few dozen times
fewer runs of windows than it has bytes.

1. Runs of equal anchor and content: all but the earliest are repeats, whole.
2. Where an anchor has runs of different content, passages begin, end or differ.
   Only there, and in text that repeats itself within a run, are single windows
   compared, among the earliest run of each content.
3. Each document's repeats meet its text once, and their union is cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.hashing import scrambled
from graphloom.session import cut_lineage, keep, scratch

SPAN = 100
ANCHOR = 50
#: Windows hashed at once; longer texts are taken in blocks, so memory doesn't grow with them.
_BLOCK = 1 << 18
_BYTES = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + SPAN, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


#: Powers of an odd number and of its inverse, by which strings at different places hash alike.
_BASE = 0x9FB21C651E98DF25
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of each string of ``width`` bytes, from running sums of the bytes' values times powers."""
    return scrambled((sums[width:] - sums[:-width]) * _DOWN[:len(sums) - width])


def _sliding(values: np.ndarray, pick, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor and the hash of each window of ``SPAN`` bytes, and the hash of each ``ANCHOR``-byte string."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _UP[:len(data)])])
    strings = _hashes(sums, ANCHOR)
    return _sliding(strings, np.minimum, SPAN - ANCHOR + 1), _hashes(sums, SPAN), strings


def _twice(anchors: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Anchors that occur again so near that one run can hold equal windows."""
    around = np.zeros(SPAN - ANCHOR, np.uint64)
    chosen = np.flatnonzero(strings == _sliding(np.concatenate([around, anchors, around]), np.maximum, SPAN - ANCHOR + 1))
    values = strings[chosen]
    # The last window with the first anchor and the first one with the second can be neighbours.
    return values[1:][(values[1:] == values[:-1]) & (np.diff(chosen) <= SPAN - ANCHOR + 1)]


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins in it, followed by the end of the last."""
    column = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = column.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` whole numbers from each of ``firsts`` on, one range after the other."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _joined(batch.column("text"))
        # Where runs have to end: before the next text, and before the windows that reach into it.
        edges = np.concatenate([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - SPAN + 1)])
        for offset in range(int(bounds[0]), int(bounds[-1]) - SPAN + 1, _BLOCK):
            anchors, spans, strings = window_hashes(data[offset:min(offset + _BLOCK + SPAN - 1, int(bounds[-1]))])
            change = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            change[edges[(edges >= offset) & (edges < offset + len(change))] - offset] = True
            places = np.arange(len(anchors))
            # A run of up to SPAN windows is told by its first and last one; text that repeats itself can make longer ones.
            starts = np.flatnonzero((places - np.maximum.accumulate(np.where(change, places, 0))) % SPAN == 0)
            sizes = np.diff(np.append(starts, len(anchors)))
            owners = np.searchsorted(bounds, starts + offset, "right") - 1
            inside = starts + offset + SPAN <= bounds[owners + 1]
            starts, sizes, owners = starts[inside], sizes[inside], owners[inside]
            content = scrambled(spans[starts] + scrambled(spans[starts + sizes - 1] + sizes.astype(np.uint64)))
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors[starts].view(np.int64), "content": content.view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(owners)), "run": (starts + offset - bounds[owners]) * 128 + sizes,
                "inner": np.isin(anchors[starts], _twice(anchors, strings))})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at_once = _BLOCK // (2 * SPAN)
    for batch in batches:
        data, bounds = _joined(batch.column("text"))
        all_runs = batch.column("runs").flatten().to_numpy()
        all_owners = np.repeat(np.arange(batch.num_rows), batch.column("runs").value_lengths().fill_null(0).to_numpy())
        for k in range(0, len(all_runs), at_once):
            runs, owners = all_runs[k:k + at_once], all_owners[k:k + at_once]
            starts, sizes = runs >> 7, runs & 127
            # The runs' bytes are hashed in one go; windows across a joint are left out.
            lengths = sizes + SPAN - 1
            anchors, spans, _ = window_hashes(data[_ranges(bounds[owners] + starts, lengths)])
            places = _ranges(np.cumsum(lengths) - lengths, sizes)
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors[places].view(np.int64), "content": spans[places].view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(owners, sizes))), "run": _ranges(starts, sizes) * 128 + 1})


def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for text, runs in zip(texts, repeats):
        data = (text or "").encode()
        if runs is None or not len(runs):
            rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), data))
            continue
        runs = np.asarray(runs)
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, runs >> 7, 1)
        np.add.at(steps, (runs >> 7) + (runs & 127) + SPAN - 1, -1)
        gone = np.cumsum(steps[:-1]) > 0
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(left).hexdigest(), left))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: runs of windows that start earlier too, as first byte * 128 + number of windows.

    Reads a table of the open :func:`scratch`.
    """
    schema = f"anchor long, content long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, run long"
    place = F.struct("doc_id", "run")
    same, anchor = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    runs = (docs.select("doc_id", "text").mapInArrow(_runs, f"{schema}, inner boolean")
            .withColumn("repeat", place > F.min(place).over(same))
            .withColumn("open", F.col("inner") | (F.min("content").over(anchor) < F.max("content").over(anchor))))
    runs = cut_lineage(runs.where(F.col("repeat") | F.col("open")).select("doc_id", "run", "repeat"))

    unsure = runs.where(~F.col("repeat")).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    # A left join, as in remove_repeats, so that both read one shuffle of the texts.
    single = (docs.select("doc_id", "text").join(unsure, "doc_id", "left")
              .select("doc_id", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs").mapInArrow(_windows, schema)
              .withColumn("repeat", place > F.min(place).over(same)).where("repeat").select("doc_id", "run"))
    return runs.where("repeat").select("doc_id", "run").unionByName(single)


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    ``with_text`` adds ``kept``, the remaining bytes (binary, as a cut can fall
    inside a character).  Null counts as empty; texts under ``SPAN`` bytes stay
    whole.  Rows that repeat an id count as the same document; rows without an
    id lose nothing.
    """
    with scratch(docs.sparkSession):
        repeats = keep(find_repeats(docs).groupBy("doc_id").agg(F.collect_set("run").alias("runs")))
    kept = "kept binary" if with_text else ""
    fields = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    cut = F.pandas_udf(lambda t, r: _without(t, r)[fields], ", ".join(
        x for x in ("n_bytes long, n_removed long, n_spans long, kept_sha256 string", kept) if x))
    return (docs.select("doc_id", "text").join(repeats, "doc_id", "left")
            .select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*"))
