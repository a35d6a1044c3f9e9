"""Stretches of text that repeat with a period, found as maximal pairs.

A *run* is a stretch of words in which each word equals the one a period
before, over at least ``EXPONENT`` periods, and which no neighbouring word
continues.  The strings of a run that start at its first word and one period
later are equal, and neither the words before nor the words after them are: they
are a *maximal pair*, whose distance is the period.  So runs are read off the
maximal pairs whose distance is short against their length, and nothing has to
be extended.

The pairs come from the tree of the text's common prefixes.  Its nodes are the
intervals of the suffix array in which suffixes share so many words; they are
visited from the leaves up.  Each holds its occurrences by position, with the
class of the word on their left.  Where two children meet, an occurrence pairs
with those of the other child that are of another class.  Only its neighbours
by position need a look: an occurrence in between would mean a shorter period.
The smaller child is merged into the larger, so a text of n words takes about
n log(n) steps, however often a word recurs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hashing import scrambled

#: A run has at least so many periods, and so many words.
EXPONENT = 4
LEAST_WORDS = 6
#: Words numbered per task before the memory is emptied.
_REMEMBERED = 300_000
RESULT = "runs array<struct<start: long, length: long, period: long>>, strongest struct<start: long, length: long, period: long>, collapsed string"


class _Numbers(dict):
    """A number for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _least_shared(exponent: int, least_words: int) -> int:
    """The fewest words that the two strings of a run's maximal pair have in common."""
    return min(max((exponent - 1) * period, least_words - period) for period in range(1, least_words + 1))


def _repeats(words: np.ndarray, width: int) -> bool:
    """Whether some string of ``width`` words may occur twice (equal hashes may mislead, but never hide one)."""
    if len(words) <= width:
        return False
    total = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        total = scrambled(total + words[place:len(words) - width + 1 + place])
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the number of words that each shares with the one before it.

    Ranks by the first word are doubled to ranks by the first 2, 4, 8 words and
    so on until all differ.  The ranks of each step then give the shared words.
    """
    size = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    steps = [rank]
    while rank.max() < size:
        ahead = np.zeros(size, np.int64)
        width = 1 << (len(steps) - 1)
        ahead[:max(size - width, 0)] = rank[width:]
        rank = np.unique(rank * (size + 1) + ahead, return_inverse=True)[1] + 1
        steps.append(rank)
    order = np.argsort(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size, np.int64)
    for step in range(len(steps) - 1, -1, -1):
        ranks = np.append(steps[step], 0)
        # Two suffixes that both ended share nothing more; ranks of real places are above 0.
        same = (ranks[left] == ranks[right]) & (ranks[left] > 0)
        shared[1:][same] += 1 << step
        left, right = np.minimum(left + (same << step), size), np.minimum(right + (same << step), size)
    return order, shared


def _runs(words: np.ndarray, exponent: int, least_words: int) -> list[tuple[int, int, int]]:
    least = _least_shared(exponent, least_words)
    if not _repeats(words.astype(np.uint64), least):
        return []
    order, shared = suffix_array(words)
    before = [-1, *words[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        """Merge the occurrences of two children whose strings share ``depth`` words, and note the runs between them."""
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for position in small:
            at = bisect(large, position)
            for partner in large[max(at - 1, 0):at + 1]:
                period = abs(partner - position)
                if depth >= (exponent - 1) * period and depth + period >= least_words and before[partner] != before[position]:
                    run = (min(partner, position), depth + period)
                    found[run] = min(period, found.get(run, period))
        if small[0] > large[-1]:
            large.extend(small)
        elif len(small) * 16 < len(large):
            for position in small:
                insort(large, position)
        else:
            large.extend(small)
            large.sort()
        return large

    open_nodes: list[tuple[int, list[int]]] = []
    # Below the least depth there is no run, so only groups of suffixes that share as much form a tree.
    inside = np.flatnonzero(shared >= least)
    last = -2
    child: list[int] = []
    for place, depth, position in zip(inside.tolist(), shared[inside].tolist(), order[inside].tolist()):
        if place != last + 1:
            while open_nodes:
                above, others = open_nodes.pop()
                child = join(others, child, above)
            child = [int(order[place - 1])]
        last = place
        while open_nodes and open_nodes[-1][0] >= depth:
            above, others = open_nodes.pop()
            child = join(others, child, above)
        open_nodes.append((depth, child))
        child = [position]
    while open_nodes:
        above, others = open_nodes.pop()
        child = join(others, child, above)
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(words: list, exponent: int = EXPONENT, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order; periods are the shortest ones."""
    numbers = _Numbers()
    return _runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), exponent, least_words)


def find_runs(docs: DataFrame, exponent: int = EXPONENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs``, the ``strongest`` one and the ``collapsed`` text.

    Words are numbered from 0.  The strongest run has the most periods; of equal
    ones the first, then the one of shortest period; null where there is no run.
    Collapsed, the text keeps one period of each run, its words joined by single
    spaces.  A text that is null or has no word has no run and collapses to the
    empty text.  Columns of those three names are replaced.
    """
    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = _Numbers()
        for texts in batches:
            rows = []
            for text in texts:
                words = text.encode().split() if text else []
                if len(numbers) > _REMEMBERED:
                    numbers.clear()
                runs = _runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), exponent, least_words)
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        change[start + period] += 1
                        change[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                named = [dict(zip(("start", "length", "period"), r)) for r in runs]
                rows.append((named, best and dict(zip(("start", "length", "period"), best)), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])

    kept = [c for c in docs.columns if c.lower() not in ("runs", "strongest", "collapsed")]
    return (docs.select(F.struct(*kept).alias("row"), search("text").alias("found"))
            .select("row.*", "found.runs", "found.strongest", "found.collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the collapsed text, for every document."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    best = F.col("strongest")
    return find_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
