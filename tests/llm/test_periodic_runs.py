"""Runs against a search that tries every period, on small made-up texts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from graphloom.llm import periodic_runs


def _plain(words, exponent, least_words):
    """Every stretch in which words a period apart are equal, with its shortest period."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_words, exponent * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


pieces = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 9)), max_size=6)


@settings(max_examples=1500, deadline=None)
@given(pieces=pieces, limits=st.sampled_from([(4, 6), (2, 1), (3, 2), (2, 7)]))
def test_runs_equal_a_plain_search(pieces, limits):
    words = [w for piece, times in pieces for w in piece * times]
    assert periodic_runs.runs_of(words, *limits) == _plain(words, *limits)


def test_long_repetitive_texts():
    assert periodic_runs.runs_of(["a"] * 30_000) == [(0, 30_000, 1)]
    parity = [bin(i).count("1") % 2 for i in range(20_000)]  # no string in it occurs three times in a row
    assert periodic_runs.runs_of(parity) == []


def test_table(spark):
    rows = [(1, "x " + "la di da " * 4 + "end", "c"), (2, None, "c"), (3, " \n\t", "c"), (4, "a a a a a", "c"), (5, "é\tÉ é É\né É é É " * 2, None),
            (5, "b " * 8 + "c " * 6, "c"), (None, "no run here", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "strongest", "collapsed"]
    got = {r["text"]: ([tuple(x) for x in r["runs"]], r["strongest"] and tuple(r["strongest"]), r["collapsed"]) for r in found.collect()}
    assert got == {rows[0][1]: ([(1, 12, 3)], (1, 12, 3), "x la di da end"), None: ([], None, ""), " \n\t": ([], None, ""),
                   "a a a a a": ([], None, "a a a a a"), rows[4][1]: ([(0, 16, 2)], (0, 16, 2), "é É"),
                   rows[5][1]: ([(0, 8, 1), (8, 6, 1)], (0, 8, 1), "b c"), "no run here": ([], None, "no run here")}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    assert [tuple(r)[1:6] for r in periodic_runs.run_report(docs.where("doc_id = 1")).collect()] == [(1, 1, 12, 3, 4000)]
