"""Shared lines against a plain version, with odd lines, repeated rows and rows without id."""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase

import pytest

from graphloom.llm import line_dedup

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _plain(rows, least_documents, least_characters):
    """Text without shared lines, lines before and lines dropped, by comparing every line."""
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        first = {k: min((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= least_documents}
        left = [x for x in lines if len(key(x)) < least_characters or first.get(key(x), i) == i]
        expected.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(expected, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    # Made-up lines: some differ only in case or outer white space, one is in most texts, some have letters outside ASCII.
    lines = [f"line number {i} of the pool" for i in range(40)] + ["  Line Number 3 OF the pool\t", "ÉCOLE PRIMAIRE ROUGE", "école primaire rouge",
                                                                   "Éa", "", " ", "short", "nine char", "ten chars.", "x\x85 a line with a control\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9)) + ["Terms of use apply here"] * (i % 3 > 0)) for i in range(120)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "\n\n"), (503, "one line only, found nowhere else"), (None, texts[0]), (None, texts[1])]
    return rows + [rows[4], rows[5], (6, "line number 1 of the pool\nother text under the same id")]


@pytest.mark.parametrize("least_documents, least_characters", [(2, 10), (4, 3)])
def test_shared_lines(spark, rows, least_documents, least_characters):
    docs = spark.createDataFrame([(i, "clash", t, "x") for i, t in rows], "doc_id long, n_lines string, text string, places string").repartition(5)
    cleaned = line_dedup.drop_shared_lines(docs, least_documents, least_characters)
    assert cleaned.columns == ["doc_id", "text", "places", "n_lines", "n_dropped"]
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned.collect()]
    assert sorted(got, key=repr) == _plain(rows, least_documents, least_characters)
    assert sum(r[3] for r in got) > 100


def test_empty_table(spark):
    assert line_dedup.line_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
