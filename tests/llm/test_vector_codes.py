"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from graphloom.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks; ``rows`` are in the order of their ids."""
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        squared = np.stack([((x[:, p, None] - books[p][None]) ** 2).sum(-1) for p in range(parts)], 1)
        code, error = squared.argmin(-1), squared.min(-1).sum(1)
        for p, e in {(p, e) for row in code.tolist() for p, e in enumerate(row)} if left else ():
            mine = x[code[:, p] == e, p]
            books[p, e] = mine.sum(0) // len(mine)
    return {r[0]: (c, e) for r, c, e in zip(rows, code.tolist(), error.tolist())}, books


@pytest.mark.parametrize("parts, entries, scale, groups", [(2, 16, 1.0, 12), (4, 32, 1.0, 0), (1, 7, 20_000.0, 5)])
def test_codes_equal_plain_k_means(spark, parts, entries, scale, groups):
    rng = np.random.default_rng(parts)
    vectors = rng.normal(size=(700, 8)) * (0.05 if groups else 0.2)
    if groups:
        vectors += rng.normal(size=(groups, 8))[rng.integers(0, groups, 700)]
    vectors = np.round(vectors, 2) * scale
    vectors[3], vectors[40:60] = vectors[5], vectors[7]  # entries that are equal, and repeated vectors
    rows = [(i * 3, v.tolist(), i % 4 or None, "clash") for i, v in enumerate(vectors)]
    odd = [(1, None, 1, ""), (2, [float("nan")] * 8, 1, ""), (4, [1.0] * 7 + [float("-inf")], 1, ""), (5, [None] + [1.0] * 7, 1, "")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts, entries, 4)
    expected, books = _plain(rows, parts, entries, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.codes.collect()} == expected
    assert (found.codebooks == books).all() and found.codes.columns == ["vec_id", "label", "code", "error"]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(2, [0.5] * 4, None, ""), (1, [0.25] * 4, None, ""), (1, [0.25] * 4, 3, "")], SCHEMA)
    report = {(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in vector_codes.code_report(rows).collect()}
    assert report == {(1, "00000000", 0, 0), (2, "02020202", 0, 0)}
    assert vector_codes.code_report(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 8)], "vec_id long, embedding array<float>"))
