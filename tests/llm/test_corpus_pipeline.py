"""The pipeline from documents to token ids, from a store of made-up documents."""

from __future__ import annotations

import os
import random
import struct

from tokenizers import Tokenizer

import corpus_pipeline


def _tables(folder):
    return [name for name, _, files in os.walk(folder) if "_SUCCESS" in files]


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(21)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=120))
    near = prose().split()
    texts = [prose() for _ in range(30)] + [" ".join([*near[:i], "changed", *near[i + 1:]]) for i in range(5)] + ["12 34 !?", "", None]
    texts += [texts[0], texts[1].replace(" ", "\n")]
    rows = [(i, t, "en", ("a", "b")[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append((name, docs.count()))
    assert counts == [("language", 37), ("exact copies", 35), ("near copies", 31)]

    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = _tables(folder)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(_tables(folder)) - set(before)) == 1
    library = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    kept = {r["doc_id"] for r in docs.collect()}
    rows = result.collect()
    assert {r["doc_id"] for r in rows} <= kept and len(rows) >= 25
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["token_ids"] == struct.pack(f"<{len(ids)}I", *ids) and r["n_tokens"] == len(ids)
