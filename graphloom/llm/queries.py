"""The training-text jobs over a store's tables, each taking ``(spark, store)``.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, unless a job is given another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm import (bpe_codec, exact_dedup, html_text, language_id, line_dedup, mixing, near_dedup, quality_rules, repeated_spans,
                           token_counts, vector_codes)


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Predict the language of every document from labelled documents that are not held out."""
    return language_id.predict_languages(_table(spark, store, "documents"))


def document_copies(spark: SparkSession, store: str) -> DataFrame:
    """Find every exact copy among the documents, white space aside."""
    return exact_dedup.find_copies(_table(spark, store, "documents"))


def document_near_copies(spark: SparkSession, store: str) -> DataFrame:
    """Group the documents into components of near duplicates."""
    return near_dedup.near_duplicates(_table(spark, store, "documents"))


def document_repeats(spark: SparkSession, store: str) -> DataFrame:
    """Remove from every document the passages that an earlier one, or an earlier place, has too."""
    return repeated_spans.remove_repeats(_table(spark, store, "documents"))


def page_texts(spark: SparkSession, store: str) -> DataFrame:
    """Render the visible text of every web page."""
    return html_text.extract_text(_table(spark, store, "pages"))


def document_tokens(spark: SparkSession, store: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the byte-level BPE tokens of every document."""
    return token_counts.count_tokens(_table(spark, store, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def document_codec(spark: SparkSession, store: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to word BPE ids and decode them again."""
    return bpe_codec.codec_digests(_table(spark, store, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def document_mix(spark: SparkSession, store: str) -> DataFrame:
    """Mix the documents' sources to target weights."""
    return mixing.mixture_report(_table(spark, store, "documents"))


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Judge every document by quality rules that adapt to its language and source."""
    return quality_rules.quality_verdicts(_table(spark, store, "documents"))


def document_lines(spark: SparkSession, store: str) -> DataFrame:
    """Remove lines that several documents share from all but the first of them."""
    return line_dedup.line_report(_table(spark, store, "documents"))


def embedding_codes(spark: SparkSession, store: str) -> DataFrame:
    """Compress every embedding to a code of four bytes."""
    return vector_codes.code_report(_table(spark, store, "embeddings"))
