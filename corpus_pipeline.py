"""From raw documents to training tokens, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns token ids.  :func:`run`
writes each stage's result to the checkpoint folder as Parquet and reads it
back for the next; only the last result is left when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.bpe_codec import round_trip
from graphloom.llm.exact_dedup import drop_copies
from graphloom.llm.language_id import UNDETERMINED, fit_language_model, held_out, identify_language
from graphloom.llm.mixing import mix_documents
from graphloom.llm.near_dedup import drop_near_duplicates
from graphloom.llm.queries import tokenizer_file
from graphloom.session import cut_lineage, keep, scratch

#: The least share of the winning language with which a document stays.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised; where no document is labelled, only those without a letter."""
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each different text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: texts that share 80% of their strings of five words."""
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    done = round_trip(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("word_bpe_49k.json"))
    return done.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a store."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    with scratch(spark):
        for _, stage in earlier:
            docs = cut_lineage(stage(spark, docs, sf_dir))
        return keep(last(spark, docs, sf_dir))
