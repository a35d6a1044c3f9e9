"""Language identification by a word-first backoff.

A model holds, for each language, the log frequency of its common words and of
its common character n-grams.  A word that the model knows adds its own log
frequencies; an unseen word adds the mean of its known n-grams of the longest
order that has any, falling back from five characters to one.  The language
with the highest sum over all words of the text wins.

Fitting counts words with Spark on a bounded sample of labelled rows; the model
is bounded too (``max_words`` and ``max_grams`` entries a language, and
``MOST_ENTRIES`` for all languages together), so it can be sent to every task
whatever the size of the corpus.  An entry only holds the languages that have it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, scratch

UNDETERMINED = "und"
ORDERS = (5, 4, 3, 2, 1)
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words, and n-grams of each length, that a model holds for all its languages together.
MOST_ENTRIES = 200_000
#: Most rows, and most values in them, that a task remembers before it starts anew.
_REMEMBERED_ROWS, _REMEMBERED_VALUES = 200_000, 10_000_000


@dataclass(frozen=True)
class Frequencies:
    """Log frequencies of known items in each language.

    ``least`` has, for each order, what languages get that lack an item; item i
    adds ``gains`` to its ``languages``, both from ``starts[i]`` to ``starts[i + 1]``.
    """

    items: dict[str, int]
    least: dict[int, np.ndarray]
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def row(self, item: str, order: int) -> np.ndarray:
        """Log frequency of a known item in every language."""
        i = self.items[item]
        own = slice(self.starts[i], self.starts[i + 1])
        row = self.least[order].copy()
        row[self.languages[own]] += self.gains[own]
        return row


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order, and the frequencies of words (order 0) and n-grams in them."""

    languages: tuple[str, ...]
    words: Frequencies | None = None
    grams: Frequencies | None = None


def fit_language_model(labelled: DataFrame, sample_per_language: int = 2000, max_words: int = 20_000,
                       max_grams: int = 6_000) -> LanguageModel:
    """Fit on ``text, lang`` rows; rows with a null in either are left out.

    About ``sample_per_language`` texts of each language are read, chosen by a
    hash of the text so that refitting gives the same model.  ``max_words`` and
    ``max_grams`` (for each n-gram order) bound what is kept of a language.
    Without labelled rows the model knows no language and answers ``und``.
    """
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel(())
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, sample_per_language / sizes[k])))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    with scratch(labelled.sparkSession):
        words = cut_lineage(sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("item"))
                            .where(F.col("item") != "")
                            .groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")))
        padded = F.concat(F.lit("_"), "item", F.lit("_"))
        grams = (words.select("lang", "n", F.explode(F.flatten(F.array(*[_grams(padded, k) for k in ORDERS]))).alias("item"))
                 .groupBy("lang", "item").agg(F.sum("n").alias("n")))
        share_of_all = MOST_ENTRIES // len(languages)
        return LanguageModel(languages, _log_frequencies(words, languages, min(max_words, share_of_all), F.lit(0)),
                             _log_frequencies(grams, languages, min(max_grams, share_of_all), F.length("item")))


def _grams(padded, k: int):
    """The distinct k-character strings of a padded word."""
    starts = F.when(F.length(padded) >= k, F.sequence(F.lit(1), F.length(padded) - k + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(k))))


def _log_frequencies(counts: DataFrame, languages: tuple[str, ...], most: int, order) -> Frequencies:
    """The ``most`` frequent items of each language and order, with their log frequency in every language."""
    counts = counts.withColumn("k", order)
    group = Window.partitionBy("lang", "k")
    top = (counts.withColumn("total", F.sum("n").over(group))
           .withColumn("place", F.row_number().over(group.orderBy(F.desc("n"), "item")))
           .where(F.col("place") <= most).select("lang", "k", "item", "n", "total").toPandas())
    column = {lang: i for i, lang in enumerate(languages)}
    least = {k: np.full(len(languages), math.log(0.5)) for k in (0, *ORDERS)}
    for (lang, k), total in top.groupby(["lang", "k"])["total"].first().items():
        least[k][column[lang]] = math.log(0.5 / total)
    top = top.sort_values(["item", "lang"])
    first = np.flatnonzero(top["item"].ne(top["item"].shift()))
    # A language that has an item n times gets log(n / total) for it, and log(0.5 / total) otherwise.
    return Frequencies({item: i for i, item in enumerate(top["item"].iloc[first])}, least, np.append(first, len(top)),
                       top["lang"].map(column).to_numpy(np.int32), np.log(2.0 * top["n"].to_numpy(np.float64)).astype(np.float32))


class _Rows(dict):
    """Key -> place of its row in ``table``; a row is worked out when it is first asked for."""

    def __init__(self, work_out: Callable[[str], np.ndarray], width: int):
        super().__init__()
        self.work_out, self.table = work_out, np.zeros((4096, width), np.float32)
        self.most = min(_REMEMBERED_ROWS, _REMEMBERED_VALUES // max(1, width))

    def __missing__(self, key: str) -> int:
        place = len(self)
        if place == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[place] = self.work_out(key)
        self[key] = place
        return place

    def of(self, keys: list[str]) -> np.ndarray:
        """The rows of all ``keys``."""
        if len(self) > self.most:
            self.clear()
        places = np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
        return self.table[places]


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model, width = model, len(model.languages)
        self.words = _Rows(self._word, width)
        self.grams = _Rows(lambda gram: model.grams.row(gram, len(gram)), width)

    def _word(self, word: str):
        if word in self.model.words.items:
            return self.model.words.row(word, 0)
        padded, known = f"_{word}_", self.model.grams.items
        for k in ORDERS:
            found = [g for i in range(len(padded) - k + 1) if (g := padded[i:i + k]) in known]
            if found:
                return np.add.reduce(self.grams.of(found)) / len(found)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower()) if text else []
        if not any(w[0].isalpha() or any(map(str.isalpha, w)) for w in words) or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.words.of(words).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the share of the winning language, 0 to 1).

    A null text, or one without a letter, gives ``und`` and 0.  Equal scores go
    to the language first in code point order.  Other columns stay as they are;
    columns named ``lang_pred`` or ``score`` are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(F.struct(*kept).alias("row"), predict(F.col(text)).alias("found")).select("row.*", "found.lang_pred", "found.score")


def held_out(column: str = "doc_id"):
    """True for the quarter of documents (by a checksum of the id) that no model learns from."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % 4 == 2


def predict_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, learnt from the labelled rest."""
    model = fit_language_model(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
