"""Token counts of whole texts, by a whole-token shortcut.

Before the corpus is read, every string of the vocabulary is merged alone; those
that end as one token are *proved*.  A pre-token (a piece that the tokenizer's
split pattern cuts out) that is among them counts one, without any merging;
only the other pre-tokens are merged, and their counts are remembered per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm.bpe import Merges, byte_characters
from graphloom.llm.words import text_or_empty

#: The split pattern of byte-level tokenizers: contractions, then letters, numbers or signs after an optional space, then spaces.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these blocks may belong to a class that libraries with other Unicode versions see differently.
OTHER_BLOCKS = re.compile("[^\x00-՗‐-⁞₠-₿　-ヿ一-鿯가-힣\U0001f300-\U0001f6d0]")
_REMEMBERED = 150_000


def proved_tokens(merges: Merges) -> set[str]:
    """The texts of all vocabulary entries that, encoded alone, give exactly one token."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    proved = set()
    for token in merges.vocabulary:
        word = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else b""
        if word and len(merges.encode_word(word)) == 1:
            try:
                proved.add(word.decode())
            except UnicodeDecodeError:
                pass  # part of a character: no pre-token can equal it
    return proved


class TokenCounter(dict):
    """Pre-token -> its number of tokens: 1 for proved ones, merged once for the others."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.merges = Merges(tokenizer_json)
        self.proved = dict.fromkeys(proved_tokens(self.merges), 1)
        self.update(self.proved)
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")
        self.pre_tokenizer = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}

    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = n = len(self.merges.encode_word(pre_token.encode()))
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > _REMEMBERED + len(self.proved):
            self.clear()
            self.update(self.proved)
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(map(self._piece, pieces))

    def _piece(self, text: str) -> int:
        if OTHER_BLOCKS.search(text):
            words = [bytes(map(self.byte_of.__getitem__, w)) for w, _ in self.pre_tokenizer.pre_tokenize_str(text)]
            return sum(len(self.merges.encode_word(w)) for w in words)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every text; null counts as empty.

    Counts are those of the tokenizer file's own library without added begin or
    end tokens; a special token's string in a text counts one.  ``tokenizer_file``
    is read once on the driver and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return (docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
