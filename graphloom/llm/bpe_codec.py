"""BPE encoding of texts to token ids, and decoding of ids back to text.

Words are encoded by :mod:`graphloom.llm.bpe` (a contiguous rank array for each
short word) and remembered per task.  Ids travel as little-endian unsigned
32-bit integers in one binary value per text.

The codec serves tokenizers that lower-case a text, drop its white space and
mark word ends: text is put in composed normal form and lower case, then cut
into contractions, runs of letters, single digits and runs of signs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm.bpe import Merges, byte_characters
from graphloom.llm.token_counts import OTHER_BLOCKS

WORD_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_REMEMBERED = 120_000
#: Texts whose results are handed back together, so that a batch's results never lie in memory at once.
_AT_ONCE = 256


class Codec(dict):
    """Word -> the bytes of its token ids."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.merges = Merges(tokenizer_json)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, self.merges.special)) or '(?!)'})")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        ids = self.merges.vocabulary | self.merges.special
        self.token_of = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.token_of[i] = token

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.merges.encode_word(word.encode()), "<u4").tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; the string of a special token becomes that token's id."""
        if not text:
            return b""
        if len(self) > _REMEMBERED:
            self.clear()
        return b"".join(self._special(piece) if i % 2 else self._piece(piece)
                        for i, piece in enumerate(self.special.split(text)))

    def _special(self, token: str) -> bytes:
        return self.merges.special[token].to_bytes(4, "little")

    def _piece(self, text: str) -> bytes:
        # A capital sigma has two lower-case forms, which libraries choose between differently.
        if OTHER_BLOCKS.search(text) or "Σ" in text:
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return b"".join(np.array(self.merges.encode_word(bytes(map(self.byte_of.__getitem__, w))), "<u4").tobytes()
                            for w, _ in words)
        return b"".join(map(self.__getitem__, WORD_PIECE.findall(unicodedata.normalize("NFC", text).lower())))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces: the file names no decoder that would join them closer."""
        return " ".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> Codec:
    return Codec(tokenizer_json)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text as binary (4 bytes each, little-endian); null gives no ids."""
    tokenizer_json = _read(tokenizer_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(tokenizer_json)
        for texts in batches:
            yield pd.Series([codec.encode(t) for t in texts], dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids decode to, special tokens included; null gives the empty text."""
    tokenizer_json = _read(tokenizer_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(tokenizer_json)
        for values in batches:
            yield pd.Series([codec.decode(v or b"") for v in values], dtype=object)

    return encoded.withColumn(text, decode(F.col(ids)))


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with both the ids of each text and what they decode to, from one pass through Python."""
    tokenizer_json = _read(tokenizer_file)

    @F.pandas_udf(f"{ids} binary, {decoded} string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(tokenizer_json)
        for texts in batches:
            for start in range(0, len(texts), _AT_ONCE):
                encoded = [codec.encode(t) for t in texts.iloc[start:start + _AT_ONCE]]
                yield pd.DataFrame({ids: encoded, decoded: [codec.decode(e) for e in encoded]})

    kept = [c for c in docs.columns if c not in (ids, decoded)]
    return docs.select(*kept, convert(F.col(text)).alias("_both")).select(*kept, "_both.*")


def codec_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text after encoding and decoding it."""
    return round_trip(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
