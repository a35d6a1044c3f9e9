"""Byte-pair merging with a tokenizer file's own vocabulary and merge ranks.

A short word is a contiguous array of parts with the rank of each adjacent
pair beside it: the array is scanned for the lowest rank, the boundary between
those two parts is deleted, and only the ranks on either side are looked up
again.  Scanning beats a queue while words are short; a word of more than
``LONG_WORD`` parts goes through a queue of pairs instead, so that a text that
is one huge word takes no quadratic time.  Both take the leftmost pair of the
lowest rank, and so give the same parts.
"""

from __future__ import annotations

import heapq
import json

LONG_WORD = 128
_NONE = 1 << 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        model = parsed["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        suffix = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        # A byte with no symbol of its own has no token: such a vocabulary can't encode every text.
        self.inner = [self.vocabulary[c] for c in characters]
        self.last = [self.vocabulary[c + suffix] for c in characters]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[left], self.vocabulary[right]] = rank
            self.merged.append(self.vocabulary[left + right])

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word (of one pre-token), given as its UTF-8 bytes."""
        if not word:
            return []
        inner = self.inner
        parts = [inner[b] for b in word[:-1]]
        parts.append(self.last[word[-1]])
        return self.merge(parts) if len(parts) <= LONG_WORD else self.merge_long(parts)

    def merge(self, parts: list[int]) -> list[int]:
        """Merge a short word's parts by scanning its array of ranks."""
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, _NONE) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _NONE:
                break
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), _NONE)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), _NONE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, through a queue of pairs and links between parts."""
        rank_of, n = self.ranks.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank_of((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank_of((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]
