"""Byte-level token ids of many texts, looked up word by word.

The split pattern of these tokenizers never joins characters across a single
space between two others, so a text can be encoded as its first word and every
later word with the space before it. Words repeat, so most are found in a cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_SPACES = re.compile(r"\s\s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class _Known(dict):
    """Encodings of words, each worked out when it is first asked for; emptied when it is full."""

    def __init__(self, encode: Callable[[str], bytes], before: str, limit: int):
        super().__init__()
        self._encode, self._before, self._limit = encode, before, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        out = self[word] = self._encode(self._before + word)
        return out


class WordCache:
    """Encodes texts to packed 32-bit ids, given a function that does so for a short text."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 250_000):
        self._first, self._later = _Known(encode, "", limit), _Known(encode, " ", limit)

    def ids(self, texts) -> Iterator[bytes]:
        """The little-endian ids of each text; none for a null or empty text."""
        find = self._later.__getitem__
        for text in texts:
            text = text or ""
            first, *later = _BETWEEN.split(text) if _SPACES.search(text) else text.split(" ")
            yield self._first[first] + b"".join(map(find, later))
