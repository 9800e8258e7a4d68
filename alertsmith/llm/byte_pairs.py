"""Byte-pair encoding by tree reduction, and decoding.

A piece of text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up. At a joint only a few tokens can change:
a window around it is encoded anew and grows until the tokens at its edges
fit those outside. Two tokens fit if encoding their joined bytes gives the two
back. A row of tokens in which all neighbours fit is the encoding of its bytes,
so nothing outside the window can change any more.

Joining is associative, and pieces of any length take steps of bounded size.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.llm.word_cache import WordCache
from alertsmith.plans.staging import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 8
# Parts joined at each step of decoding.
_FAN = 64
# Parts of words up to this length repeat often enough to be remembered.
_COMMON_BYTES = 16


class BytePairs:
    """The encoder and decoder of one vocabulary, given as the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._short = self._library._encode_single_piece
        self._leaf_bytes = leaf_bytes
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._words = WordCache(self._packed)
        self._fit = lru_cache(maxsize=1 << 17)(self._fits)
        self._known_part = lru_cache(maxsize=1 << 17)(self.encode_piece)

    def _fits(self, a: int, b: int) -> bool:
        return self._short(self.tokens[a] + self.tokens[b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        if self._fit(left[-1], right[0]):
            return left + right
        reach = 1
        while True:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            middle = self._short(self.decode(left[i:] + right[:j]))
            if (i == 0 or self._fit(left[i - 1], middle[0])) and (j == len(right) or self._fit(middle[-1], right[j])):
                return left[:i] + middle + right[j:]
            reach *= 2

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if len(piece) <= self._leaf_bytes:
            return self._short(piece)
        half = len(piece) // 2
        part = self._known_part if half < _COMMON_BYTES else self.encode_piece
        return self._join(part(piece[:half]), part(piece[half:]))

    def _pieces(self, text: str) -> list[int]:
        return [t for p in self._pattern.findall(text) for t in self.encode_piece(p.encode("utf-8", "replace"))]

    def _packed(self, word: str) -> bytes:
        ids = self._pieces(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_at_once(self, text: str | None) -> np.ndarray:
        """The ids of a text by the library alone, or piece by piece where it gives up on a very long run of spaces."""
        try:
            ids = self._library.encode_ordinary(text or "")
        except ValueError:
            ids = self._pieces(text)
        return np.array(ids, "<u4")

    def encode(self, texts) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for packed in self._words.ids(texts):
            yield np.frombuffer(packed, "<i4")

    def decode(self, ids) -> bytes:
        """The bytes of a row of tokens, groups of neighbours joined until one part is left."""
        parts = list(map(self.tokens.__getitem__, ids))
        while len(parts) > 1:
            parts = [b"".join(parts[at:at + _FAN]) for at in range(0, len(parts), _FAN)]
        return parts[0] if parts else b""


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    With ``decode`` there is also ``decoded``, the bytes that the ids stand for.
    ``ranks_path`` is a file that every worker can open. A null text counts as
    empty and has no ids. Repeated rows give repeated results; other columns are
    ignored. An empty table gives an empty result.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = list(coder.encode(part["text"]))
                out = {"doc_id": part["doc_id"], "ids": pd.Series(ids, index=part.index, dtype=object)}
                if decode:
                    out["decoded"] = pd.Series([coder.decode(i.tolist()) for i in ids], index=part.index, dtype=object)
                yield pd.DataFrame(out)

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInPandas(encoded, kind + (", decoded binary" if decode else ""))


def encoding_round_trip(spark, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, decode=True)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
