"""Language identification with hyperdimensional profiles.

Each letter has a random vector of plus and minus ones. Three letters in a row
are bound into one vector by turning the first letter's vector by two places and
the second's by one, and multiplying all three. The sum over a text is its
profile, the sum over the texts of a language is the language's prototype, and a
text gets the language whose prototype is at the smallest angle.

A run of other characters counts as one letter, so that profiles know how words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertsmith.plans.staging import small_batches

UNKNOWN = "und"
DIMENSIONS = 1024
_BLOCK_LETTERS = 1 << 18
_BLOCK_TEXTS = 512
_SEED = 20240229


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


@lru_cache(maxsize=1 << 14)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([_SEED, letter]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def letter_runs(text: str | None) -> np.ndarray:
    """The text's lower-case letters, with one 0 for each run of other characters and at both ends."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.zeros(len(points) + 2, np.int32)
    letters[1:-1] = _letters()[points]
    repeated = np.zeros(len(letters), bool)
    repeated[1:] = (letters[1:] == 0) & (letters[:-1] == 0)
    return letters[~repeated]


def _numbered(values: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and for each value its place among them."""
    if below > 1 << 24:
        return np.unique(values, return_inverse=True)
    places = np.zeros(below, np.int32)
    places[values] = 1
    kinds = np.flatnonzero(places)
    places[kinds] = np.arange(len(kinds))
    return kinds, places[values]


def _add_profiles(out: np.ndarray, texts: list[int], parts: list[np.ndarray]) -> None:
    """Add the vectors of all letter triples in each part to the profile of its text."""
    alphabet, letters = _numbered(np.concatenate(parts), 0x110000)
    vectors, size = np.stack([_letter_vector(int(x)) for x in alphabet]), len(alphabet)
    letters = letters.astype(np.int64)
    triples = (letters[:-2] * size + letters[1:-1]) * size + letters[2:]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    within = rows[:-2] == rows[2:]
    kinds, which = _numbered(triples[within], size ** 3)
    counts = np.bincount(rows[:-2][within] * len(kinds) + which, minlength=len(parts) * len(kinds))
    counts = counts.reshape(len(parts), -1).astype(np.float32)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for at in range(0, len(kinds), 2048):
        some = kinds[at:at + 2048]
        bound = first[some // size ** 2] * second[some // size % size] * vectors[some % size]
        for text, row in zip(texts, counts[:, at:at + 2048] @ bound.astype(np.float32)):
            out[text] += row


def profiles(texts) -> np.ndarray:
    """One profile per text; a text without letters has a profile of zeros."""
    out = np.zeros((len(texts), DIMENSIONS))
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        letters = letter_runs(text)
        if not letters.any():
            continue
        for at in range(0, len(letters) - 2, _BLOCK_LETTERS):
            owners.append(i)
            parts.append(letters[at:at + _BLOCK_LETTERS + 2])
            held += len(parts[-1])
            if held >= _BLOCK_LETTERS or len(parts) >= 64:
                _add_profiles(out, owners, parts)
                owners, parts, held = [], [], 0
    if parts:
        _add_profiles(out, owners, parts)
    return out


def _blocks(texts: list) -> Iterator[np.ndarray]:
    """Profiles of a few hundred texts at a time."""
    for at in range(0, len(texts), _BLOCK_TEXTS):
        yield profiles(texts[at:at + _BLOCK_TEXTS])


def learn_prototypes(labelled: DataFrame, per_language: int = 2000, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language named in ``labelled``, as a vector of length 1.

    At most ``per_language`` texts of each language are read, those with the
    smallest hashes of their ids. Rows with a null text or language teach nothing.
    """
    known = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")))
    # Hashes spread evenly, so those below this share of their range hold the smallest ones and are twice as many as needed.
    share = (F.xxhash64("id") / F.lit(2.0 ** 64)) + 0.5
    near = (known.join(F.broadcast(known.groupBy("lang").count()), "lang")
            .where(share * F.col("count") <= 2 * per_language))
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
              .select("id").distinct())
    texts = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where("lang is not null and text is not null").join(F.broadcast(chosen), "id").select("lang", "text"))

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for rows in _blocks(group["text"].tolist()):
                    sums[lang] = sums.get(lang, 0) + rows.sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.astype(np.int64) for v in sums.values()]})

    parts = texts.mapInPandas(bundled, "lang string, profile array<bigint>")
    sums = (parts.select("lang", F.posexplode("profile").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("profile")))
    found = {r["lang"]: np.array([x["value"] for x in r["profile"]], np.float64) for r in sums.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype, at least 0.

    Only the text counts. A null text or one without letters is ``und`` with
    score 0, as is every text if there are no prototypes. Equal cosines go to
    the first language in alphabetical order. Added columns replace columns of
    the same names.
    """
    small_batches(docs.sparkSession)
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        if not names or texts.empty:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        found = [(rows @ matrix.T, np.linalg.norm(rows, axis=1)) for rows in _blocks(texts.tolist())]
        products, lengths = map(np.concatenate, zip(*found))
        cosines = products / np.maximum(lengths, 1e-12)[:, None]
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return pd.DataFrame({"lang": [names[b] if n else UNKNOWN for b, n in zip(best, lengths)],
                             "score": np.where(lengths > 0, score, 0.0)})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("__found", nearest(F.col(text_col).cast("string"))).select(
        *kept, F.col("__found.lang").alias("lang_pred"), F.col("__found.score").alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: the CRC-32 of its id, written in decimals, divides by 5."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    prototypes = learn_prototypes(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), prototypes).drop("text")
