"""Near copies of documents by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in at most two bits. Cut into two halves,
two such fingerprints have one half that differs in at most one bit, so each
half is indexed with each of its bits blanked out in turn: linked fingerprints
meet under at least one of these keys and are then compared in full.

Equal fingerprints are folded into one before the search. Where a great many
distinct fingerprints share a key, they aren't compared pair by pair. They get
keys with two blanked bits over the whole fingerprint instead. All that share
such a key are linked for certain, so each needs only one link to the first.

Tables of keys and fingerprints are always joined by shuffling (the hint
``merge``): their files are compressed so well that Spark would take them for
small and send all their rows through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from alertsmith.operators.components import connected_components
from alertsmith.plans.staging import stored

HALF_BITS = 32
SHINGLE_SEED = 42
_PRINTS_PER_TASK = 16_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SHINGLE_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a long, for every row of ``docs``."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col).cast("string")).alias("bits"))


def _half(bit: str) -> str:
    """SQL for the mask of the half that bit number ``bit`` lies in."""
    return f"if({bit} < {HALF_BITS}, 4294967295L, -4294967296L)"


def _pair_links(shared: DataFrame) -> DataFrame:
    """Compare the fingerprints that share a key; a pair with an equal half is kept under one of its keys only."""
    a = shared.select("blank", "rest", F.col("bits").alias("bits_a"), F.col("first").alias("a"))
    b = shared.select("blank", "rest", F.col("bits").alias("bits_b"), F.col("first").alias("b"))
    return (a.join(b.hint("merge"), ["blank", "rest"])
            .where("bits_a < bits_b and bit_count(bits_a ^ bits_b) <= 2")
            .where(f"((bits_a ^ bits_b) & {_half('blank')}) != 0 or blank % {HALF_BITS} = 0")
            .select("a", "b"))


def _star_links(crowded: DataFrame) -> DataFrame:
    """Link fingerprints that agree outside two bit positions to the first of their kind."""
    masks = F.expr("flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), "
                   "j -> shiftleft(1L, i) | shiftleft(1L, j))))")
    keyed = (crowded.select("bits", "first").distinct()
             .select("first", "bits", F.explode(masks).alias("mask"))
             .select("first", "mask", F.col("bits").bitwiseAND(F.bitwise_not("mask")).alias("rest")))
    firsts = keyed.groupBy("mask", "rest").agg(F.min("first").alias("b"), F.max("first").alias("last"))
    return (keyed.join(firsts.where("b < last").drop("last").hint("merge"), ["mask", "rest"])
            .where(F.col("first") != F.col("b")).select(F.col("first").alias("a"), "b").distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, crowd: int = 2000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest doc_id that a document reaches over links,
    its own included. Documents without words (null texts too) have fingerprint
    0 and link like any other. Keys shared by more than ``crowd`` distinct
    fingerprints are linked through the first instead of pair by pair; the
    groups are the same. Repeated rows give repeated results, a row without a
    doc_id gets the component of its fingerprint, other columns are ignored,
    and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linkable = distinct.where(F.col("first").isNotNull()).repartition(1 + distinct.count() // _PRINTS_PER_TASK)
    keyed = linkable.select("bits", "first", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank")).withColumn(
        "rest", F.expr(f"bits & {_half('blank')} & ~shiftleft(1L, blank)"))
    sizes = keyed.groupBy("blank", "rest").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes.hint("merge"), ["blank", "rest"]), "shared-keys")
    links = _pair_links(shared.where(F.col("size") <= crowd)).union(_star_links(shared.where(F.col("size") > crowd)))
    groups = connected_components(links, "a", "b")
    known = (distinct.join(groups.hint("merge"), distinct["first"] == groups["node"], "left")
             .select("bits", F.coalesce("component", "first").alias("component_id")))
    return prints.join(known.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
