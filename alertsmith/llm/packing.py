"""Pack documents into training sequences of a fixed length with hardly any padding.

Every document is cut into full windows and a rest. How many rests there are of
each length is all that the packing plan needs, so the plan has a bounded size
whatever the number of documents. The plan takes the longest rest that is left
and finds, by dynamic programming over subset sums kept as bits, the lengths that
fill its window closest to capacity. A filling without slack is used as often as
the counts allow. Rests for which there is none are laid end to end and cut at the
window's edge, so that only the last sequence is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alertsmith.llm.byte_pairs import BytePairs
from alertsmith.plans.staging import stored

_RANKED_ROWS = 20_000


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many rests of each length fill the longest one's window closest to ``capacity``."""
    longest = max(counts)
    reach, within, steps = 1 << longest, (1 << capacity + 1) - 1, []
    for length in sorted(counts, reverse=True):
        if reach >> capacity & 1:
            break
        steps.append((length, reach))
        left, copies = min(counts[length] - (length == longest), capacity // length), 1
        while left > 0:
            copies = min(copies, left)
            reach |= reach << length * copies & within
            left -= copies
            copies *= 2
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Where the rests of each length go, by their rank, and the number of sequences used.

    A row covers the ranks from ``low`` to before ``high``. Each sequence from
    ``sequence`` on takes ``each`` of them, the first at ``offset``. Rows with
    ``each`` 0 lie end to end from ``offset`` on and may be cut.
    """
    left = {length: n for length, n in counts.items() if n > 0 and length > 0}
    used, rows, sequence, loose = dict.fromkeys(left, 0), [], 0, []
    while left:
        chosen = fullest_window(left, capacity)
        if sum(length * n for length, n in chosen.items()) < capacity:
            loose.append((longest := max(left), left.pop(longest)))
            continue
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], used[length] + times * n, sequence, n, offset))
            offset += length * n
            used[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    at = 0
    for length, n in loose:
        rows.append((length, used[length], used[length] + n, sequence, 0, at))
        at += length * n
    plan = pd.DataFrame(rows, columns=["length", "low", "high", "sequence", "each", "offset"], dtype="int64")
    return plan, sequence + -(-at // capacity)


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file with its tokens as bytes.

    Such files write printable bytes as themselves and number the others from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(of[c] for c in token): rank for token, rank in vocabulary.items() if all(c in of for c in token)}


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> BytePairs:
    """The encoder of a byte-level tokenizer file whose ids follow the order of its merges."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return BytePairs(_byte_ranks({t: i for t, i in vocabulary.items() if t not in special}))


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Full windows and rests of all documents; a rest keeps its ids, as it may be cut again."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode_at_once(text).tobytes() + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4,
                                 part if len(part) < 4 * capacity else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    rows = docs.mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return rows.withColumn("piece", F.monotonically_increasing_id())


def _ranked(rests: DataFrame, groups: int) -> DataFrame:
    """Number the rests of each length from 0, without bringing all of one length together."""
    spread = rests.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "group").agg(F.count("*").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("piece")) - 1
    return (spread.withColumn("within", within).join(sizes, ["length", "group"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("group", "before", "within"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers, ``doc_tokens`` counts
    all ids of the document with the ``end_id`` after it, and ``offset`` is the
    piece's first place in the sequence ``sequence_id``. Pieces fill a sequence
    without gaps from 0. A null text counts as empty and gives one piece with the
    end id alone. Rows that share a doc_id are packed as separate documents.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(_pieces(rows, tokenizer_path, capacity, end_id), "pieces")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    rests = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in rests.groupBy("length").count().collect()}
    plan, sequences = packing_plan(counts, capacity)
    full = pieces.where(F.col("length") == capacity).select(
        *columns, (F.col("piece") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if plan.empty:
        return full
    ranked = _ranked(rests.drop("ids"), 1 + sum(counts.values()) // _RANKED_ROWS)
    places = F.broadcast(spark.createDataFrame(plan).withColumnRenamed("length", "of"))
    placed = ranked.join(places, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low"))
                         & (F.col("rank") < F.col("high"))).withColumn("nth", F.col("rank") - F.col("low"))
    whole = placed.where("each > 0").select(
        *columns, (F.col("sequence") + F.expr("nth div each")).alias("sequence_id"),
        (F.col("offset") + F.col("nth") % F.col("each") * F.col("length")).alias("offset"))
    if (plan["each"] > 0).all():
        return full.union(whole)

    def recut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                at = 0
                while at < r.length:
                    place = (r.position + at) % capacity
                    size = min(r.length - at, capacity - place)
                    out.append((r.doc_id, r.start + at, size, zlib.crc32(r.ids[4 * at:4 * (at + size)]), r.doc_tokens,
                                r.sequence + (r.position + at) // capacity, place))
                    at += size
            yield pd.DataFrame(out, columns=[*columns, "sequence_id", "offset"])

    loose = placed.where("each = 0").select("piece", "sequence", (F.col("offset") + F.col("nth") * F.col("length")).alias("position"))
    cut = pieces.join(loose, "piece").select("doc_id", "start", "length", "doc_tokens", "ids", "sequence", "position").mapInPandas(
        recut, full.schema)
    return full.union(whole).union(cut)


def packed_documents(spark, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
