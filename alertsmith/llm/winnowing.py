"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a hash. Of each ``WINDOW`` neighbouring
hashes the least is chosen, the rightmost one if several are equal. So two texts
that share a passage of ``GRAM + WINDOW - 1`` characters always share a chosen
hash, wherever the passage stands. Positions are kept beside the hashes to find
such passages again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith.llm.word_hashes import mixed, run_hashes, sliding_least
from alertsmith.plans.staging import small_batches

GRAM = 24
WINDOW = 16
_BLOCK = 1 << 20


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes in the order of the text, and their positions in code points.

    A text shorter than ``GRAM`` has one hash, that of the whole text; an empty one has none.
    """
    points = mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(GRAM, len(points))
    chosen = []
    for at in range(0, len(points) - gram + 1, _BLOCK):
        hashes = run_hashes(points[at:at + _BLOCK + WINDOW - 1 + gram - 1], gram) >> np.uint64(32)
        from_right = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
        if at and len(hashes) < WINDOW:
            break
        least = np.unique(sliding_least(hashes << np.uint64(32) | from_right, min(WINDOW, len(hashes))))
        chosen.append((np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF)) + np.uint64(at)) << np.uint64(32)
                      | least >> np.uint64(32))
    placed = np.unique(np.concatenate(chosen))
    return (placed & np.uint64(0xFFFFFFFF)).astype(np.uint32), (placed >> np.uint64(32)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: each hash in hexadecimal, ``@`` and its position."""
    return " ".join([f"{h:08x}@{p}" for h, p in zip(hashes.tolist(), positions.tolist())])


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


_COLUMNS = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(doc_id: int, text: str, mark: tuple, other: str, other_mark: tuple) -> tuple:
    edited = half_replaced(text, other)
    edited_mark = winnow(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), written(*mark),
            written(*edited_mark), likeness(mark[0], edited_mark[0]), likeness(mark[0], other_mark[0]))


def _range_of(doc_id: Column, starts: list[int]) -> Column:
    """The number of the range that an id lies in, found by halving; ``starts`` are the greatest ids of the ranges, falling."""
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(known, at + step - 1) >= doc_id, F.lit(False)), at + step).otherwise(at)) - 1


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how much alike they are.

    The edited version ends like the next document begins, in descending order
    of doc_id; the first follows the last. ``near_edited`` and ``near_next``
    compare a text's fingerprint with its edited version's and with the next
    document's. A null text counts as empty. Rows that share a doc_id follow
    each other in the order of their texts. Rows without a doc_id are left out.
    A single document is its own next one; an empty table gives an empty result.

    Ids are cut into ranges of about equally many documents, one per task. The
    first document of a range also goes to the end of the range before, so every
    task meets the neighbours of all its documents and texts travel once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.max("doc_id"), F.percentile_approx("doc_id", [i / tasks for i in range(1, tasks)] or [1.0], 10 * max(1000, tasks))).first()
    starts = sorted({cuts[0], *(cuts[1] or [])}, reverse=True) if cuts[0] is not None else [0]
    own = _range_of(F.col("doc_id"), starts)
    both = F.array(F.struct(F.col("range"), F.lit(0).alias("after")),
                   F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("range"), F.lit(1).alias("after")))
    dealt = (rows.withColumn("range", own)
             .select("doc_id", "text", F.explode(F.slice(both, F.lit(1), F.when(F.col("doc_id").isin(starts), 2).otherwise(1))).alias("to"))
             .select("doc_id", "text", "to.range", "to.after")
             .repartitionById(len(starts), "range").sortWithinPartitions("after", F.desc("doc_id"), "text"))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, over = None, False
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc_id, text, after in batch.iloc[at:at + 500].itertuples(index=False):
                    if not over:
                        mark = winnow(text)
                        if held:
                            out.append(_compared(*held, text, mark))
                        held, over = (doc_id, text, mark), bool(after)
                if out:
                    yield pd.DataFrame(out, columns=_COLUMNS, dtype=object)

    small_batches(spark)
    return dealt.select("doc_id", "text", "after").mapInPandas(neighbours, _SCHEMA)


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited version and with its neighbour."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))
