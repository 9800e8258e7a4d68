"""Remove passages that an earlier document already holds, by a compacted De Bruijn graph.

Each run of 13 words is an edge of the graph, from its first 12 words to its
last 12. The steps are:

1. Equal texts are folded: a later copy is one repeated passage as a whole.
2. Every run of 13 words is represented by the least hash among its runs of 6
   words, which neighbouring runs mostly share. Only runs whose representative
   occurs in two texts can repeat; only these become edges.
3. An edge knows the earliest document that holds it, and whether all its
   occurrences go on with the same word and come from the same word. Where that
   holds between two edges, they are on one nonbranching path, and such paths
   are put together in the coordinates of their earliest document.
4. Whoever holds the first edge of a path holds all of it. So only first edges
   are joined with the documents, and each match stands for a whole passage.
   A match counts if its coordinates fit: the source is an earlier document, and
   the passage ends within the text it was found in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertsmith.llm.word_hashes import FIRST_FACTOR, SECOND_FACTOR, run_hashes, sliding_least, word_hashes
from alertsmith.plans.staging import briefly_stored, stored

ANCHOR_WORDS = 6
_POSITIONS = 1 << 32
_BATCH_ROWS = 50_000


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words, the least hash of the shorter runs in it."""
    short = min(ANCHOR_WORDS, window)
    return sliding_least(run_hashes(words, short), window - short + 1).view(np.int64)


def _anchor_table(rows: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``copy_key`` and ``anchor`` for the distinct anchors of each text."""

    @F.pandas_udf("array<bigint>")
    def anchors(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_anchors(word_hashes(t), window)) for t in texts], dtype=object)

    return rows.select("doc_id", "copy_key", F.explode(anchors("text")).alias("anchor"))


def _repeated_anchors(each: DataFrame) -> DataFrame:
    """For each text that shares anchors with a different text: ``doc_id``, ``copy_key`` and those ``anchors``."""
    shared = (each.groupBy("anchor").agg(F.min("copy_key").alias("a"), F.max("copy_key").alias("b"))
              .where("a < b").select("anchor"))
    return each.join(shared, "anchor").groupBy("doc_id", "copy_key").agg(F.collect_set("anchor").alias("anchors"))


def _edges(rows: DataFrame, window: int) -> DataFrame:
    """The runs of words that may repeat: their 128-bit key, their place, and ``around``.

    That holds half a hash of the word after the run in its upper half and of the word before it in its lower half.
    """

    names = ("doc_id", "variant", "at", "key_a", "key_b", "around")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                words = word_hashes(row.text)
                at = np.flatnonzero(np.isin(_anchors(words, window), row.anchors))
                marks = np.zeros(len(words) + 2, np.uint64)
                marks[1:-1] = words >> np.uint64(32) | np.uint64(1)
                held.append((np.full(len(at), row.doc_id), np.full(len(at), row.variant), at,
                             run_hashes(words, window, FIRST_FACTOR).view(np.int64)[at],
                             run_hashes(words, window, SECOND_FACTOR).view(np.int64)[at],
                             (marks[at + window + 1] << np.uint64(32) | marks[at]).view(np.int64)))
                size += len(at)
                if size >= _BATCH_ROWS:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
                    held, size = [], 0
        if held:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))

    return rows.mapInPandas(
        runs, "doc_id long, variant long, at long, key_a long, key_b long, around long")


def _paths(edges: DataFrame) -> DataFrame:
    """Nonbranching paths of edges held by several documents: first edge, earliest document and number of edges."""
    place = F.col("doc_id").cast("decimal(38,0)") * F.lit(_POSITIONS).cast("decimal(10,0)") + F.col("at")
    graph = edges.groupBy("key_a", "key_b").agg(
        F.min(place.cast("decimal(38,0)")).alias("place"), F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
        F.bit_and("around").bitwiseXOR(F.bit_or("around")).alias("differ"))
    graph = graph.withColumn("one_after", F.shiftrightunsigned("differ", 32) == 0).withColumn(
        "one_before", F.shiftleft("differ", 32) == 0).drop("differ")
    graph = graph.where("source < last").withColumn(
        "at", (F.col("place") - F.col("source").cast("decimal(38,0)") * F.lit(_POSITIONS).cast("decimal(10,0)")).cast("long"))
    along = Window.partitionBy("source").orderBy("at")
    goes_on = (F.lag("at").over(along) == F.col("at") - 1) & F.lag("one_after").over(along) & F.col("one_before")
    marked = graph.withColumn("first", ~F.coalesce(goes_on, F.lit(False)))
    numbered = marked.withColumn("path", F.sum(F.col("first").cast("int")).over(along))
    return (numbered.withColumn("edges", F.count("*").over(Window.partitionBy("source", "path")))
            .where("first").select("key_a", "key_b", "source", "edges"))


def _removed_words(n_words: int, spans, window: int) -> np.ndarray:
    """Which words are covered; a span of no edges stands for the whole text."""
    cover = np.zeros(n_words + 1, np.int64)
    for at, edges in spans:
        end = at + edges + window - 1 if edges else n_words
        if n_words >= window and end <= n_words:
            cover[at] += 1
            cover[end] -= 1
    return np.cumsum(cover)[:n_words] > 0


def drop_repeated_spans(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed`` added.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id. Runs are judged on the texts as given. The kept
    words are joined by single spaces; a text that loses nothing is joined
    likewise. Words are divided by the space and the controls 0x09 to 0x0D. A
    null text has no words. A row without an id loses nothing and is no source.
    Rows that share an id never remove each other's words. Added columns replace
    columns of the same names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(text_col).alias("copy_key")).where("doc_id is not null and text is not null")
    texts = rows.select("doc_id", "copy_key", F.unhex(F.md5("text")).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    texts = stored(texts.join(firsts, "digest").select("doc_id", "copy_key", "first").distinct(), "texts")
    # Edges name their text by its id; only where texts share one do they also carry its hash, which hardly compresses.
    alone = texts.groupBy("doc_id").agg((F.min("copy_key") == F.max("copy_key")).alias("alone"))
    texts = texts.join(alone, "doc_id").withColumn("variant", F.when(F.col("alone"), 0).otherwise(F.col("copy_key"))).drop("alone")
    with briefly_stored(_anchor_table(rows, window), "anchors") as each:
        found = stored(_repeated_anchors(each).join(
            texts.where("doc_id = first").drop("first"), ["doc_id", "copy_key"]), "repeated-anchors")
    copies = texts.where("doc_id > first").select("doc_id", "variant", F.lit(0).cast("long"), F.lit(0).cast("long"))
    with briefly_stored(_edges(rows.join(found, ["doc_id", "copy_key"]), window), "edges") as edges:
        spans = (edges.select("key_a", "key_b", "doc_id", "variant", "at").join(_paths(edges), ["key_a", "key_b"])
                 .where("doc_id > source").select("doc_id", "variant", "at", "edges"))
        spans = spans.union(copies).groupBy("doc_id", "variant").agg(F.collect_set(F.struct("at", "edges")).alias("spans"))
        spans = stored(spans.join(texts, ["doc_id", "variant"]).select("doc_id", "copy_key", "spans"), "spans")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            if found is None or not len(found):
                out.append((b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0))
                continue
            gone = _removed_words(len(words), [(s["at"], s["edges"]) for s in found], window)
            kept = [w for w, g in zip(words, gone) if not g]
            out.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    own = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    named = docs.select(*own, F.col(id_col).cast("long").alias("__id"), F.xxhash64(text_col).alias("__key"))
    known = spans.select(F.col("doc_id").alias("__id"), F.col("copy_key").alias("__key"), F.col("spans").alias("__spans"))
    return (named.join(known, ["__id", "__key"], "left")
            .withColumn("__out", cleaned(F.col(text_col).cast("string"), "__spans"))
            .select(*own, F.col("__out.text").alias("kept_text"), "__out.n_words", "__out.n_removed"))


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
