"""Near copies among embedding vectors, by random hyperplanes.

A vector's signature in one table says on which side of each of some random
hyperplanes it lies; vectors at a small angle often agree. Vectors that share a
signature in any table are compared exactly, in double precision. The number of
planes grows with the collection, so that buckets keep their size, and the
number of tables follows from the recall asked for.

Equal vectors are folded into one first. A bucket that is too large for one task
is cut into blocks, and each pair of blocks is a task of its own. Tasks return
link counts and a few links that hold their groups together, not all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.operators.components import connected_components
from alertsmith.plans.staging import stored

BUCKET_ROWS = 512


def table_shape(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Number of tables and of planes in each, for pairs whose cosine is just ``threshold``."""
    planes = max(1, math.ceil(math.log2(max(2, vectors / BUCKET_ROWS))))
    agree = (1 - math.acos(threshold) / math.pi) ** planes
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree))), planes


def unit_rows(vectors) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _signed(vectors: DataFrame, tables: int, planes: int, seed: int) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def signatures(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        lengths = column.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            normals = np.random.default_rng([seed, int(length)]).standard_normal((int(length), tables * planes))
            sides = (unit_rows(column.iloc[at]) @ normals > 0).reshape(len(at), tables, planes)
            for i, row in zip(at, sides @ (1 << np.arange(planes, dtype=np.int64))):
                out.iat[i] = row
        return out

    return vectors.withColumn("signs", signatures("vector"))


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row number in its group."""
    labels = np.arange(len(linked))
    while True:
        near = np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels))
        lower = np.minimum(labels, near)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one block or between two blocks of a bucket."""
    rows = rows.sort_values("first", ignore_index=True)
    table, blocks = rows["table"].iat[0], rows["block"].to_numpy()
    units, copies, signs = unit_rows(rows["vector"]), rows["copies"].to_numpy(), np.stack(rows["signs"])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    if rows["one"].iat[0] != rows["other"].iat[0]:
        linked &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(linked)
    fresh = ~(signs[a, :table] == signs[b, :table]).any(axis=1)
    links = np.bincount(a[fresh], weights=copies[b[fresh]], minlength=len(rows)).astype(np.int64)
    ids = rows["first"].to_numpy()
    out = pd.DataFrame({"first": ids, "links": links, "near": ids[_local_groups(linked)]})
    return out[(out["links"] > 0) | (out["near"] != out["first"])]


def vector_groups(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, seed: int = 7,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Links join vectors of one length whose cosine is at least ``threshold``;
    ``recall`` is the expected share of the links just at the threshold that are
    found, closer pairs are found more often, and no pair below it is linked.
    A vector that is null, empty or zero or holds null or non-finite components links with
    nothing and keeps its own id. Other columns are ignored; an empty table
    gives an empty result. Rows that share an id count as separate vectors of
    one component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.expr(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
        "and exists(vector, x -> x != 0)"), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = stored(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    tables, planes = table_shape(distinct.count(), threshold, recall)
    placed = (_signed(distinct, tables, planes, seed)
              .select("*", F.posexplode("signs").alias("table", "sign")).withColumn("size", F.size("vector")))
    bucket = ["table", "sign", "size"]
    crowded = (placed.groupBy(bucket).agg(F.ceil(F.count("*") / (2 * BUCKET_ROWS)).cast("int").alias("blocks"))
               .where("blocks > 1"))
    cut = (placed.join(crowded, bucket, "left").fillna(1, ["blocks"])
           .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with")))
    found = stored(cut.select(*bucket, "one", "other", "block", "first", "copies", "vector", "signs")
                   .groupBy(*bucket, "one", "other")
                   .applyInPandas(lambda group: _compare(group, threshold), "first long, links long, near long"), "found")
    groups = connected_components(found, "first", "near")
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "first", "left")
             .join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    joined = rows.withColumn("usable", usable).join(known.withColumn("usable", F.lit(True)), ["usable", "vector"], "left")
    own = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         own.alias("component_id"), (F.col("vec_id") == own).alias("kept"))


def embedding_copies(spark, sf_dir: str) -> DataFrame:
    """Groups of near-equal vectors among all embeddings."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
