"""A manifest of a dataset as a tree of hashes, with a proof for every row.

Rows are leaves, ordered by id within their group. Every ``FAN`` consecutive
nodes have a parent that hashes them, up to one node per group; the groups'
nodes are joined the same way into the root. A proof lists what stood left and
right of a row's node on every level, so anyone who holds a row, its proof and the root
can check the row without the rest of the data.

The tree is built by time-forward processing. Nodes are labelled by height and
place, so parents come after their children. A node sends its digest to its
parent's label in a priority queue, and by the time the sweep reaches a label,
the queue hands out all its children. A sweep in the reverse order then sends
each node's proof down to its children. A sweep covers ``HEIGHT`` levels of a block
of leaves; between blocks, Spark's sorted exchange is the queue, written to
storage after every sweep. So no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertsmith.plans.staging import small_batches, stored

FAN = 8
HEIGHT = 4
PROOF = "array<struct<left:string,right:string>>"
_HANDED_DOWN = ("proof", "subroot", "root")


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict]:
    """The node ``levels`` above consecutive leaves, and the children of every node by its label (height, place)."""
    queue = [(0, at, 0, digest) for at, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        height, at = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (height, at):
            received.append(heapq.heappop(queue)[3])
        if height:
            children[height, at] = received
        digest = joined_digest(received) if height else received[0]
        if height == levels:
            return digest, children
        heapq.heappush(queue, (height + 1, at // FAN, at % FAN, digest))


def sweep_down(children: dict, levels: int, above: tuple) -> list[tuple]:
    """The proof of every leaf, given that of the node ``levels`` above them: (left, right) for each level, lowest first."""
    proofs = {(levels, 0): above}
    for height, at in sorted(children, reverse=True):
        received, own = children[height, at], proofs.pop((height, at))
        for i in range(len(received)):
            proofs[height - 1, at * FAN + i] = (("".join(received[:i]), "".join(received[i + 1:])), *own)
    return [proofs[0, at] for at in range(len(proofs))]


def _levels(nodes: Column) -> Column:
    """How many levels bring this many nodes down to one."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(20)), F.lit(0), lambda n, i: n + (F.pow(F.lit(float(FAN)), i) < nodes).cast("int"))


def _numbered(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``place``, their number within their ``tree`` in the given order, and ``nodes``, the size of the tree.

    Rows are sorted over many tasks. Only the counts per task and tree are added up
    across tasks, so a tree may hold any share of all rows.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("__at", F.monotonically_increasing_id()), label)
    task = F.shiftright("__at", 33)
    parts = placed.groupBy("tree", task.alias("__task")).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("__rows").over(tree.orderBy("__task")) - F.col("__rows")
    parts = parts.select("tree", "__task", (before - F.col("__first")).alias("__shift"), F.sum("__rows").over(tree).alias("nodes"))
    return (placed.withColumn("__task", task).join(parts, ["tree", "__task"])
            .withColumn("place", F.col("__at") + F.col("__shift")).drop("__at", "__task", "__shift"))


def _proven(nodes: DataFrame, label: str, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The given nodes with their ``proof``, ``subroot`` and ``root``.

    ``nodes`` has the columns that ``_numbered`` adds, ``digest`` and any others.
    ``beyond`` says for the top nodes of the trees (``tree``, ``digest``) what their own proof,
    subroot and root are, which the nodes below them take over.
    """
    nodes = (nodes.withColumn("levels", F.least(F.lit(HEIGHT), _levels(F.col("nodes"))))
             .withColumn("block", F.floor(F.col("place") / FAN ** HEIGHT)))

    def up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        digest, _ = sweep_up(rows["digest"].tolist(), int(rows["levels"].iat[0]))
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[:1],
                             "nodes": -(-rows["nodes"].iloc[:1] // FAN ** HEIGHT), "digest": digest})

    small_batches(nodes.sparkSession)
    tops = stored(nodes.select("tree", "place", "nodes", "digest", "levels", "block").groupBy("tree", "block")
                  .applyInPandas(up, "tree string, place long, nodes long, digest string"), label)
    if tops.where("nodes > 1").isEmpty():
        above = beyond(tops.select("tree", "digest")).withColumn("place", F.lit(0).cast("long"))
    else:
        above = _proven(tops, label, beyond)
    above = above.select("tree", F.col("place").alias("block"), *_HANDED_DOWN)
    columns = [c for c in nodes.columns if c not in ("levels", "block", "nodes")]

    def down(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = int(rows["levels"].iat[0])
        _, children = sweep_up(rows["digest"].tolist(), levels)
        known = tuple((p["left"], p["right"]) for p in top["proof"].iat[0])
        proofs = [[{"left": a, "right": b} for a, b in p] for p in sweep_down(children, levels, known)]
        return rows[columns].assign(proof=pd.Series(proofs, index=rows.index, dtype=object),
                                    subroot=top["subroot"].iat[0], root=top["root"].iat[0])

    kinds = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in columns)
    return (nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInPandas(down, f"{kinds}, proof {PROOF}, subroot string, root string"))


def prove(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """``leaves`` with ``proof``, the top of their group's tree as ``subroot`` and the ``root`` of all.

    ``leaf_col`` holds hexadecimal digests. Within a group (a text or null) rows go by
    ``order_col``, nulls first, and rows that are equal in it by their leaf.
    Groups go by their name in bytes, the null one first. A row alone in its group is the group's
    top, and a single group's top is the root. An empty table gives an empty result. Columns
    called ``proof``, ``subroot`` or ``root`` are replaced.
    """
    own = [c for c in leaves.columns if c not in _HANDED_DOWN]
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(leaf_col).alias("digest"), F.col(order_col).alias("order"), F.struct(*own).alias("row"))

    def whole(top: DataFrame) -> DataFrame:
        return top.select("tree", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def groups(tops: DataFrame) -> DataFrame:
        named = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"], "groups")
        return _proven(named, "root", whole).select(F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")

    return (_proven(_numbered(rows, ["order", "digest"], "leaves").drop("order"), "subtrees", groups)
            .select("row.*", *_HANDED_DOWN))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, p: F.sha2(F.concat(p["left"], digest, p["right"]), 256))


def row_digest(*values: Column) -> Column:
    """The digest of a row's values; each stands there with its length in bytes, so that no two rows give the same text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def document_manifest(spark, sf_dir: str) -> DataFrame:
    """Proofs for all documents, and whether each still leads to the root.

    For a third of them, chosen by their ids, the check is given a changed text,
    in lower case, and must fail if that differs.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "lang", row_digest(*before, F.col("text")).alias("leaf"), F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*before, changed)).alias("changed_leaf"))
    proven = prove(leaves, "lang", "doc_id", "leaf")
    beside = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                          folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
