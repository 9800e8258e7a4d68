"""Connected components of a link table that is too large for one machine.

The links are rewired in rounds until every group is a star around its smallest
member. A round first points the larger neighbours of each node at the smallest
node it knows, then does the same with its smaller neighbours. Neighbourhoods
are only ever reduced to their minimum, so a node with millions of links costs
a partial aggregation, not one huge group. Joins shuffle (the hint ``merge``):
links compress so well that Spark would take a large table for a small one and
send it through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.plans.staging import stored


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least.hint("merge"), "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("hi"), F.col("least").alias("lo")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (links.join(least.hint("merge"), "hi").where(F.col("lo") > F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` holds undirected links in the columns ``a`` and ``b`` of one
    orderable type. Loops, repeated links and rows with a null end are ignored,
    so a node without a link to another one is not in the result; an empty
    table gives an empty result.
    """
    rows = (links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    rows = stored(rows, "links")
    before, now = None, _summary(rows)
    while now[0] and now != before:
        rows = stored(_to_smaller(_to_larger(rows)), "links")
        before, now = now, _summary(rows)
    return rows.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        rows.select("lo", "lo").distinct())
