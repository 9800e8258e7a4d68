"""Different indicators per day, week and month, from one stored summary per day and type.

A summary holds the number of indicators and a sketch of their values. Sketches
can be united, so longer spans need neither the alerts nor the values of earlier
days. A theta sketch counts exactly until it is full and estimates from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.plans import history

SUMMARY = "day date, ioc_type string, iocs long, values binary"
SPANS = (1, 7, 30)
# A sketch keeps up to 2**14 hashes, for an error of about 1 % beyond.
_SKETCH_BITS = 14


def summarise_days(dated: DataFrame, root: str, days: list, again: bool = False) -> None:
    """Store a summary of each of ``days`` from indicators with ``day``, ``ioc_type`` and ``value``.

    Days that have one are skipped, or with ``again`` summarised anew; then the new summary counts.
    """
    spark = dated.sparkSession
    known = history.stored_runs(spark, root).groupBy(F.substring("run", 1, 10).alias("day")).count().collect()
    times = {r["day"]: r["count"] for r in known}
    runs = {f"{d}.{times.get(str(d), 0)}": d for d in days if again or str(d) not in times}
    if runs:
        names = spark.createDataFrame([(d, run) for run, d in runs.items()], "day date, run string")
        rows = dated.join(F.broadcast(names), "day").groupBy("run", "day", "ioc_type").agg(
            F.count("*").alias("iocs"), F.theta_sketch_agg("value", _SKETCH_BITS).alias("values"))
        history.append_runs(rows, root, F.col("run"), list(runs))


def rolling_counts(spark, root: str) -> DataFrame:
    """For every day since the first with any indicator, and every type that its last 30 days hold: ``iocs`` of the
    day, and the different values of the day and of the 7 and 30 days that end with it."""
    stored = history.read_runs(spark, root, SUMMARY)
    newest = stored.groupBy("day").agg(F.max_by("run", "number").alias("run"))
    summaries = stored.join(newest, ["day", "run"])
    last = summaries.agg(F.max("day")).scalar()
    reached = summaries.withColumn("last", last).select(
        "ioc_type", "iocs", "values", F.col("day").alias("summed"),
        F.explode(F.sequence("day", F.least("last", F.date_add("day", max(SPANS) - 1)))).alias("day"))
    age = F.datediff("day", "summed")

    def distinct(span: int):
        united = F.theta_union_agg(F.when(age < span, F.col("values")), _SKETCH_BITS)
        return F.coalesce(F.theta_sketch_estimate(united), F.lit(0)).cast("long").alias(f"distinct_{span}d")

    return reached.groupBy("day", "ioc_type").agg(
        F.coalesce(F.sum(F.when(age == 0, F.col("iocs"))), F.lit(0)).cast("long").alias("iocs"), *map(distinct, SPANS))
