"""The stored intel history in a form for quick lookups: one row for as long as a verdict stays the same.

Rows lie in buckets by indicator, so a lookup opens one bucket and none of the
others. A compaction writes new files and leaves those it was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertsmith.sources.tables import INTEL_CACHE

BUCKETS = 64
_KEY = ("ioc_type", "ioc_value", "enrichment_source")
_PERIOD = "valid_from timestamp, valid_to timestamp, entries long, bucket int"


def _bucket(ioc_type: Column, ioc_value: Column) -> Column:
    return F.pmod(F.xxhash64(ioc_type, ioc_value), F.lit(BUCKETS)).cast("int")


def verdict_periods(entries: DataFrame) -> DataFrame:
    """One row per indicator, source and unbroken run of equal verdicts: the latest entry in full,
    ``valid_from``, ``valid_to`` (null for the present verdict) and the number of ``entries``.

    Of entries fetched at the same time, the one with the largest ``entry_id`` counts.
    """
    rest = [c for c in INTEL_CACHE.names if c not in (*_KEY, "fetched_at")]
    single = (entries.groupBy(*_KEY, "fetched_at").agg(F.max_by(F.struct(*rest), "entry_id").alias("e"))
              .select(*_KEY, "fetched_at", "e.*"))
    by_time = Window.partitionBy(*_KEY).orderBy("fetched_at")
    turned = ~F.lag("is_malicious").over(by_time).eqNullSafe(F.col("is_malicious"))
    numbered = single.withColumn("turned", turned.cast("int")).withColumn("period", F.sum("turned").over(by_time))
    periods = numbered.groupBy(*_KEY, "period").agg(
        F.max_by(F.struct(*rest, "fetched_at"), "fetched_at").alias("e"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("entries"))
    return periods.select(*_KEY, "e.*", "valid_from", F.lead("valid_from").over(
        Window.partitionBy(*_KEY).orderBy("valid_from")).alias("valid_to"), "entries")


def write_compacted(entries: DataFrame, folder: str) -> None:
    """Write the periods of all ``entries`` into a new ``folder``, by bucket and sorted by indicator."""
    (verdict_periods(entries).withColumn("bucket", _bucket(F.col("ioc_type"), F.col("ioc_value")))
     .repartition("bucket").sortWithinPartitions("bucket", "ioc_value", "valid_from")
     .write.partitionBy("bucket").option("compression", "zstd").parquet(folder))


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """All periods, with the columns of the stored intel."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INTEL_CACHE.fields)
    return spark.read.schema(f"{schema}, {_PERIOD}").parquet(folder)


def look_up(spark: SparkSession, folder: str, ioc_type: str, ioc_value: str) -> DataFrame:
    """The periods of one indicator; only its bucket is read."""
    bucket = spark.range(1).select(_bucket(F.lit(ioc_type), F.lit(ioc_value))).first()[0]
    return read_compacted(spark, folder).where(
        (F.col("bucket") == bucket) & (F.col("ioc_type") == ioc_type) & (F.col("ioc_value") == ioc_value))
