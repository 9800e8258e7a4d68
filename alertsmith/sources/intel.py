"""The local threat-intel feed, with defaults filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def detection_ratio(malicious: Column, total: Column) -> Column:
    """vt_malicious / vt_total, or 0 when the total is 0."""
    return F.coalesce(F.try_divide(malicious.cast("double"), total.cast("double")), F.lit(0.0))


def read_intel_feed(feed: DataFrame) -> DataFrame:
    """One report per feed entry: null counts become 0, null families an empty
    list and a null verdict false. The verdict is the feed's own."""
    zero = F.lit(0)
    out = feed.select(
        "ioc_value",
        F.coalesce("vt_malicious", zero).alias("vt_malicious"),
        F.coalesce("vt_total", zero).alias("vt_total"),
        F.coalesce("abuse_confidence_score", zero).alias("abuse_confidence_score"),
        "abuse_country",
        F.coalesce("otx_pulse_count", zero).alias("otx_pulse_count"),
        F.coalesce("malware_families", F.array().cast("array<string>")).alias("malware_families"),
        F.coalesce("is_malicious", F.lit(False)).alias("is_malicious"),
    )
    return out.withColumn("vt_detection_ratio", detection_ratio(F.col("vt_malicious"), F.col("vt_total"))) \
              .withColumn("enrichment_source", F.lit("local_cache"))


# DuckDB statement of the feed reports over a view ``intel_feed``, for tests.
FEED_REPORTS_SQL = """
SELECT ioc_value, coalesce(vt_malicious, 0) AS vt_malicious, coalesce(vt_total, 0) AS vt_total,
       coalesce(abuse_confidence_score, 0) AS abuse_confidence_score, abuse_country,
       coalesce(otx_pulse_count, 0) AS otx_pulse_count,
       coalesce(malware_families, []::VARCHAR[]) AS malware_families,
       coalesce(is_malicious, false) AS is_malicious,
       CASE WHEN coalesce(vt_total, 0) = 0 THEN 0.0
            ELSE coalesce(vt_malicious, 0)::DOUBLE / vt_total END AS vt_detection_ratio,
       'local_cache' AS enrichment_source
FROM intel_feed
"""
