"""Threat-intel enrichment from the local feed, and per-alert evidence.

The feed is joined on the indicator value alone, exactly and case-sensitively.
Spark broadcasts it if its size allows; otherwise the join shuffles on the value and adaptive execution splits hot values (one indicator
can appear in a large share of all alerts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.sources.intel import detection_ratio

# Search link of an indicator on the scan provider's web page.
VT_SEARCH_URL = "https://www.virustotal.com/gui/search/"

REPORT_FIELDS = ("vt_malicious", "vt_total", "abuse_confidence_score", "abuse_country",
                 "otx_pulse_count", "malware_families", "is_malicious", "vt_detection_ratio")


def literal_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def type_risk(c: Column, cfg: config.TriageConfig = config.DEFAULT) -> Column:
    return F.coalesce(F.try_element_at(literal_map(cfg.ioc_type_risk), c), F.lit(cfg.ioc_type_risk_default))


def _lookup(iocs: DataFrame, feed_reports: DataFrame, cfg: config.TriageConfig) -> DataFrame:
    feed = feed_reports.select(F.col("ioc_value").alias("value"), *REPORT_FIELDS,
                               F.lit(True).alias("intel_hit"))
    j = iocs.join(feed, "value", "left")
    hit = F.coalesce(F.col("intel_hit"), F.lit(False))
    zero = F.lit(0)
    return j.select(
        *[c for c in iocs.columns],
        F.when(hit, F.col("vt_malicious")).otherwise(zero).alias("vt_malicious"),
        F.when(hit, F.col("vt_total")).otherwise(F.lit(cfg.clean_vt_total)).alias("vt_total"),
        F.when(hit, F.col("abuse_confidence_score")).otherwise(zero).alias("abuse_confidence_score"),
        F.when(hit, F.col("abuse_country")).alias("abuse_country"),
        F.when(hit, F.col("otx_pulse_count")).otherwise(zero).alias("otx_pulse_count"),
        F.when(hit, F.col("malware_families")).otherwise(F.array().cast("array<string>")).alias("malware_families"),
        F.when(hit, F.col("is_malicious")).otherwise(F.lit(False)).alias("is_malicious"),
        F.when(hit, F.col("vt_detection_ratio")).otherwise(F.lit(0.0)).alias("vt_detection_ratio"),
        hit.alias("intel_hit"),
        F.concat(F.lit(VT_SEARCH_URL), F.col("value")).alias("vt_link"),
        F.lit("local_cache").alias("enrichment_source"),
    )


def enrich_from_feed(iocs: DataFrame, feed_reports: DataFrame,
                     cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """A full intel report for each (alert, type, value) indicator row; a miss
    is clean (nothing detected out of ``clean_vt_total`` engines)."""
    base = iocs.select("alert_id", "ioc_type", "value")
    return _lookup(base, feed_reports, cfg).select(
        "alert_id", "ioc_type", "value", "vt_malicious", "vt_total", "abuse_confidence_score",
        "abuse_country", "otx_pulse_count", "malware_families", "is_malicious", "vt_detection_ratio",
        "intel_hit", "vt_link")


def distinct_values(iocs: DataFrame) -> DataFrame:
    """One row per (alert, value): the type of its last sighting, its first position."""
    return iocs.groupBy("alert_id", "value").agg(
        F.max_by("ioc_type", "ioc_pos").alias("ioc_type"), F.min("ioc_pos").alias("ioc_pos"))


def enrich_iocs(iocs: DataFrame, feed_reports: DataFrame,
                cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """One report per distinct value an alert mentions; no value is lost."""
    return _lookup(distinct_values(iocs), feed_reports, cfg).select(
        "alert_id", "value", "ioc_type", "ioc_pos", "intel_hit", *REPORT_FIELDS, "vt_link", "enrichment_source")


def alert_evidence(alerts: DataFrame, reports: DataFrame,
                   cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Three independent maxima per alert over all its reports (0, 0 and the
    default type risk without reports)."""
    per_alert = reports.groupBy("alert_id").agg(
        F.max("vt_detection_ratio").alias("r"), F.max("abuse_confidence_score").alias("a"),
        F.max(type_risk(F.col("ioc_type"), cfg)).alias("t"))
    return alerts.select("alert_id").join(per_alert, "alert_id", "left").select(
        "alert_id",
        F.greatest(F.coalesce("r", F.lit(0.0)), F.lit(0.0)).alias("max_ratio"),
        F.greatest(F.coalesce("a", F.lit(0)), F.lit(0)).cast("int").alias("max_abuse"),
        F.coalesce("t", F.lit(cfg.ioc_type_risk_default)).cast("int").alias("max_type_risk"),
    )


def intel_coverage(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """How well the feed covers each alert source and type: alerts, alerts
    with at least one feed hit, alerts with a malicious report, and the hit share.

    Reports are folded to one row per alert before the join, and the final
    grouping on (source, alert_type) aggregates partially, so a dominant
    source is combined on each task before its single shuffle.
    """
    per_alert = reports.groupBy("alert_id").agg(
        F.max(F.col("intel_hit").cast("int")).alias("hit"), F.max(F.col("is_malicious").cast("int")).alias("bad"))
    out = (alerts.select("alert_id", "source", "alert_type").join(per_alert, "alert_id", "left")
           .groupBy("source", "alert_type")
           .agg(F.count(F.lit(1)).alias("alerts"),
                F.sum(F.coalesce("hit", F.lit(0))).cast("bigint").alias("alerts_with_hit"),
                F.sum(F.coalesce("bad", F.lit(0))).cast("bigint").alias("alerts_with_malicious")))
    return out.withColumn("hit_share", F.round(F.col("alerts_with_hit") / F.col("alerts"), 4))
