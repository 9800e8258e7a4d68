"""ATT&CK technique mapping and tactic backfill.

The catalog and its links are small and fixed, so Spark broadcasts them. An alert's lookup keys are its type and the distinct types
of its indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertsmith import config


def map_techniques(alerts: DataFrame, iocs: DataFrame, techniques: DataFrame, links: DataFrame,
                   cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Techniques linked to each alert's type or to one of its indicator types,
    ranked by catalog severity (highest first), ties by technique id."""
    keys = (alerts.select("alert_id", F.lit("alert_type").alias("link_kind"), F.col("alert_type").alias("link_key"))
            .unionByName(iocs.select("alert_id", F.lit("ioc_type").alias("link_kind"),
                                     F.col("ioc_type").alias("link_key")).distinct()))
    cat = (links.select("link_kind", "link_key", "technique_id").distinct()
           .join(techniques.select("technique_id", "name", "tactic", "description", "severity"),
                 "technique_id"))
    hits = (keys.join(cat, ["link_kind", "link_key"])
            .select("alert_id", "technique_id", "name", "tactic", "description", "severity")
            .dropDuplicates(["alert_id", "technique_id"]))
    rank = Window.partitionBy("alert_id").orderBy(F.col("severity").desc(), F.col("technique_id"))
    return hits.withColumn("rank", F.row_number().over(rank)).select(
        "alert_id", "rank", "technique_id", "tactic", "severity", "name", "description")


def backfill_tactic(alerts: DataFrame, ranked: DataFrame) -> DataFrame:
    """A null or empty tactic takes the tactic of the alert's rank-1 technique."""
    top = ranked.filter(F.col("rank") == 1).select("alert_id", F.col("tactic").alias("top_tactic"))
    own = F.col("mitre_tactic")
    filled = F.when(own.isNotNull() & (own != ""), own).otherwise(F.coalesce(F.col("top_tactic"), own))
    return alerts.select("alert_id", "mitre_tactic").join(top, "alert_id", "left").select(
        "alert_id", filled.alias("mitre_tactic"))
