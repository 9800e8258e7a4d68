"""Response planning: tickets, firewall blocks, DNS sinkholes, host quarantines.

Actions are planned, never executed, so every action's status is ``planned``.
An action id is its type prefix, the run time and a content hash of (alert,
type, target), so the same input and run time always give the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.addresses import is_internal

# Action types and the id prefix of each.
ACTION_PREFIX = {
    "create_ticket": "ACT-TKT",
    "firewall_block": "ACT-BLK",
    "dns_sinkhole": "ACT-DNS",
    "endpoint_quarantine": "ACT-ISO",
}
SEVERE = ("HIGH", "CRITICAL")
TICKETED = ("MEDIUM", "HIGH", "CRITICAL")


def run_time(rows: DataFrame, cfg: config.TriageConfig) -> Column:
    """The time of the run that each row belongs to: its column ``run_ts`` where runs are planned together."""
    return F.col("run_ts") if "run_ts" in rows.columns else F.lit(cfg.run_ts).cast("timestamp")


def action_id(action_type: str, run_ts: Column, target: Column) -> Column:
    digest = F.substring(F.sha2(F.concat_ws("\u0001", F.col("alert_id"), F.lit(action_type),
                                            F.coalesce(target, F.lit(""))), 256), 1, 16)
    return F.concat(F.lit(ACTION_PREFIX[action_type] + "-"), F.date_format(run_ts, "yyyyMMddHHmmss-"), digest)


def _action(df: DataFrame, action_type: str, target: Column, run_ts: Column, details: Column,
            extra=()) -> DataFrame:
    return df.select(
        "alert_id", target.alias("target"), *extra,
        action_id(action_type, run_ts, target).alias("action_id"),
        F.lit(action_type).alias("action_type"),
        F.lit("planned").alias("status"),
        details.alias("details"),
        run_ts.alias("planned_at"),
    )


def plan_tickets(scored: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """One ticket per alert of severity MEDIUM or above. ``scored`` has
    alert_id, severity and alert_name."""
    rows = scored.filter(F.col("severity").isin(*TICKETED))
    details = F.concat(F.lit("Ticket planned for "), F.col("severity"), F.lit(" alert: "),
                       F.coalesce(F.col("alert_name"), F.lit("")))
    return _action(rows, "create_ticket", F.lit("ITSM_SYSTEM"), run_time(rows, cfg), details)


def _malicious_targets(scored: DataFrame, reports: DataFrame, ioc_type: str, cfg: config.TriageConfig) -> DataFrame:
    severe = scored.filter(F.col("severity").isin(*SEVERE)).select("alert_id", run_time(scored, cfg).alias("run_ts"))
    return reports.filter((F.col("ioc_type") == ioc_type) & F.col("is_malicious")).join(severe, "alert_id")


def plan_ip_blocks(scored: DataFrame, reports: DataFrame,
                   cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """A firewall block per malicious ``ip`` report of a HIGH or CRITICAL alert."""
    rows = _malicious_targets(scored, reports, "ip", cfg)
    details = F.concat(F.lit("Block inbound and outbound traffic for "), F.col("value"))
    return _action(rows, "firewall_block", F.col("value"), F.col("run_ts"), details, extra=("ioc_pos",))


def plan_sinkholes(scored: DataFrame, reports: DataFrame,
                   cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """A DNS sinkhole per malicious ``domain`` report of a HIGH or CRITICAL alert."""
    rows = _malicious_targets(scored, reports, "domain", cfg)
    details = F.concat(F.lit("Sinkhole DNS resolution of "), F.col("value"))
    return _action(rows, "dns_sinkhole", F.col("value"), F.col("run_ts"), details, extra=("ioc_pos",))


def plan_quarantines(scored: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Isolate the host of each CRITICAL ransomware, malware or lateral-movement
    alert: src_ip when internal, else dst_ip; nothing when that is empty."""
    src = F.col("src_ip")
    target = F.when(is_internal(src), src).otherwise(F.col("dst_ip"))
    rows = (scored.filter((F.col("severity") == "CRITICAL") & F.col("alert_type").isin(*config.QUARANTINE_TYPES))
            .withColumn("target_", target)
            .filter(F.col("target_").isNotNull() & (F.col("target_") != "")))
    details = F.concat(F.lit("Isolate endpoint "), F.col("target_"), F.lit(" from the network"))
    return _action(rows, "endpoint_quarantine", F.col("target_"), run_time(rows, cfg), details,
                   extra=(is_internal(F.col("target_")).alias("target_is_internal"),))


def plan_responses(scored: DataFrame, reports: DataFrame,
                   cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Each alert's playbook: its ticket, then blocks and sinkholes by indicator
    position, then its quarantine; ``action_pos`` numbers them from 0."""
    cols = ["alert_id", "action_id", "action_type", "target", "status", "details", "planned_at"]
    tickets = plan_tickets(scored, cfg).select(*cols, F.lit(0).alias("grp"), F.lit(0).alias("ioc_pos"))
    blocks = plan_ip_blocks(scored, reports, cfg).select(*cols, F.lit(1).alias("grp"), "ioc_pos")
    sinks = plan_sinkholes(scored, reports, cfg).select(*cols, F.lit(1).alias("grp"), "ioc_pos")
    quar = plan_quarantines(scored, cfg).select(*cols, F.lit(2).alias("grp"), F.lit(0).alias("ioc_pos"))
    allp = tickets.unionByName(blocks).unionByName(sinks).unionByName(quar)
    order = Window.partitionBy("alert_id").orderBy("grp", "ioc_pos", "action_type")
    return allp.withColumn("action_pos", (F.row_number().over(order) - 1).cast("int")).select(
        "alert_id", "action_pos", "action_id", "action_type", "target", "status", "details", "planned_at")
