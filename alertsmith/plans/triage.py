"""The triage tail shared by alert files, detected log alerts and the stream.

Input is a table of alerts with the columns of :data:`ALERT_COLUMNS`, where
``seq`` orders alerts as they were landed (record_id for alert files, rule and
anchor row for detections). Alerts of several runs can be triaged together if a
column ``run_ts`` holds the time of each alert's run. Everything downstream is keyed by ``alert_id``:

* indicators, per alert (``scope='alert'``) or first sighting in the run
  (``scope='run'``),
* one intel report per distinct value (feed lookup, misses are clean),
* evidence maxima, score, severity and advice,
* ranked ATT&CK techniques and the backfilled tactic,
* the planned actions.

Child tables are folded to one row per alert before they meet, so joining
indicators, techniques and actions never multiplies rows; all those joins are
on ``alert_id``, which is unique after cleaning and therefore never skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.operators import attack, enrichment, extraction, response, scoring
from alertsmith.plans.staging import stored

ALERT_COLUMNS = ("alert_id", "seq", "event_time", "alert_name", "alert_type", "source", "severity_hint",
                 "raw_log", "src_ip", "dst_ip", "user", "mitre_tactic")


@dataclass
class Triage:
    cfg: config.TriageConfig
    alerts: DataFrame
    iocs: DataFrame
    reports: DataFrame
    evidence: DataFrame
    scores: DataFrame
    techniques: DataFrame
    tactics: DataFrame
    actions: DataFrame


def scoped_iocs(alerts: DataFrame, scope: str = "alert", window: int = 50) -> DataFrame:
    """The alerts' indicators, all of each alert or only first sightings in the run.

    Texts are dealt to a fixed number of tasks, as Spark would read many of them in one task by their small size.
    """
    alerts = alerts.repartition(int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "alert_id")
    if scope == "alert":
        return extraction.dedup_iocs_per_alert(alerts, window)
    if scope == "run":
        return extraction.dedup_iocs(extraction.extract_alert_iocs(alerts, window))
    raise ValueError(f"unknown IOC scope {scope!r}")


def triage(alerts: DataFrame, feed_reports: DataFrame, techniques: DataFrame, links: DataFrame,
           cfg: config.TriageConfig = config.DEFAULT, scope: str = "alert",
           iocs: DataFrame | None = None, reuse: bool = True) -> Triage:
    """Wire the whole tail.

    Reports and scores feed several outputs each. With ``reuse`` they are
    written to the shared storage at once and read back, so the feed join and the
    scoring run once and take no memory of the executors afterwards. Without it nothing
    runs until an output is used, which suits jobs with a single output. Alerts and ``iocs``
    should be read from written tables; if ``iocs`` are missing, they are searched for here.
    """
    def kept(df: DataFrame, label: str) -> DataFrame:
        return stored(df, label) if reuse else df

    timed = [c for c in ("run_ts",) if c in alerts.columns]
    alerts = alerts.select(*ALERT_COLUMNS, *timed)
    if iocs is None:
        alerts = kept(alerts, "alerts")
        iocs = kept(scoped_iocs(alerts, scope, cfg.context_window), "indicators")
    reports = kept(enrichment.enrich_iocs(iocs, feed_reports, cfg), "reports")
    evidence = enrichment.alert_evidence(alerts, reports, cfg)
    scored = scoring.score_alerts(
        alerts.select("alert_id", "alert_name", "alert_type", "source", "severity_hint", "mitre_tactic",
                      "src_ip", "dst_ip", *timed).join(evidence, "alert_id"), cfg)
    scored = kept(scored.withColumn("recommended_action", scoring.recommended_action(F.col("severity"), cfg)), "scores")
    ranked = attack.map_techniques(alerts, iocs, techniques, links, cfg)
    tactics = attack.backfill_tactic(alerts, ranked)
    actions = response.plan_responses(scored, reports, cfg)
    return Triage(cfg, alerts, iocs, reports, evidence, scored, ranked, tactics, actions)


def incident_id(run_ts: Column) -> Column:
    return F.concat(F.lit("INC-"), F.col("alert_id"), F.date_format(run_ts, "-yyyyMMddHHmmss"))


def _sorted_children(df: DataFrame, order: str, payload: Column, name: str) -> DataFrame:
    """One row per alert with its children as an array ordered by ``order``."""
    return (df.groupBy("alert_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), payload.alias("v")))).alias("a"))
            .select("alert_id", F.transform("a", lambda e: e["v"]).alias(name)))


INTEL_ENTRY = ("ioc_value", "ioc_type", "vt_malicious", "vt_total", "vt_detection_ratio",
               "abuse_confidence_score", "abuse_country", "otx_pulse_count", "malware_families",
               "is_malicious", "enrichment_source", "vt_link")


def per_alert(t: Triage) -> DataFrame:
    """One row per alert with every part of its incident.

    Columns: the alert fields, score parts, severity, advice, backfilled
    tactic, counts, and the ordered ``intel``, ``techniques`` and ``actions``
    arrays (empty, never null).
    """
    intel_entry = F.struct(
        F.col("value").alias("ioc_value"), "ioc_type", "vt_malicious", "vt_total",
        F.round(F.col("vt_detection_ratio"), 2).alias("vt_detection_ratio"),
        "abuse_confidence_score", "abuse_country", "otx_pulse_count", "malware_families",
        "is_malicious", "enrichment_source", "vt_link")
    intel = _sorted_children(t.reports, "ioc_pos", intel_entry, "intel")
    techs = _sorted_children(t.techniques, "rank", F.struct(
        F.col("technique_id").alias("id"), "name", "tactic", "description", "severity"), "techniques")
    acts = _sorted_children(t.actions, "action_pos", F.struct(
        "action_id", F.col("action_type").alias("type"),
        F.date_format("planned_at", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp"),
        "target", "alert_id", "status", "details"), "actions")
    n_iocs = t.iocs.groupBy("alert_id").agg(F.count(F.lit(1)).alias("n_iocs"))
    s = t.scores.select("alert_id", "score", "severity", "recommended_action", "detection_part", "abuse_part",
                        "tactic_part", "type_part", "source_part", "hint_boost")
    out = (t.alerts.join(s, "alert_id")
           .join(t.tactics.withColumnRenamed("mitre_tactic", "final_tactic"), "alert_id")
           .join(n_iocs, "alert_id", "left")
           .join(intel, "alert_id", "left")
           .join(techs, "alert_id", "left")
           .join(acts, "alert_id", "left"))
    intel_t = "array<struct<ioc_value:string,ioc_type:string,vt_malicious:int,vt_total:int," \
              "vt_detection_ratio:double,abuse_confidence_score:int,abuse_country:string," \
              "otx_pulse_count:int,malware_families:array<string>,is_malicious:boolean," \
              "enrichment_source:string,vt_link:string>>"
    return out.select(
        "*",
        incident_id(response.run_time(t.alerts, t.cfg)).alias("incident_id"),
        F.coalesce("n_iocs", F.lit(0)).cast("bigint").alias("n_iocs_"),
        F.size(F.filter(F.coalesce("intel", F.array().cast(intel_t)), lambda r: r["is_malicious"]))
         .cast("bigint").alias("n_malicious"),
        F.coalesce(F.size("actions"), F.lit(0)).cast("bigint").alias("n_actions_"),
    ).drop("n_iocs").withColumnRenamed("n_iocs_", "n_iocs").withColumn(
        "n_actions", F.when(F.col("actions").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("n_actions_"))
    ).drop("n_actions_").withColumn(
        "intel", F.coalesce("intel", F.array().cast(intel_t))
    ).withColumn(
        "techniques", F.coalesce("techniques", F.array().cast(
            "array<struct<id:string,name:string,tactic:string,description:string,severity:int>>"))
    ).withColumn(
        "actions", F.coalesce("actions", F.array().cast(
            "array<struct<action_id:string,type:string,timestamp:string,target:string,alert_id:string,"
            "status:string,details:string>>"))
    )


def summary(rows: DataFrame) -> DataFrame:
    """The headline row per alert."""
    return rows.select("alert_id", "incident_id", "severity", "score",
                       F.col("final_tactic").alias("mitre_tactic"), "n_iocs", "n_malicious", "n_actions")


def incident_documents(rows: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """The nested incident document per alert, plus ``event_date`` for partitioning."""
    return rows.select(
        "incident_id",
        F.date_format(response.run_time(rows, cfg), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("generated_at"),
        F.lit("Triage_Complete").alias("status"),
        F.struct(F.col("alert_id"), F.col("alert_name").alias("name"), "severity", "score", "source",
                 F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("timestamp"),
                 F.col("final_tactic").alias("mitre_primary_tactic")).alias("summary"),
        F.struct("raw_log", F.col("src_ip").alias("source_ip"), F.col("dst_ip").alias("destination_ip"),
                 "user").alias("investigation"),
        F.col("intel").alias("threat_intelligence"),
        F.col("techniques").alias("mitre_attack_mapping"),
        F.col("actions").alias("automated_responses"),
        F.to_date(F.col("event_time")).alias("event_date"),
        "alert_id", "event_time",
    )


def build_incidents(rows: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Flat view of each incident document, with its child arrays as id lists."""
    return rows.select(
        "incident_id", response.run_time(rows, cfg).alias("generated_at"),
        F.lit("Triage_Complete").alias("status"), "alert_id", "alert_name", "severity", "score", "source",
        "event_time", F.col("final_tactic").alias("mitre_tactic"), "raw_log", "src_ip", "dst_ip", "user",
        F.transform("intel", lambda e: e["ioc_value"]).alias("intel_values"),
        F.transform("techniques", lambda e: e["id"]).alias("technique_ids"),
        F.transform("actions", lambda e: e["type"]).alias("action_types"),
    )


# Colour of the bar beside a chat message, from calm to urgent.
SEVERITY_COLORS = {"INFO": "#9AA5B1", "LOW": "#3E7CB1", "MEDIUM": "#D9A404", "HIGH": "#D1495B", "CRITICAL": "#7B1E3A"}


def notification_payloads(rows: DataFrame, raw_log_chars: int = 160, indicators_shown: int = 5) -> DataFrame:
    """One chat message per alert, at every severity, as JSON text.

    The message is one coloured attachment. Its title says what happened and how
    urgent it is, its text what to do next, its fields hold the facts an analyst
    looks up, and its footer the start of the log text.
    """
    color = F.coalesce(F.try_element_at(enrichment.literal_map(SEVERITY_COLORS), F.col("severity")),
                       F.lit(SEVERITY_COLORS["INFO"]))
    bad = F.filter("intel", lambda r: r["is_malicious"])
    more = F.size(bad) - indicators_shown
    values = F.concat(F.array_join(F.transform(F.slice(bad, 1, indicators_shown), lambda r: r["ioc_value"]), ", "),
                      F.when(more > 0, F.format_string(" and %d more", more)).otherwise(F.lit("")))

    def field(title: str, value: Column) -> Column:
        return F.when(value != "", F.struct(F.lit(title).alias("title"), value.alias("value"), F.lit(True).alias("short")))

    fields = F.array_compact(F.array(
        field("incident", F.col("incident_id")), field("seen by", F.coalesce("source", F.lit(""))),
        field("at", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ssXXX")),
        field("tactic", F.coalesce("final_tactic", F.lit(""))), field("known bad", values)))
    title = F.concat(F.coalesce("alert_name", F.lit("unnamed alert")), F.lit(" ("), F.lower("severity"), F.lit(", "),
                     F.col("score").cast("string"), F.lit(" points)"))
    message = F.struct(F.array(F.struct(
        color.alias("color"), title.alias("title"), title.alias("fallback"), F.col("recommended_action").alias("text"),
        fields.alias("fields"), F.substring(F.coalesce("raw_log", F.lit("")), 1, raw_log_chars).alias("footer"))).alias("attachments"))
    return rows.select("alert_id", "incident_id", "severity", "score", color.alias("color"),
                       F.size(bad).cast("int").alias("malicious_iocs"), F.to_json(message).alias("payload"))


def run_metrics(rows: DataFrame, cfg: config.TriageConfig = config.DEFAULT,
                enrichment_source: str = "local_cache", by: tuple[str, ...] = ()) -> DataFrame:
    """One row of totals per run (column names in ``by``); every severity count is present, zeros included."""
    sev = [label for label, _ in cfg.severity_floors]
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.coalesce(F.sum("n_iocs"), F.lit(0)).cast("bigint").alias("total_iocs"),
        F.coalesce(F.sum("n_malicious"), F.lit(0)).cast("bigint").alias("malicious_iocs"),
        F.coalesce(F.sum("n_actions"), F.lit(0)).cast("bigint").alias("total_actions"),
        *[F.count_if(F.col("severity") == s).cast("bigint").alias(s.lower()) for s in sev],
    ).withColumn("enrichment_source", F.lit(enrichment_source))
