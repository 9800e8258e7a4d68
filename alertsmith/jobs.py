"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the landed Parquet tables with explicit schemas and returns a
DataFrame; jobs with side outputs write them under the session's shared folder
(see :mod:`alertsmith.session`) before returning. Table-level logic lives in
:mod:`alertsmith.operators`, :mod:`alertsmith.plans` and
:mod:`alertsmith.streaming`; this module only wires sources to operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.addresses import is_private, is_valid_ipv4
from alertsmith.operators import (cleaning, detection, enrichment, extraction, hunting, log_context, providers, response,
                                  scoring, views)
from alertsmith.plans import daily, history, intel_store, rolling, sinks, triage as T
from alertsmith.plans.staging import stored
from alertsmith.sources import alerts as alert_src
from alertsmith.sources import catalog, incidents, intel, logs
from alertsmith.sources.tables import load_table

CFG = config.DEFAULT


# --- shared inputs -------------------------------------------------------------------------

def _bound_logs(spark: SparkSession, d: str) -> DataFrame:
    return logs.bind_logs(load_table(spark, d, "netlogs"))


def _parsed(spark: SparkSession, d: str) -> DataFrame:
    return alert_src.read_alerts(load_table(spark, d, "raw_alerts"))


def _timed_claims(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.with_event_time(cleaning.claim_alert_ids(_parsed(spark, d)))


def clean_alerts(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Normalised alerts with ``seq`` (landing order) for the triage tail."""
    return cleaning.normalize_alerts(_timed_claims(spark, d), cfg).withColumn("seq", F.col("record_id"))


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return intel.read_intel_feed(load_table(spark, d, "intel_feed"))


def _catalog(spark: SparkSession, d: str):
    return load_table(spark, d, "attack_techniques"), load_table(spark, d, "attack_links")


def alert_triage(spark: SparkSession, d: str, scope: str = "alert", cfg: config.TriageConfig = CFG,
                 reuse: bool = False) -> T.Triage:
    """The triage of all landed alerts, which are parsed and searched once and then read from storage.

    Jobs that read reports or scores more than once ``reuse`` them.
    """
    tech, links = _catalog(spark, d)
    alerts = stored(clean_alerts(spark, d, cfg), "alerts")
    iocs = stored(T.scoped_iocs(alerts, scope, cfg.context_window), "indicators")
    return T.triage(alerts, _feed(spark, d), tech, links, cfg, scope, iocs, reuse)


# --- sources --------------------------------------------------------------------------------

def read_logs(spark: SparkSession, d: str) -> DataFrame:
    return logs.read_logs(load_table(spark, d, "netlogs"))


def read_alerts(spark: SparkSession, d: str) -> DataFrame:
    return _parsed(spark, d).drop("body")


def read_intel_feed(spark: SparkSession, d: str) -> DataFrame:
    return _feed(spark, d)


def read_attack_catalog(spark: SparkSession, d: str) -> DataFrame:
    return catalog.read_attack_catalog(*_catalog(spark, d))


def technique_tactics(spark: SparkSession, d: str) -> DataFrame:
    return catalog.technique_tactics(*_catalog(spark, d))


def read_incidents(spark: SparkSession, d: str) -> DataFrame:
    return incidents.read_incidents(load_table(spark, d, "incident_files"))


# --- alert cleaning -------------------------------------------------------------------------

def validate_alerts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.validate_alerts(_parsed(spark, d))


def dedup_alerts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dedup_alerts(_parsed(spark, d))


def normalize_timestamps(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalize_timestamps(_timed_claims(spark, d))


def normalize_alerts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalize_alerts(_timed_claims(spark, d))


def alert_rejects(spark: SparkSession, d: str) -> DataFrame:
    parsed = _parsed(spark, d)
    return cleaning.alert_rejects(cleaning.tag_records(parsed),
                                  cleaning.with_event_time(cleaning.claim_alert_ids(parsed)))


def ingest_tally(spark: SparkSession, d: str) -> DataFrame:
    parsed = _parsed(spark, d)
    return cleaning.ingest_tally(cleaning.tag_records(parsed),
                                 cleaning.with_event_time(cleaning.claim_alert_ids(parsed)))


# --- detection ------------------------------------------------------------------------------

def classify_addresses(spark: SparkSession, d: str) -> DataFrame:
    return detection.classify_addresses(load_table(spark, d, "netlogs"))


def detect_brute_force(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_brute_force(_bound_logs(spark, d), cfg.rules)


def detect_malicious_attachment(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_malicious_attachment(_bound_logs(spark, d), cfg.rules)


def detect_c2_beaconing(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_c2_beaconing(_bound_logs(spark, d), cfg.rules)


def detect_data_exfiltration(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_data_exfiltration(_bound_logs(spark, d), cfg.rules)


def detect_lateral_movement(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_lateral_movement(_bound_logs(spark, d), cfg.rules, run_ts=cfg.run_ts)


def detect_all(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return detection.detect_all(_bound_logs(spark, d), cfg.rules, cfg.run_ts)


def ssh_bruteforce_urgency(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """SSH brute-force sources ranked by risk score, with feed evidence for
    public source addresses."""
    bf = detection.detect_brute_force(_bound_logs(spark, d), cfg.rules)
    src = F.col("src_ip")
    public = is_valid_ipv4(src) & ~is_private(src)
    feed = _feed(spark, d).select(F.col("ioc_value").alias("src_ip"), "vt_detection_ratio",
                                  "abuse_confidence_score")
    j = bf.join(feed, "src_ip", "left")
    ev = F.when(public, F.col("vt_detection_ratio").isNotNull())
    j = j.select(
        "src_ip", "attempts", F.col("event_time").alias("last_seen"),
        F.when(ev, F.col("vt_detection_ratio")).otherwise(F.lit(0.0)).alias("max_ratio"),
        F.when(ev, F.coalesce("abuse_confidence_score", F.lit(0))).otherwise(F.lit(0)).alias("max_abuse"),
        F.when(ev, F.lit(cfg.ioc_type_risk["ip"])).otherwise(F.lit(cfg.ioc_type_risk_default)).alias("max_type_risk"),
        F.lit("Credential Access").alias("mitre_tactic"), F.lit("firewall").alias("source"),
        F.lit("high").alias("severity_hint"), F.col("src_ip").alias("alert_id"))
    s = scoring.score_alerts(j, cfg)
    return (s.select("src_ip", "attempts", "last_seen", "score", "severity")
            .orderBy(F.col("score").desc(), F.col("src_ip")))


# --- extraction -----------------------------------------------------------------------------

def extract_ips(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_ips(clean_alerts(spark, d, cfg=cfg))


def extract_urls(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_urls(clean_alerts(spark, d, cfg=cfg))


def extract_domains(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_domains(clean_alerts(spark, d, cfg=cfg))


def extract_hashes(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_hashes(clean_alerts(spark, d, cfg=cfg))


def extract_emails(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_emails(clean_alerts(spark, d, cfg=cfg))


def ioc_context(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.ioc_context(clean_alerts(spark, d, cfg=cfg))


def extract_text_iocs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_text_iocs(clean_alerts(spark, d, cfg=cfg))


def extract_document_iocs(spark: SparkSession, d: str) -> DataFrame:
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text")
    return extraction.extract_text_iocs(docs, key="doc_id", text="text").drop("is_private")


def extract_alert_iocs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.extract_alert_iocs(clean_alerts(spark, d, cfg=cfg)).drop("seq")


def dedup_iocs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    rows = extraction.dedup_iocs(extraction.extract_alert_iocs(clean_alerts(spark, d, cfg=cfg)))
    return rows.select("ioc_type", "value", "alert_id", "ioc_pos", "context")


def _per_alert_iocs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.dedup_iocs_per_alert(clean_alerts(spark, d, cfg=cfg))


def dedup_iocs_per_alert(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return _per_alert_iocs(spark, d, cfg=cfg).select("alert_id", "ioc_type", "value", "ioc_pos", "context")


def ioc_summary(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.ioc_summary(_per_alert_iocs(spark, d, cfg=cfg))


def approx_ioc_summary(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return extraction.approx_ioc_summary(_per_alert_iocs(spark, d, cfg=cfg))


# --- enrichment and scoring -----------------------------------------------------------------

def enrich_from_feed(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return enrichment.enrich_from_feed(_per_alert_iocs(spark, d, cfg=cfg), _feed(spark, d), cfg)


def enrich_iocs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return enrichment.enrich_iocs(_per_alert_iocs(spark, d, cfg=cfg), _feed(spark, d), cfg).drop(
        "vt_link", "enrichment_source")


def alert_evidence(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).evidence


def score_alerts(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).scores.select(
        "alert_id", "score", "detection_part", "abuse_part", "tactic_part", "type_part", "source_part",
        "hint_boost")


def classify_severity(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).scores.select("alert_id", "score", "severity")


def recommend_actions(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).scores.select("alert_id", "severity", "recommended_action")


def alert_intel_coverage(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Feed coverage per alert source and type over the clean alerts."""
    t = alert_triage(spark, d, cfg=cfg)
    return enrichment.intel_coverage(t.alerts, t.reports)


def map_techniques(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).techniques.select("alert_id", "rank", "technique_id", "tactic", "severity")


def backfill_tactic(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg).tactics


# --- response planning ----------------------------------------------------------------------

def plan_tickets(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg)
    return response.plan_tickets(t.scores, cfg).select("alert_id", "action_id", "action_type", "target", "status")


def plan_ip_blocks(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg, reuse=True)
    return response.plan_ip_blocks(t.scores, t.reports, cfg).select(
        "alert_id", "target", "ioc_pos", "action_id", "action_type", "status")


def plan_sinkholes(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg, reuse=True)
    return response.plan_sinkholes(t.scores, t.reports, cfg).select(
        "alert_id", "target", "ioc_pos", "action_id", "action_type", "status")


def plan_quarantines(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg)
    return response.plan_quarantines(t.scores, cfg).select(
        "alert_id", "target", "target_is_internal", "action_id", "action_type", "status")


def plan_responses(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return alert_triage(spark, d, cfg=cfg, reuse=True).actions.select(
        "alert_id", "action_pos", "action_id", "action_type", "target", "status")


# --- incidents and run outputs --------------------------------------------------------------

def build_incidents(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return T.build_incidents(T.per_alert(alert_triage(spark, d, cfg=cfg, reuse=True)), cfg)


def run_metrics(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return T.run_metrics(T.per_alert(alert_triage(spark, d, cfg=cfg, reuse=True)), cfg)


def notification_outbox(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    rows = T.per_alert(alert_triage(spark, d, cfg=cfg, reuse=True))
    return sinks.write_outbox(spark, T.notification_payloads(rows), sinks.run_folder(spark, d, "alerts", cfg))


def write_incidents(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    rows = T.per_alert(alert_triage(spark, d, cfg=cfg, reuse=True))
    return sinks.write_incidents(spark, T.incident_documents(rows, cfg),
                                 sinks.run_folder(spark, d, "alerts", cfg))


def incident_table(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    rows = T.per_alert(alert_triage(spark, d, cfg=cfg, reuse=True))
    return sinks.append_incident_history(
        spark, T.incident_documents(rows, cfg), load_table(spark, d, "incident_files"),
        sinks.history_folder(spark, d, "alerts"), sinks.run_key(spark, d, "alerts", cfg))


def action_audit(spark: SparkSession, d: str, run: str | None = None, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg, reuse=True)
    return sinks.append_audit(spark, t.actions, sinks.dataset_folder(spark, d),
                              run or sinks.run_id(d, "alerts", cfg), cfg, sinks.run_key(spark, d, "alerts", cfg))


# --- end-to-end triage ----------------------------------------------------------------------

def triage_alert_files(spark: SparkSession, d: str, scope: str = "alert", cfg: config.TriageConfig = CFG) -> DataFrame:
    return sinks.run_alert_triage(spark, d, scope, cfg)


def triage_alert_files_run_scope(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return sinks.run_alert_triage(spark, d, "run", cfg)


def triage_network_logs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return sinks.run_log_triage(spark, d, cfg)


def replay_daily_runs(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Metrics of one triage run per landing day; days that ran before are not run again."""
    return daily.run_days(load_table(spark, d, "raw_alerts"), _feed(spark, d), *_catalog(spark, d),
                          sinks.output_dir(spark, sinks.dataset_key(d), "daily"), cfg)


def import_run_history(spark: SparkSession, d: str, writers: int = 4) -> DataFrame:
    """The incidents of all runs in the report history, each stored once."""
    return sinks.import_runs(load_table(spark, d, "report_history"),
                             sinks.output_dir(spark, sinks.dataset_key(d), "imported_reports"), writers)


# --- stored incident views ------------------------------------------------------------------

def _files(spark: SparkSession, d: str) -> DataFrame:
    return load_table(spark, d, "incident_files")


def incident_alerts(spark: SparkSession, d: str) -> DataFrame:
    return views.incident_alerts(_files(spark, d))


def incident_iocs(spark: SparkSession, d: str) -> DataFrame:
    return views.incident_iocs(_files(spark, d))


def incident_actions(spark: SparkSession, d: str) -> DataFrame:
    return views.incident_actions(_files(spark, d))


def incident_kpis(spark: SparkSession, d: str) -> DataFrame:
    return views.incident_kpis(_files(spark, d))


def severity_distribution(spark: SparkSession, d: str) -> DataFrame:
    return views.severity_distribution(_files(spark, d))


def tactic_distribution(spark: SparkSession, d: str) -> DataFrame:
    return views.tactic_distribution(_files(spark, d))


def triage_queue(spark: SparkSession, d: str) -> DataFrame:
    return views.triage_queue(_files(spark, d))


def malicious_iocs(spark: SparkSession, d: str) -> DataFrame:
    return views.malicious_iocs(_files(spark, d))


# --- provider intel -------------------------------------------------------------------------

def _responses(spark: SparkSession, d: str) -> DataFrame:
    return load_table(spark, d, "intel_responses")


def _needed_keys(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return providers.needed_keys(extraction.extract_alert_iocs(clean_alerts(spark, d, cfg=cfg)))


def plan_lookups(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    keys = extraction.extract_alert_iocs(clean_alerts(spark, d, cfg=cfg)).select("ioc_type", F.col("value").alias("ioc_value"))
    return providers.plan_lookups(keys.distinct())


def flatten_scan_reports(spark: SparkSession, d: str) -> DataFrame:
    return providers.flatten_scan_reports(_responses(spark, d))


def flatten_abuse_reports(spark: SparkSession, d: str) -> DataFrame:
    return providers.flatten_abuse_reports(_responses(spark, d))


def flatten_pulse_reports(spark: SparkSession, d: str) -> DataFrame:
    return providers.flatten_pulse_reports(_responses(spark, d))


def consolidate_intel(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return providers.consolidate_intel(_responses(spark, d), cfg.run_ts)


def enrich_from_providers(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return sinks.run_provider_enrichment(spark, d, _needed_keys(spark, d, cfg=cfg), _responses(spark, d), cfg)


def refresh_intel(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Fresh-or-lookup decision per needed indicator; new complete results for
    the indicators without a fresh entry are appended to the intel history."""
    needed = _needed_keys(spark, d, cfg=cfg)
    known = load_table(spark, d, "intel_cache").unionByName(sinks.intel_history(spark, d, cfg.run_ts).drop("run_ts"))
    decision = providers.refresh_intel(needed, known, cfg.run_ts,
                                       cfg.intel_ttl_seconds, "api")
    return sinks.append_fresh_intel(spark, d, decision, _responses(spark, d), cfg)


def update_feed(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Publish the next version of the feed as a table of its own; the landed one stays as it is."""
    return sinks.publish_feed(spark, providers.update_feed(_feed(spark, d), _responses(spark, d), cfg.run_ts),
                              sinks.run_folder(spark, d, "feed", cfg))


def compact_intel_history(spark: SparkSession, d: str) -> DataFrame:
    """Periods of equal verdicts per indicator and source, as stored for quick lookups."""
    folder = sinks.publish_once(spark, sinks.run_folder(spark, d, "intel_periods", CFG),
                                lambda path: intel_store.write_compacted(load_table(spark, d, "intel_cache"), path))
    return intel_store.read_compacted(spark, folder).select(
        "ioc_type", "ioc_value", "enrichment_source", "valid_from", "valid_to", "is_malicious", "entries",
        F.col("entry_id").alias("last_entry_id"), F.col("fetched_at").alias("last_fetched_at"))


def rolling_ioc_counts(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    """Indicators per day and type, and different values over 1, 7 and 30 days; days summarised before are not read again."""
    root = os.path.join(sinks.run_folder(spark, d, "ioc_days", cfg), "summaries")
    landed = load_table(spark, d, "raw_alerts").select("record_id", F.to_date("landed_at").alias("day"))
    done = history.stored_runs(spark, root).select(F.substring("run", 1, 10).cast("date").alias("day"))
    days = [r["day"] for r in landed.select("day").distinct().join(done, "day", "left_anti").collect()]
    if days:
        iocs = _per_alert_iocs(spark, d, cfg=cfg)
        rolling.summarise_days(iocs.join(landed, iocs["seq"] == landed["record_id"]), root, days)
    return rolling.rolling_counts(spark, root)


# --- questions across incidents and logs ----------------------------------------------------

def source_noise_ranking(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return hunting.source_noise_ranking(alert_triage(spark, d, cfg=cfg).scores)


def repeat_offenders(spark: SparkSession, d: str, min_incidents: int = 2) -> DataFrame:
    return hunting.repeat_offenders(load_table(spark, d, "report_history"), min_incidents)


def reopen_incidents(spark: SparkSession, d: str) -> DataFrame:
    return hunting.reopen_incidents(load_table(spark, d, "incident_files"), _feed(spark, d))


def incident_campaigns(spark: SparkSession, d: str) -> DataFrame:
    return hunting.incident_campaigns(load_table(spark, d, "incident_files"))


def exposed_hosts(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    return hunting.exposed_hosts(read_logs(spark, d), detect_all(spark, d, cfg=cfg), _feed(spark, d))


def investigate_alerts(spark: SparkSession, d: str, window_hours: int = 24, cfg: config.TriageConfig = CFG) -> DataFrame:
    return log_context.investigate_alerts(clean_alerts(spark, d, cfg=cfg), read_logs(spark, d), window_hours)


def attack_chains(spark: SparkSession, d: str, gap_hours: int = 72, min_tactics: int = 2,
                  cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg)
    alerts = t.alerts.drop("mitre_tactic").join(t.tactics, "alert_id").join(t.scores.select("alert_id", "score"), "alert_id")
    return hunting.attack_chains(alerts, gap_hours, min_tactics)


def alert_patterns(spark: SparkSession, d: str, cfg: config.TriageConfig = CFG) -> DataFrame:
    t = alert_triage(spark, d, cfg=cfg)
    return hunting.alert_patterns(t.alerts.join(t.scores.select("alert_id", "severity"), "alert_id"))
