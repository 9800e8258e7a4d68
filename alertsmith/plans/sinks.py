"""Side outputs of the triage runs, written so that a rerun stores nothing twice.

Every output of a run is *published once*: it is written into a fresh attempt
folder, and only after that write succeeds is a one-row ``committed`` marker
table written beside it naming the attempt. Readers follow the marker, so an
attempt that was cut short is never read, and a rerun after a stop skips the
outputs that were already committed and redoes only the rest. Nothing is ever
deleted or rewritten in place; the layout works on any file system Spark can
write to.

Outputs live under ``<shared folder>/<dataset key>/``, where the shared folder
is the session's ``spark.checkpoint.dir`` (see :mod:`alertsmith.session`) and
the dataset key identifies the input tables, so runs over different inputs
never mix.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from alertsmith import config
from alertsmith.functions.json_text import json_object
from alertsmith.functions.timeparse import parse_iso_time
from alertsmith.operators import detection
from alertsmith.plans import history
from alertsmith.plans import triage as T
from alertsmith.session import output_dir
from alertsmith.sources import alerts as alert_src
from alertsmith.sources import incidents as incident_src
from alertsmith.sources import intel
from alertsmith.sources.tables import INTEL_CACHE, INTEL_FEED, load_table, table_path


# --- folders and write-once publishing ------------------------------------------------------

RUN_TABLES = ("netlogs", "raw_alerts", "intel_feed", "intel_responses", "intel_cache", "attack_techniques",
              "attack_links", "incident_files")


def dataset_key(tables_dir: str) -> str:
    """Names the folder of tables; addresses with a scheme don't depend on the working directory."""
    address = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(address.encode()).hexdigest()[:12]


def input_state(spark: SparkSession, tables_dir: str, cfg: config.TriageConfig) -> str:
    """Changes whenever a file of the landed tables or a parameter of the run does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, name) for name in RUN_TABLES])
             .select(F.xxhash64(F.regexp_extract("path", r"[^/]*/?[^/]*$", 0), "modificationTime", "length").alias("h")))
    listed = files.agg(F.count("*").alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{listed['n']} {listed['h']} {cfg!r}".encode()).hexdigest()[:12]


def dataset_folder(spark: SparkSession, tables_dir: str) -> str:
    return output_dir(spark, dataset_key(tables_dir))


def run_id(tables_dir: str, kind: str, cfg: config.TriageConfig) -> str:
    return f"{kind}-{cfg.run_ts:%Y%m%dT%H%M%S}"


def run_folder(spark: SparkSession, tables_dir: str, kind: str, cfg: config.TriageConfig) -> str:
    return os.path.join(dataset_folder(spark, tables_dir), "runs", run_key(spark, tables_dir, kind, cfg))


def run_key(spark: SparkSession, tables_dir: str, kind: str, cfg: config.TriageConfig) -> str:
    """A run over the same files with the same parameters has the same key and reuses its outputs."""
    return f"{run_id(tables_dir, kind, cfg)}-{input_state(spark, tables_dir, cfg)}"


_ATTEMPT = re.compile(r"^(.*)/committed/attempt=(attempt-[0-9a-f]+)/")

_MARKER_SCHEMA = "n int, attempt string"


def _markers(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Committed attempt per output folder for the marker folders matching
    ``pattern``, found by listing files; no Spark job runs."""
    try:
        files = (spark.read.schema(_MARKER_SCHEMA).option("recursiveFileLookup", "true")
                 .parquet(pattern).inputFiles())
    except AnalysisException:
        return {}
    found: dict[str, str] = {}
    for f in files:
        m = _ATTEMPT.match(f)
        if m:
            folder, attempt = m.group(1), m.group(2)
            found[folder] = min(found.get(folder, attempt), attempt)
    return found


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder a published output's marker names, or None."""
    found = _markers(spark, os.path.join(folder, "committed"))
    if not found:
        return None
    return os.path.join(folder, min(found.values()))


def publish_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new attempt folder unless ``folder`` already
    holds a committed attempt; return the committed attempt's path.

    The marker is a one-row table partitioned by the attempt's name, so a
    listing of the marker folder tells which attempt is committed.
    """
    done = committed_attempt(spark, folder)
    if done:
        return done
    attempt = f"attempt-{uuid.uuid4().hex}"
    write(os.path.join(folder, attempt))
    spark.createDataFrame([(1, attempt)], _MARKER_SCHEMA).coalesce(1).write.mode("append") \
        .partitionBy("attempt").parquet(os.path.join(folder, "committed"))
    return committed_attempt(spark, folder)


def published(spark: SparkSession, root: str) -> list[str]:
    """Committed attempt folders of every output published directly under ``root``."""
    found = _markers(spark, os.path.join(root, "*", "committed"))
    return sorted(os.path.join(_local(folder), attempt) for folder, attempt in found.items())


def _local(uri: str) -> str:
    """A listed ``file:`` URI as a plain path; other schemes stay URIs."""
    return re.sub(r"^file:/+", "/", uri)


def _parquet(df: DataFrame) -> Callable[[str], None]:
    return lambda path: df.write.parquet(path)


# --- incident documents, history, audit, outbox -------------------------------------------

INCIDENT_JSON_OPTS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}


def write_incidents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each incident document as one JSON record, null fields kept,
    partitioned by ``event_date``; return what was read back."""
    path = publish_once(spark, os.path.join(folder, "incidents"),
                        lambda p: docs.drop("alert_id", "event_time").write.options(**INCIDENT_JSON_OPTS)
                        .partitionBy("event_date").json(p))
    back = spark.read.schema("incident_id string, summary struct<alert_id:string>, event_date date").json(path)
    return back.select("incident_id", F.col("summary.alert_id").alias("alert_id"), "event_date")


HISTORY = ("incident_id string, alert_name string, severity string, score double, timestamp timestamp, "
           "mitre_tactic string, raw_report_json string")


def seed_history(files: DataFrame) -> DataFrame:
    """History rows of stored incident files that parse, one per incident id: the
    file changed first counts, among those changed at once the one with the smallest path."""
    docs = incident_src.valid_incidents(files)
    s = F.col("doc.summary")
    rows = docs.select(
        F.col("doc.incident_id").alias("incident_id"), s["name"].alias("alert_name"),
        s["severity"].alias("severity"), s["score"].alias("score"),
        F.coalesce(*[F.try_to_timestamp(s["timestamp"], F.lit(p)) for p in
                     ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX")])
         .alias("timestamp"),
        s["mitre_primary_tactic"].alias("mitre_tactic"), F.col("content").alias("raw_report_json"),
        "modified_at", "file_path")
    return history.first_of_each(rows, "incident_id", "modified_at", "file_path").drop("modified_at", "file_path")


def history_rows(docs: DataFrame) -> DataFrame:
    """Flat history rows of this run's incident documents."""
    return docs.select(
        "incident_id", F.col("summary.name").alias("alert_name"), F.col("summary.severity").alias("severity"),
        F.col("summary.score").alias("score"), F.col("event_time").alias("timestamp"),
        F.col("summary.mitre_primary_tactic").alias("mitre_tactic"),
        F.to_json(F.struct(*[c for c in docs.columns if c not in ("event_date", "alert_id", "event_time", "run")]),
                  {"ignoreNullFields": "false"}).alias("raw_report_json"), *(["run"] if "run" in docs.columns else []))


def import_runs(reports: DataFrame, root: str, writers: int = 4) -> DataFrame:
    """Bring the incidents of many earlier triage runs into one history, several runs at a time.

    A run is told by the text ``generated_at`` in its documents; rows without
    one, also those with a broken document, form a run of their own. Returned is the whole
    history, one row per incident id: of repeated ones that with the smallest
    ``row_id``, whichever run came first. Runs that are already stored are skipped.
    """
    doc = json_object(F.col("raw_report_json"), "generated_at:variant")
    rows = reports.withColumn("doc", doc).withColumn("generated_at", F.when(
        F.schema_of_variant("doc.generated_at") == "STRING", F.col("doc.generated_at").cast("string")))
    rows = rows.select("incident_id", "row_id", "generated_at", "alert_name", "severity", "score",
                       parse_iso_time(F.col("timestamp")).alias("timestamp"), "mitre_tactic", "raw_report_json",
                       F.coalesce(F.concat(F.lit("at-"), F.sha1("generated_at")), F.lit("undated")).alias("run"))
    runs = sorted(r["run"] for r in rows.select("run").distinct().collect())
    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(lambda part: history.append_runs(rows, root, F.col("run"), part), [runs[i::writers] for i in range(writers)]))
    schema = "incident_id string, row_id long, generated_at string, " + HISTORY.split(", ", 1)[1]
    return history.first_of_each(history.read_runs(reports.sparkSession, root, schema), "incident_id", "row_id").drop("run", "number")


def _content_key(files: DataFrame) -> str:
    """Changes with the rows of the table."""
    found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{found['n']} {found['h']}".encode()).hexdigest()[:12]


def append_incident_history(spark: SparkSession, docs: DataFrame, files: DataFrame, folder: str,
                            run: str, view: str = "incident_reports") -> DataFrame:
    """Append this run's incidents to the history, which starts from the stored incident files.

    Of an incident id that several runs bring, the row stored first counts for
    good. The temporary SQL view ``view`` shows the whole history, also of other
    runs that share the folder. Returned are the files' incidents and this
    run's, whatever else is stored.
    """
    root = os.path.join(folder, "incident_reports")
    seed = f"files-{_content_key(files)}"
    history.append_runs(seed_history(files), root, F.lit(seed), [seed])
    history.append_runs(history_rows(docs), root, F.lit(run), [run])
    stored = history.read_runs(spark, root, HISTORY)
    history.first_of_each(stored, "incident_id", "number").drop("run", "number").createOrReplaceTempView(view)
    own = history.read_runs(spark, root, HISTORY, [seed, run]).withColumn("later", F.col("run") != seed)
    return history.first_of_each(own, "incident_id", "later").drop("run", "number", "later")


def append_audit(spark: SparkSession, actions: DataFrame, folder: str, run: str,
                 cfg: config.TriageConfig = config.DEFAULT, key: str | None = None) -> DataFrame:
    """Append the run's planned actions to the JSON Lines audit trail,
    partitioned by run_id; return the current run's entries."""
    rows = actions.select(F.lit(run).alias("run_id"), F.lit(cfg.run_ts).cast("timestamp").alias("run_ts"),
                          "alert_id", "action_pos", "action_id", "action_type", "target", "status", "details")
    path = publish_once(spark, os.path.join(folder, "audit", f"run_id={key or run}"),
                        lambda p: rows.drop("run_id").write.json(p))
    back = spark.read.schema("run_ts timestamp, alert_id string, action_pos int, action_id string, "
                             "action_type string, target string, status string, details string").json(path)
    return back.select(F.lit(run).alias("run_id"), "alert_id", "action_pos", "action_type", "target", "status")


def write_outbox(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Write one notification payload per alert to the outbox table."""
    path = publish_once(spark, os.path.join(folder, "outbox"), _parquet(payloads))
    return spark.read.parquet(path)


def publish_feed(spark: SparkSession, updates: DataFrame, folder: str) -> DataFrame:
    """Write the entries of an updated feed as a landed table ``intel_feed`` in a new folder; return them with their changes.

    Earlier versions stay where they are, so each can still be read.
    """
    def write(path: str) -> None:
        updates.write.parquet(os.path.join(path, "changes"))
        entries = spark.read.parquet(os.path.join(path, "changes")).select(*INTEL_FEED.names)
        entries.write.parquet(table_path(path, "intel_feed"))

    return spark.read.parquet(os.path.join(publish_once(spark, os.path.join(folder, "feed"), write), "changes"))


# --- end-to-end runs ------------------------------------------------------------------------

def _feed_and_catalog(spark: SparkSession, d: str):
    return (intel.read_intel_feed(load_table(spark, d, "intel_feed")),
            load_table(spark, d, "attack_techniques"), load_table(spark, d, "attack_links"))


def history_folder(spark: SparkSession, d: str, kind: str) -> str:
    """Folder of the incident history; runs that give an alert another set of indicators keep their own."""
    return os.path.join(dataset_folder(spark, d), "alerts_runscope" if kind == "alerts_runscope" else "history")


def publish_triage(spark: SparkSession, triage: Callable[[], T.Triage], d: str, kind: str,
                   cfg: config.TriageConfig) -> DataFrame:
    """Materialise the per-alert ledger once, then publish every side output
    from it: incident documents, history, audit trail, outbox and metrics.

    The ledger is the run's lineage cut: later outputs, and a rerun after a
    stop, read it back instead of recomputing extraction and enrichment, so ``triage`` is called only without one.
    """
    folder = run_folder(spark, d, kind, cfg)
    run, key = run_id(d, kind, cfg), os.path.basename(folder)
    ledger_path = publish_once(spark, os.path.join(folder, "ledger"),
                               lambda p: T.per_alert(triage()).write.parquet(p))
    ledger = spark.read.parquet(ledger_path)
    actions = ledger.select("alert_id", F.posexplode("actions").alias("action_pos", "a")).select(
        "alert_id", F.col("action_pos").cast("int").alias("action_pos"), "a.action_id",
        F.col("a.type").alias("action_type"), "a.target", "a.status", "a.details")
    docs = T.incident_documents(ledger, cfg)
    write_incidents(spark, docs, folder)
    append_incident_history(spark, docs, load_table(spark, d, "incident_files"),
                            history_folder(spark, d, kind), key)
    append_audit(spark, actions, dataset_folder(spark, d), run, cfg, key)
    write_outbox(spark, T.notification_payloads(ledger), folder)
    publish_once(spark, os.path.join(folder, "metrics"), _parquet(T.run_metrics(ledger, cfg)))
    return ledger


def run_alert_triage(spark: SparkSession, d: str, scope: str = "alert",
                     cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Raw alert records to incidents, with every side output published once."""
    from alertsmith.operators import cleaning

    kind = "alerts" if scope == "alert" else "alerts_runscope"
    folder = run_folder(spark, d, kind, cfg)
    parsed = alert_src.read_alerts(load_table(spark, d, "raw_alerts"))
    claims = spark.read.parquet(publish_once(spark, os.path.join(folder, "claims"), _parquet(
        cleaning.without_read_bodies(cleaning.with_event_time(cleaning.claim_alert_ids(parsed))))))
    publish_once(spark, os.path.join(folder, "rejects"),
                 _parquet(cleaning.alert_rejects(cleaning.tag_records(parsed), claims)))
    alerts = cleaning.normalize_alerts(claims, cfg).withColumn("seq", F.col("record_id"))
    alerts = spark.read.parquet(publish_once(spark, os.path.join(folder, "alerts"), _parquet(alerts)))
    iocs = spark.read.parquet(publish_once(spark, os.path.join(folder, "iocs"),
                                           _parquet(T.scoped_iocs(alerts, scope, cfg.context_window))))
    feed, tech, links = _feed_and_catalog(spark, d)
    ledger = publish_triage(spark, lambda: T.triage(alerts, feed, tech, links, cfg, scope, iocs=iocs), d, kind, cfg)
    return T.summary(ledger)


def detected_alerts(logs: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Detections as triage input; they skip validation and normalisation."""
    det = detection.detect_all(logs, cfg.rules, cfg.run_ts, with_name=True)
    rule_no = F.array_position(F.array(*[F.lit(r) for r in detection.RULE_ORDER]), F.col("rule"))
    return det.select(
        detection.detection_alert_id(cfg.run_ts).alias("alert_id"),
        F.struct(rule_no.alias("rule_no"), F.col("anchor_log_id")).alias("seq"),
        "event_time", "alert_name", F.col("rule").alias("alert_type"), "source", "severity_hint", "raw_log",
        "src_ip", "dst_ip", F.lit(None).cast("string").alias("user"), "mitre_tactic",
        "rule", "anchor_log_id", "hits")


def run_log_triage(spark: SparkSession, d: str, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Network logs to detected alerts to incidents, with side outputs."""
    from alertsmith.sources import logs as log_src

    kind = "logs"
    folder = run_folder(spark, d, kind, cfg)
    det_path = publish_once(spark, os.path.join(folder, "detections"),
                            _parquet(detected_alerts(log_src.bind_logs(load_table(spark, d, "netlogs")), cfg)))
    det = spark.read.parquet(det_path)
    iocs = spark.read.parquet(publish_once(spark, os.path.join(folder, "iocs"),
                                           _parquet(T.scoped_iocs(det, "alert", cfg.context_window))))
    feed, tech, links = _feed_and_catalog(spark, d)
    ledger = publish_triage(spark, lambda: T.triage(det, feed, tech, links, cfg, "alert", iocs=iocs), d, kind, cfg)
    return (ledger.join(det.select("alert_id", "rule", "anchor_log_id", "hits"), "alert_id")
            .select("rule", "anchor_log_id", "src_ip", "dst_ip", "hits", "score", "severity",
                    F.col("final_tactic").alias("mitre_tactic"), "n_actions"))


def run_provider_enrichment(spark: SparkSession, d: str, needed: DataFrame, responses: DataFrame,
                            cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Publish the lookup plan, consolidate the landed responses for the needed
    indicators, and append complete results to the intel history."""
    from alertsmith.operators import providers

    folder = run_folder(spark, d, "intel", cfg)
    needed = spark.read.parquet(publish_once(spark, os.path.join(folder, "needed"), _parquet(needed)))
    publish_once(spark, os.path.join(folder, "lookup_plan"), _parquet(providers.plan_lookups(needed)))
    result = providers.enrich_from_providers(needed, responses, cfg.run_ts)
    res_path = publish_once(spark, os.path.join(folder, "results"), _parquet(result))
    result = spark.read.parquet(res_path)
    append_intel(spark, d, result, os.path.basename(folder), cfg)
    return result.drop("fetched_at")


def intel_history(spark: SparkSession, d: str, before=None) -> DataFrame:
    """Results that runs have added to the stored intel, with its columns and ``run_ts``; only of runs before a time if one is given."""
    schema = T_.StructType([*INTEL_CACHE.fields, T_.StructField("run_ts", T_.TimestampType())])
    paths = published(spark, os.path.join(dataset_folder(spark, d), "intel_history"))
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col("run_ts") < F.lit(before).cast("timestamp"))


def append_intel(spark: SparkSession, d: str, results: DataFrame, key: str, cfg: config.TriageConfig) -> None:
    """Add complete results that aren't stored yet, each with the time of its own responses."""
    rows = results.filter("complete").withColumns({
        "entry_id": F.xxhash64("ioc_type", "ioc_value", "fetched_at"), "enrichment_source": F.lit("api"),
        "run_ts": F.lit(cfg.run_ts).cast("timestamp")}).select(*INTEL_CACHE.names, "run_ts")
    new = rows.join(intel_history(spark, d).select("entry_id"), "entry_id", "left_anti").select(*rows.columns)
    publish_once(spark, os.path.join(dataset_folder(spark, d), "intel_history", f"run={key}"), _parquet(new))


def append_fresh_intel(spark: SparkSession, d: str, decision: DataFrame, responses: DataFrame,
                       cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Append complete provider results for the indicators without a fresh
    stored entry to the intel history, once per run; stored entries are never
    rewritten. Returns the decision table as read back from the run's folder."""
    from alertsmith.operators import providers

    folder = run_folder(spark, d, "refresh", cfg)
    path = publish_once(spark, os.path.join(folder, "decision"), _parquet(decision))
    decision = spark.read.parquet(path)
    misses = decision.filter(~F.col("cached")).select("ioc_type", "ioc_value")
    append_intel(spark, d, providers.enrich_from_providers(misses, responses, cfg.run_ts), os.path.basename(folder), cfg)
    return decision
