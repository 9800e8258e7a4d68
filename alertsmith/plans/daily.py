"""Triage by landing day, each day a run of its own that knows what earlier ones did.

All days that haven't run yet are triaged in one pass: every alert carries the
time of its day's run, so a backlog costs one job and not one per day. A run
keeps its claimed alert ids, its rejected records, its incidents and its metrics,
each in an append-only table. The metrics come last and mark the day as done;
a day that was stopped before is worked out again and finds its own rows stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.text import strip_ws
from alertsmith.operators import cleaning
from alertsmith.plans import history, sinks
from alertsmith.plans import triage as T
from alertsmith.plans.staging import stored
from alertsmith.sources.alerts import read_alerts

CLAIMS = "alert_id string, record_id long"
REJECTS = "record_id long, reason string, missing array<string>, body string"
_COUNTS = ("total_alerts", "total_iocs", "malicious_iocs", "total_actions", "critical", "high", "medium", "low", "info")
METRICS = "run_date date, run_ts timestamp, records long, " + ", ".join(f"{c} long" for c in _COUNTS)


def _new_claims(parsed: DataFrame, days: DataFrame, earlier: DataFrame) -> DataFrame:
    """The first valid record of each trimmed id, by day and record, unless a run of an earlier day has claimed the id."""
    first = (cleaning.validate_alerts(parsed).join(days, "record_id").groupBy(strip_ws(F.col("alert_id")).alias("alert_id"))
             .agg(F.min(F.struct("run", "record_id")).alias("f")).select("alert_id", "f.*"))
    known = earlier.select(F.col("alert_id").alias("known"), F.col("run").alias("known_run"))
    return first.join(known, (F.col("alert_id") == F.col("known")) & (F.col("known_run") < F.col("run")), "left_anti")


def run_days(records: DataFrame, feed: DataFrame, techniques: DataFrame, links: DataFrame, folder: str,
             cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Triage every landing day of ``records`` that hasn't run yet; return the metrics of all runs.

    A day is a UTC date of ``landed_at``; its run's time is the midnight after it,
    and the run is named by its date. An id that an earlier run claimed is a duplicate.
    """
    spark = records.sparkSession
    roots = {name: os.path.join(folder, name) for name in ("claims", "rejects", "incident_reports", "metrics")}
    dated = records.withColumn("run", F.to_date("landed_at").cast("string"))
    done = history.stored_runs(spark, roots["metrics"]).select("run")
    landed = dated.groupBy("run").agg(F.count("*").alias("records")).join(done, "run", "left_anti").orderBy("run").collect()
    new = [r["run"] for r in landed]
    if new:
        own = dated.where(F.col("run").isin(new))
        # Claims, alerts and rejects each read the records, which take long to parse.
        days, parsed = own.select("record_id", "run"), stored(read_alerts(own), "day-parsed")
        claims = stored(_new_claims(parsed, days, history.read_runs(spark, roots["claims"], CLAIMS)), "day-claims")
        history.append_runs(claims, roots["claims"], F.col("run"), new)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        timed = cleaning.with_event_time(claims.join(parsed.drop("alert_id").repartition(tasks, "record_id"), "record_id"))
        timed = stored(cleaning.without_read_bodies(timed), "day-records")
        rejects = cleaning.alert_rejects(cleaning.tag_records(parsed), timed).join(days, "record_id")
        history.append_runs(rejects, roots["rejects"], F.col("run"), new)
        run_ts = F.date_add(F.col("run").cast("date"), 1).cast("timestamp")
        alerts = stored(cleaning.normalize_alerts(timed, cfg).join(claims.select("record_id", "run"), "record_id")
                        .withColumn("seq", F.col("record_id")).withColumn("run_ts", run_ts).repartition(tasks, "record_id", "alert_id"), "day-alerts")
        iocs = stored(T.scoped_iocs(alerts, "alert", cfg.context_window), "day-iocs")
        ledger = stored(T.per_alert(T.triage(alerts, feed, techniques, links, cfg, "alert", iocs=iocs)), "day-ledger")
        incidents = T.incident_documents(ledger, cfg).withColumn(
            "run", F.date_add(F.to_date("generated_at"), -1).cast("string"))
        history.append_runs(sinks.history_rows(incidents), roots["incident_reports"], F.col("run"), new)
        counts = spark.createDataFrame(landed, "run string, records long").withColumn("run_ts", run_ts)
        totals = counts.join(T.run_metrics(ledger, cfg, by=("run_ts",)), "run_ts", "left").fillna(0, list(_COUNTS))
        history.append_runs(totals.select("run", F.col("run").cast("date").alias("run_date"), "run_ts", "records", *_COUNTS),
                            roots["metrics"], F.col("run"), new)
    return history.read_runs(spark, roots["metrics"], METRICS).select("run_date", "run_ts", "records", *_COUNTS)
