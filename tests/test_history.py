"""The append-only tables: several writers at once, whole runs, and daily triage over several days."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from alertsmith import jobs
from alertsmith.operators.cleaning import dedup_alerts
from alertsmith.plans import daily, sinks
from alertsmith.sources.alerts import read_alerts

ROW = "incident_id string, text string"


def test_imported_runs_keep_the_smallest_row_of_each_incident(spark, scratch):
    # Made-up reports; the last two have no run of their own.
    def doc(at):
        return json.dumps({"generated_at": at})

    reports = spark.createDataFrame([
        (5, "A", doc("2026-03-02"), "2026-03-01T00:00:00.5+02:00"), (1, "A", doc("2026-03-03"), "2026-03-01T00:00:00"), (2, "B", doc("2026-03-02"), "x"),
        (3, "C", doc(7), None), (4, "D", '{"generated_at": "2026', None), (6, "B", None, None)],
        "row_id long, incident_id string, raw_report_json string, timestamp string").selectExpr(
        "*", "'n' as alert_name", "'LOW' as severity", "1.0D as score", "'t' as mitre_tactic")
    for writers in (3, 1):
        got = sinks.import_runs(reports, f"{scratch}/imported-{writers}", writers)
        want = [("A", 1, "2026-03-03", dt.datetime(2026, 3, 1)), ("B", 2, "2026-03-02", None), ("C", 3, None, None), ("D", 4, None, None)]
        assert sorted((r["incident_id"], r["row_id"], r["generated_at"], r["timestamp"]) for r in got.collect()) == want
        assert sinks.import_runs(reports, f"{scratch}/imported-{writers}", 2).count() == 4


def test_the_incident_table_depends_on_its_tables_alone(spark, scratch, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    alone = jobs.incident_table(spark, tables)
    expected = {r["incident_id"]: r for r in alone.collect()}
    spark.conf.set("alertsmith.output.dir", f"{scratch}/after-logs")
    jobs.triage_network_logs(spark, tables)
    after = {r["incident_id"]: r for r in jobs.incident_table(spark, tables).collect()}
    assert after == expected
    assert spark.sql("SELECT count(*) FROM incident_reports").first()[0] > len(after)


def test_the_file_changed_first_gives_the_incident(spark):
    # Made-up documents that share an incident id.
    files = [(f"{n}.json", dt.datetime(2026, 3, day), json.dumps({"incident_id": "I", "summary": {"name": n}}))
             for n, day in (("a", 3), ("c", 2), ("b", 2))]
    rows = sinks.seed_history(spark.createDataFrame(files, "file_path string, modified_at timestamp, content string")).collect()
    assert [r["alert_name"] for r in rows] == ["b"]


def test_daily_triage_parses_each_record_once(spark, scratch, data_dir, monkeypatch):
    plans, tag = [], daily.cleaning.tag_records

    def noted(parsed):
        plans.append(parsed._jdf.queryExecution().optimizedPlan().toString())
        return tag(parsed)

    monkeypatch.setattr(daily.cleaning, "tag_records", noted)
    jobs.replay_daily_runs(spark, os.path.join(data_dir, "sf0.001"))
    assert len(plans) == 1 and "from_json" not in plans[0]
