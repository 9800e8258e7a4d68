"""Physical plans of the jobs: no Python evaluation, no cartesian product or
nested-loop join, and scans that read only the columns they need."""

from __future__ import annotations

import os

import pytest

from alertsmith import jobs

JOBS = ("read_logs", "detect_all", "detect_brute_force", "detect_lateral_movement", "classify_addresses",
        "ingest_tally", "extract_alert_iocs", "dedup_iocs", "enrich_iocs", "score_alerts", "map_techniques",
        "plan_responses", "build_incidents", "consolidate_intel", "plan_lookups", "incident_iocs",
        "incident_kpis", "approx_ioc_summary", "ssh_bruteforce_urgency")

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_pair_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


def test_brute_force_scan_reads_only_the_rule_columns(spark, data_dir):
    plan = _plan(jobs.detect_brute_force(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for unused in ("url", "attachment", "protocol", "src_port", "bytes"):
        assert all(f"{unused}:" not in s for s in schemas), unused


def test_triage_parses_no_record_again_for_its_outputs(spark, data_dir):
    rows = jobs.recommend_actions(spark, os.path.join(data_dir, "sf0.001"))
    assert "from_json" not in rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ("recommend_actions", "run_metrics"))
def test_triage_keeps_no_table_in_the_executors_memory(spark, data_dir, name):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = set(held())
    getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert set(held()) <= before
