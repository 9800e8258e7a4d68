"""Write-once outputs: reruns store nothing twice, cut-short attempts are never read,
and the incident history refuses stored ids."""

from __future__ import annotations

import os

from alertsmith import jobs
from alertsmith.plans import sinks


def test_publish_once_skips_a_committed_output(spark, scratch):
    folder = os.path.join(scratch, "out")
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)

    first = sinks.publish_once(spark, folder, write)
    second = sinks.publish_once(spark, folder, write)
    assert first == second and len(calls) == 1
    assert spark.read.parquet(first).count() == 3


def test_an_attempt_cut_short_is_ignored(spark, scratch):
    folder = os.path.join(scratch, "out")
    # an attempt folder without a commit marker, as a stopped job leaves it
    spark.range(5).write.parquet(os.path.join(folder, "attempt-0000"))
    assert sinks.committed_attempt(spark, folder) is None
    path = sinks.publish_once(spark, folder, lambda p: spark.range(2).write.parquet(p))
    assert spark.read.parquet(path).count() == 2
    assert sinks.published(spark, scratch) == [path]


def test_reruns_of_triage_outputs_add_nothing(spark, scratch, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    history1 = jobs.incident_table(spark, tables)
    n1 = history1.count()
    stored = spark.read.parquet(os.path.join(tables, "incident_files.parquet")).count()
    alerts = jobs.normalize_alerts(spark, tables).count()
    assert alerts <= n1 <= stored + alerts
    assert history1.select("incident_id").distinct().count() == n1
    assert jobs.incident_table(spark, tables).count() == n1
    audit1 = jobs.action_audit(spark, tables).count()
    assert jobs.action_audit(spark, tables).count() == audit1 == jobs.plan_responses(spark, tables).count()
    written = jobs.write_incidents(spark, tables)
    assert written.count() == alerts == written.select("incident_id").distinct().count()
    assert jobs.write_incidents(spark, tables).count() == alerts
    assert spark.sql("SELECT count(*) FROM incident_reports").collect()[0][0] == n1
