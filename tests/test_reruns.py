"""A run over grown tables covers what has landed since, and a repeated run adds nothing."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from alertsmith import jobs
from alertsmith.functions.json_text import is_json_object
from alertsmith.functions.patterns import DOMAIN

TABLES = ("raw_alerts", "intel_feed", "attack_techniques", "attack_links", "incident_files", "netlogs", "intel_responses", "intel_cache")


def test_new_alerts_reach_every_output(spark, scratch, data_dir):
    folder = tempfile.mkdtemp(dir=scratch)
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        rows = rows.where("record_id < 20") if name == "raw_alerts" else rows.limit(50) if name == "incident_files" else rows
        rows.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    first = jobs.triage_alert_files(spark, folder).count()
    stored = spark.sql("select count(*) from incident_reports").first()[0]
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_alerts.parquet")).where("record_id between 20 and 39").coalesce(1) \
        .write.mode("append").parquet(os.path.join(folder, "raw_alerts.parquet"))
    second = jobs.triage_alert_files(spark, folder).count()
    alerts = jobs.normalize_alerts(spark, folder).count()
    assert first < second == alerts
    assert spark.sql("select count(*) from incident_reports").first()[0] == stored + second - first
    assert jobs.triage_alert_files(spark, folder).count() == second
    assert spark.sql("select count(*) from incident_reports").first()[0] == stored + second - first


def test_only_whole_standard_objects_are_json_objects(spark):
    texts = {'{"a": 1.10}': True, " {} \n": True, "{'a': 1}": False, '{"a": 1} x': False, '{"a": 1} {"b": 2}': False, "": False,
             '{"a": 1},{"b": 2}': False, '{"a": "x\ty"}': False, "[1]": False, "5": False, "null": False, '{"a": {"b": [1, {}]}}': True,
             '{"a":1}] x }': False, '{"a": NaN}': False, '{"a": 01}': False}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r["t"]: r["ok"] for r in rows.select("t", is_json_object(F.col("t")).alias("ok")).collect()}
    assert got == texts | {None: False}


def test_domain_names_of_any_length_match_whole(spark):
    name = "ab." * 5000 + "com"
    texts = [f"{name}", "see a.co.uk now", "a..b.com", "-x.com", "y-.com", "z" * 70 + ".com", "no.suffixhere"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.regexp_extract_all("t", F.lit(DOMAIN), 0).alias("d")).collect()
    assert [r["d"] for r in rows] == [[name], ["a.co"], ["b.com"], ["x.com"], [], [], []]


def test_long_texts_are_searched_for_domains_quickly(spark):
    texts = spark.range(4).selectExpr("concat(repeat('user admin-7 opened report_2026 from the office; ', 3600), id, '.example.com') as t")
    began = time.monotonic()
    rows = texts.select(F.regexp_extract_all("t", F.lit(DOMAIN), 0).alias("d")).collect()
    assert [r["d"] for r in rows] == [[f"{i}.example.com"] for i in range(4)] and time.monotonic() - began < 20


def test_long_runs_of_numbers_and_dots_are_passed_over(spark):
    texts = spark.range(4).selectExpr("concat(repeat('1.', 12000), ' ', id, '.example.com') as t")
    began = time.monotonic()
    rows = texts.select(F.regexp_extract_all("t", F.lit(DOMAIN), 0).alias("d")).collect()
    assert [r["d"] for r in rows] == [[f"{i}.example.com"] for i in range(4)] and time.monotonic() - began < 20
