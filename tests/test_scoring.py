"""Scores, bands, advice and address classes, checked against hand-derived values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.addresses import is_internal, is_private
from alertsmith.functions.numeric import round_half_even_2
from alertsmith.operators import scoring

SCHEMA = "alert_id string, mitre_tactic string, source string, severity_hint string, max_ratio double, " \
         "max_abuse int, max_type_risk int"


def _score(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["alert_id"]: r for r in scoring.score_alerts(df).collect()}


def test_edr_alert_without_tactic_or_indicators_is_low(spark):
    r = _score(spark, [("a", None, "edr", "medium", 0.0, 0, 10)])["a"]
    assert (r["score"], r["severity"]) == (20.0, "LOW")
    assert (r["tactic_part"], r["type_part"], r["source_part"]) == (10.0, 1.0, 9.0)


def test_malicious_ip_raises_the_score(spark):
    rows = [("base", None, "other", "medium", 0.0, 0, 10),
            ("ip", None, "other", "medium", 50 / 90, 0, 50)]
    out = _score(spark, rows)
    assert (out["base"]["score"], out["base"]["severity"]) == (16.0, "INFO")
    assert out["ip"]["detection_part"] == 22.22
    assert (out["ip"]["score"], out["ip"]["severity"]) == (42.22, "MEDIUM")


def test_critical_hint_boost_applies_only_below_eighty(spark):
    rows = [("b79", "Impact", "edr", "CRITICAL", 0.5, 55, 90),   # 20 + 11 + 19 + 9 + 9 = 68
            ("b80", "Impact", "edr", "critical", 0.5, 100, 90),  # 20 + 20 + 19 + 9 + 9 = 77 -> 92
            ("n80", "Impact", "edr", "critical", 0.5, 115, 90)]  # 20 + 23 + 19 + 9 + 9 = 80, no boost
    out = _score(spark, rows)
    assert (out["b79"]["score"], out["b79"]["hint_boost"], out["b79"]["severity"]) == (83.0, 15.0, "CRITICAL")
    assert (out["b80"]["score"], out["b80"]["severity"]) == (92.0, "CRITICAL")
    assert (out["n80"]["score"], out["n80"]["hint_boost"], out["n80"]["severity"]) == (80.0, 0.0, "CRITICAL")


@pytest.mark.parametrize("score,label", [(80.0, "CRITICAL"), (79.99, "HIGH"), (60.0, "HIGH"), (59.99, "MEDIUM"),
                                         (40.0, "MEDIUM"), (20.0, "LOW"), (19.99, "INFO"), (0.0, "INFO")])
def test_bands_have_inclusive_floors(spark, score, label):
    df = spark.createDataFrame([("a", score)], "alert_id string, score double")
    assert scoring.classify_severity(df).collect()[0]["severity"] == label


def test_advice_by_upper_cased_label(spark):
    df = spark.createDataFrame([("a", "critical"), ("b", "Low"), ("c", "weird")], "alert_id string, severity string")
    got = {r["alert_id"]: r["recommended_action"] for r in scoring.recommend_actions(df).collect()}
    assert got["a"].startswith("IMMEDIATE ESCALATION")
    assert got["b"] == "Log and monitor. Close if no further activity."
    assert got["c"] == "Review alert."


def test_rounding_matches_python_round_on_doubles(spark):
    rnd = random.Random(7)
    values = [m / t * 100 * 0.4 for t in range(1, 120) for m in range(0, t + 1)]
    values += [2.675, 1.125, 0.125, 0.375, 0.005, 0.015, 0.0049999, 79.995, 99.995]
    values += [rnd.uniform(0, 100) for _ in range(2000)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


CASES = [("10.0.0.1", True, True), ("192.168.1.5", True, True), ("172.16.0.5", True, True),
         ("172.31.255.255", True, True), ("8.8.8.8", False, False), ("172.8.0.1", False, False),
         ("not-an-ip", False, False), ("", False, False), ("203.0.113.7", True, True),
         ("192.0.0.9", False, False), ("192.0.0.8", True, True), ("100.64.0.1", False, False),
         ("224.0.0.1", False, False), ("240.0.0.1", True, True), ("255.255.255.255", True, True),
         ("10.0.0.256", True, False), ("172.20.1", True, False), ("2001:db8::1", False, False),
         ("198.18.0.0", True, True), ("198.20.0.0", False, False), ("172.15.255.255", False, False)]


def test_private_and_internal_addresses(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in CASES], "a string")
    got = [(r[0], r[1], r[2]) for r in df.select("a", is_private(F.col("a")), is_internal(F.col("a"))).collect()]
    assert got == CASES


def test_intel_coverage_against_a_plain_count(spark):
    from alertsmith.operators.enrichment import intel_coverage

    alerts = spark.createDataFrame([("a", "edr", "ransomware"), ("b", "edr", "ransomware"), ("c", "dns", "unknown"),
                                    ("d", "edr", "ransomware")], "alert_id string, source string, alert_type string")
    reports = spark.createDataFrame([("a", True, False), ("a", False, False), ("b", True, True), ("c", False, False)],
                                    "alert_id string, intel_hit boolean, is_malicious boolean")
    got = {(r["source"], r["alert_type"]): (r["alerts"], r["alerts_with_hit"], r["alerts_with_malicious"],
                                            r["hit_share"]) for r in intel_coverage(alerts, reports).collect()}
    rows = {"a": [(True, False), (False, False)], "b": [(True, True)], "c": [(False, False)], "d": []}
    want = {}
    for aid, src, typ in [("a", "edr", "ransomware"), ("b", "edr", "ransomware"), ("c", "dns", "unknown"),
                          ("d", "edr", "ransomware")]:
        n, h, m = want.get((src, typ), (0, 0, 0))
        want[(src, typ)] = (n + 1, h + any(x for x, _ in rows[aid]), m + any(y for _, y in rows[aid]))
    assert got == {k: (n, h, m, round(h / n, 4)) for k, (n, h, m) in want.items()}


def test_parts_of_listed_values_are_not_rounded_for_every_alert(spark):
    rows = spark.createDataFrame([("Impact", "EDR"), ("no such tactic", None), (None, "firewall")], "mitre_tactic string, source string")
    parts = rows.select(*scoring.score_parts()[2::2])
    cfg = config.DEFAULT
    assert [tuple(r) for r in parts.collect()] == [
        (round(cfg.tactic_scores.get(t, cfg.tactic_default) * cfg.weights["tactic"], 2),
         round(cfg.source_priority.get((s or "").lower(), cfg.source_default) * cfg.weights["source"], 2))
        for t, s in [("Impact", "EDR"), ("no such tactic", None), (None, "firewall")]]
    assert "POWER" not in parts._jdf.queryExecution().optimizedPlan().toString()
