"""Planned actions on made-up scored alerts and intel reports."""

from __future__ import annotations

from alertsmith.operators import response

SCORED = "alert_id string, alert_name string, alert_type string, severity string, src_ip string, dst_ip string"
REPORTS = "alert_id string, ioc_type string, value string, ioc_pos int, is_malicious boolean"


def test_playbook_order_and_target_rules(spark):
    scored = spark.createDataFrame([
        ("a", "n", "ransomware", "CRITICAL", "10.0.0.5", "45.0.0.1"),
        ("b", "n", "malware_detected", "CRITICAL", "45.0.0.2", "45.0.0.3"),
        ("c", "n", "lateral_movement", "CRITICAL", "", None),
        ("d", "n", "phishing_email", "HIGH", None, None),
        ("e", "n", "ransomware", "MEDIUM", "10.0.0.6", None),
        ("f", "n", "unknown", "LOW", None, None),
    ], SCORED)
    reports = spark.createDataFrame([
        ("a", "domain", "evil.top", 3, True), ("a", "ip", "45.0.0.1", 1, True), ("a", "url", "http://x", 2, True),
        ("d", "ip", "45.9.9.9", 0, False), ("d", "domain", "bad.xyz", 1, True),
        ("e", "ip", "45.7.7.7", 0, True),
    ], REPORTS)
    plan = response.plan_responses(scored, reports).collect()
    got = sorted((r["alert_id"], r["action_pos"], r["action_type"], r["target"]) for r in plan)
    assert got == [
        ("a", 0, "create_ticket", "ITSM_SYSTEM"), ("a", 1, "firewall_block", "45.0.0.1"),
        ("a", 2, "dns_sinkhole", "evil.top"), ("a", 3, "endpoint_quarantine", "10.0.0.5"),
        ("b", 0, "create_ticket", "ITSM_SYSTEM"), ("b", 1, "endpoint_quarantine", "45.0.0.3"),
        ("c", 0, "create_ticket", "ITSM_SYSTEM"),
        ("d", 0, "create_ticket", "ITSM_SYSTEM"), ("d", 1, "dns_sinkhole", "bad.xyz"),
        ("e", 0, "create_ticket", "ITSM_SYSTEM"),
    ]
    assert all(r["status"] == "planned" for r in plan)
    prefixes = {"create_ticket": "ACT-TKT-", "firewall_block": "ACT-BLK-", "dns_sinkhole": "ACT-DNS-",
                "endpoint_quarantine": "ACT-ISO-"}
    assert all(r["action_id"].startswith(prefixes[r["action_type"]]) for r in plan)
    again = {(r["alert_id"], r["action_pos"]): r["action_id"] for r in response.plan_responses(scored, reports).collect()}
    assert again == {(r["alert_id"], r["action_pos"]): r["action_id"] for r in plan}
    quarantine = {r["alert_id"]: r["target_is_internal"] for r in response.plan_quarantines(scored).collect()}
    assert quarantine == {"a": True, "b": False}


def test_technique_ranking_and_tactic_backfill(spark):
    from alertsmith.operators import attack

    techniques = spark.createDataFrame([
        ("T1", "One", "Impact", "d", None, [], 90), ("T2", "Two", "Execution", "d", None, [], 90),
        ("T3", "Three", "Discovery", "d", None, [], 40)],
        "technique_id string, name string, tactic string, description string, sub_techniques array<string>, "
        "indicators array<string>, severity int")
    links = spark.createDataFrame([
        ("alert_type", "ransomware", "T2", 0), ("alert_type", "ransomware", "T2", 1),
        ("alert_type", "ransomware", "T9", 2), ("ioc_type", "ip", "T1", 0), ("ioc_type", "ip", "T3", 1),
        ("ioc_type", "IP", "T3", 0)], "link_kind string, link_key string, technique_id string, position int")
    alerts = spark.createDataFrame([("a", "ransomware", ""), ("b", "unknown", None), ("c", "ransomware", "Own")],
                                   "alert_id string, alert_type string, mitre_tactic string")
    iocs = spark.createDataFrame([("a", "ip"), ("a", "ip"), ("b", "email")], "alert_id string, ioc_type string")
    ranked = attack.map_techniques(alerts, iocs, techniques, links)
    got = sorted((r["alert_id"], r["rank"], r["technique_id"]) for r in ranked.collect())
    assert got == [("a", 1, "T1"), ("a", 2, "T2"), ("a", 3, "T3"), ("c", 1, "T2")]
    filled = {r["alert_id"]: r["mitre_tactic"] for r in attack.backfill_tactic(alerts, ranked).collect()}
    assert filled == {"a": "Impact", "b": None, "c": "Own"}
