"""Notification payloads and run totals on made-up per-alert rows."""

from __future__ import annotations

import datetime as dt
import json

from alertsmith.plans import triage as T

ROWS = ("alert_id string, incident_id string, alert_name string, severity string, score double, source string, "
        "event_time timestamp, final_tactic string, raw_log string, recommended_action string, n_iocs bigint, "
        "n_malicious bigint, n_actions bigint, intel array<struct<ioc_value:string,vt_malicious:int,vt_total:int,"
        "malware_families:array<string>,is_malicious:boolean>>")


def _rows(spark):
    intel = [("45.1.1.1", 30, 90, ["A", "B", "C"], True), ("x.top", 0, 0, [], True), ("ok.top", 0, 89, [], False)]
    return spark.createDataFrame([
        ("a", "INC-a", "Beacon", "CRITICAL", 91.5, "edr", dt.datetime(2026, 3, 1, 10), "Impact", "r" * 250,
         "escalate", 3, 2, 4, intel),
        ("b", "INC-b", "Quiet", "INFO", 12.0, "dns", dt.datetime(2026, 3, 1, 11), "", "short", "none", 0, 0, 0, []),
    ], ROWS)


def test_chat_messages_hold_the_facts(spark):
    got = {r["alert_id"]: r for r in T.notification_payloads(_rows(spark), indicators_shown=1).collect()}
    a, b = (json.loads(got[k]["payload"])["attachments"][0] for k in "ab")
    assert a["title"] == "Beacon (critical, 91.5 points)" and a["text"] == "escalate"
    facts = {f["title"]: f["value"] for f in a["fields"]}
    assert facts["known bad"] == "45.1.1.1 and 1 more" and facts["tactic"] == "Impact"
    assert a["footer"] == "r" * 160 and a["color"] == got["a"]["color"] != got["b"]["color"]
    assert not {"tactic", "known bad"} & {f["title"] for f in b["fields"]}
    assert got["b"]["malicious_iocs"] == 0 and got["a"]["malicious_iocs"] == 2


def test_run_totals_keep_every_severity(spark):
    m = T.run_metrics(_rows(spark)).collect()[0]
    assert (m["total_alerts"], m["total_iocs"], m["malicious_iocs"], m["total_actions"]) == (2, 3, 2, 4)
    assert (m["critical"], m["high"], m["medium"], m["low"], m["info"]) == (1, 0, 0, 0, 1)
    assert m["enrichment_source"] == "local_cache"
