"""Analyst views on made-up stored incident documents, some deliberately broken."""

from __future__ import annotations

import datetime as dt
import json

from alertsmith.operators import views
from alertsmith.sources.incidents import read_incidents


def _files(spark):
    full = {"incident_id": "INC-1", "summary": {"alert_id": "A1", "name": "n", "severity": "CRITICAL", "score": 88.5,
                                                "timestamp": "2026-03-01T10:00:00+02:00", "mitre_primary_tactic": None},
            "threat_intelligence": [{"ioc_value": "1.1.1.1", "ioc_type": "ip", "is_malicious": True,
                                     "vt_malicious": 5, "malware_families": ["A", "B"]},
                                    {"ioc_value": "x.top", "ioc_type": "domain", "is_malicious": False}],
            "automated_responses": [{"action_id": "ACT-DNS-1", "type": "dns_sinkhole", "target": "x.top",
                                     "status": "planned"}]}
    bare = {"incident_id": "INC-2", "summary": {"alert_id": "A2", "severity": "LOW", "score": 20,
                                                "mitre_primary_tactic": ""}}
    rows = [("f1.json", json.dumps(full, indent=2)), ("f2.json", json.dumps(bare)),
            ("f3.json", json.dumps(full)[:40]), ("f4.json", ""), ("f5.json", json.dumps({"incident_id": 7}))]
    return spark.createDataFrame([(p, dt.datetime(2026, 3, 2), c) for p, c in rows],
                                 "file_path string, modified_at timestamp, content string")


def test_corrupt_files_are_flagged_and_skipped(spark):
    got = {r["file_path"]: (r["corrupt"], r["incident_id"], r["n_intel"], r["n_actions"])
           for r in read_incidents(_files(spark)).collect()}
    assert got == {"f1.json": (False, "INC-1", 2, 1), "f2.json": (False, "INC-2", 0, 0),
                   "f3.json": (True, None, None, None), "f4.json": (True, None, None, None),
                   "f5.json": (True, None, None, None)}
    alerts = {r["file_path"]: r for r in views.incident_alerts(_files(spark)).collect()}
    assert set(alerts) == {"f1.json", "f2.json"}
    assert alerts["f1.json"]["timestamp"] == dt.datetime(2026, 3, 1, 8)
    assert alerts["f2.json"]["mitre_tactic"] == "" and alerts["f1.json"]["mitre_tactic"] is None


def test_unnested_views_and_counts(spark):
    iocs = [(r["pos"], r["value"], r["vt_score"], r["abuse_confidence"], r["malware_families"])
            for r in views.incident_iocs(_files(spark)).orderBy("pos").collect()]
    assert iocs == [(0, "1.1.1.1", "5/0", 0, "A, B"), (1, "x.top", "0/0", 0, "")]
    acts = [(r["type"], r["target"]) for r in views.incident_actions(_files(spark)).collect()]
    assert acts == [("Dns Sinkhole", "x.top")]
    k = views.incident_kpis(_files(spark)).collect()[0]
    assert (k["incidents"], k["critical"], k["malicious_iocs"], k["actions"]) == (2, 1, 1, 1)
    assert [tuple(r) for r in views.tactic_distribution(_files(spark)).collect()] == [("", 1)]
    assert [r["incident_id"] for r in views.triage_queue(_files(spark)).collect()] == ["INC-1"]
    assert [r["incident_id"] for r in views.triage_queue(_files(spark), severities=()).collect()] == ["INC-1", "INC-2"]
