"""Alert record parsing, validation, id claims, time formats and the ingest tally."""

from __future__ import annotations

import datetime as dt
import json

from alertsmith.operators import cleaning as C
from alertsmith.sources.alerts import read_alerts
from tests.util import alert_records


def _rec(alert_id="A-1", ts="2026-03-01T10:00:00Z", **extra):
    body = {"alert_id": alert_id, "timestamp": ts, "alert_name": " Name ", "raw_log": "text"}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def _run(spark, bodies):
    parsed = read_alerts(alert_records(spark, bodies))
    claims = C.with_event_time(C.claim_alert_ids(parsed))
    return parsed, claims


def test_one_alert_without_optional_fields_is_normalised(spark):
    _, claims = _run(spark, [_rec(src_ip=" 203.0.113.10 ")])
    r = C.normalize_alerts(claims).collect()[0]
    assert (r["alert_id"], r["alert_type"], r["source"], r["severity_hint"]) == ("A-1", "unknown", "unknown", "medium")
    assert (r["alert_name"], r["src_ip"], r["user"], r["mitre_tactic"]) == ("Name", "203.0.113.10", None, None)


def test_numbers_keep_their_text(spark):
    bodies = ['{"alert_id": 1.10, "timestamp": 1e3, "alert_name": -0, "raw_log": "say \\"user\\": 2.50", "user": true, "source": null}']
    r = read_alerts(alert_records(spark, bodies)).first()
    assert (r["alert_id"], r["timestamp"], r["alert_name"], r["raw_log"], r["user"], r["source"]) == (
        "1.10", "1e3", "-0", 'say "user": 2.50', "true", None)


def test_normalisation_rules(spark):
    bodies = [_rec("a", alert_type=" RANSOMWARE ", source=" EDR\t", severity_hint="High", user="  ",
                   dst_ip="::1", src_ip="1.2.3.4"),
              _rec("b", alert_type="worm", source="", user=" bob ")]
    _, claims = _run(spark, bodies)
    got = {r["alert_id"]: r for r in C.normalize_alerts(claims).collect()}
    a, b = got["a"], got["b"]
    assert (a["alert_type"], a["source"], a["severity_hint"], a["user"], a["dst_ip"]) == (
        "ransomware", "edr", "high", None, None)
    assert (b["alert_type"], b["source"], b["user"]) == ("unknown", "", "bob")


def test_first_record_claims_the_id_even_with_a_bad_time(spark):
    # made-up records, some deliberately broken: not JSON, not an object, missing or null keys
    bodies = [_rec("X", ts="junk"), _rec(" X ", ts="2026-03-01T00:00:00Z"), _rec("Y"), _rec("Y"),
              json.dumps({"alert_id": "Z", "timestamp": "2026-03-01T00:00:00Z", "alert_name": "n"}),
              _rec("Z"), "not json", "[1, 2]", json.dumps({"alert_id": None, "timestamp": "t", "alert_name": "n",
                                                             "raw_log": ""})]
    parsed, claims = _run(spark, bodies)
    assert sorted((r["alert_id"], r["record_id"]) for r in C.dedup_alerts(parsed).collect()) == [
        ("X", 0), ("Y", 2), ("Z", 5)]
    assert sorted(r["alert_id"] for r in C.normalize_alerts(claims).collect()) == ["Y", "Z"]
    tally = {r["status"]: r["records"] for r in C.ingest_tally(C.tag_records(parsed), claims).collect()}
    assert tally == {"valid": 2, "bad_timestamp": 1, "duplicate": 2, "missing_fields": 2, "malformed": 2}
    assert sum(tally.values()) == len(bodies)
    rejects = {r["record_id"]: (r["reason"], r["missing"]) for r in
               C.alert_rejects(C.tag_records(parsed), claims).collect()}
    assert rejects == {0: ("bad_timestamp", []), 4: ("missing_fields", ["raw_log"]), 6: ("malformed", []),
                       7: ("malformed", []), 8: ("missing_fields", ["alert_id"])}


def test_the_six_time_formats_and_rejections(spark):
    cases = {
        "2026-03-01T10:00:00Z": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00:00.123456Z": dt.datetime(2026, 3, 1, 10, 0, 0, 123456),
        "2026-03-01T10:00:00.5Z": dt.datetime(2026, 3, 1, 10, 0, 0, 500000),
        "2026-03-01T12:00:00+02:00": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T05:00:00-0500": dt.datetime(2026, 3, 1, 10),
        "2026-03-01 10:00:00": dt.datetime(2026, 3, 1, 10),
        "2026/03/01 10:00:00": dt.datetime(2026, 3, 1, 10),
        "Mar 01 2026 10:00:00": dt.datetime(2026, 3, 1, 10),
        "  2026-03-01 10:00:00\t": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00:00": None,
        "2026-02-30 10:00:00": None,
        "yesterday": None,
        "": None,
    }
    bodies = [_rec(f"id{i}", ts=ts) for i, ts in enumerate(cases)]
    _, claims = _run(spark, bodies)
    got = {r["alert_id"]: r["event_time"] for r in claims.collect()}
    assert [got[f"id{i}"] for i in range(len(cases))] == list(cases.values())


def test_numbers_keep_their_json_text_and_unicode_escapes_decode(spark):
    bodies = ['{"alert_id": 17, "timestamp": "2026-03-01 00:00:00", "alert_name": "\\u00dcber", "raw_log": true}']
    r = read_alerts(alert_records(spark, bodies)).collect()[0]
    assert (r["alert_id"], r["alert_name"], r["raw_log"], r["is_object"]) == ("17", "Über", "true", True)


def test_claimed_texts_are_dealt_to_all_tasks(spark):
    # Made-up records. Few ids would otherwise leave all texts to a single task.
    bodies = [f'{{"alert_id": "A-{i}", "timestamp": "2026-03-01T00:00:00Z", "alert_name": "x", "raw_log": "y"}}' for i in range(40)]
    claims = C.claim_alert_ids(read_alerts(alert_records(spark, bodies)))
    sizes = claims.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(sizes) == 40 and max(sizes) < 40


def test_records_are_parsed_once_to_claim_their_ids(spark):
    # Made-up records; the second repeats the first one's id.
    bodies = [f'{{"alert_id": "{i}", "timestamp": "x", "alert_name": "n", "raw_log": "{n}"}}' for n, i in enumerate(("A", " A", "B"))]
    claims = C.claim_alert_ids(read_alerts(alert_records(spark, bodies)))
    assert claims._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    assert sorted((r["alert_id"], r["raw_log"]) for r in claims.collect()) == [("A", "0"), ("B", "2")]


def test_stored_claims_keep_only_the_bodies_of_rejects(spark):
    # Made-up records; the second one's time is no time.
    bodies = [f'{{"alert_id": "{i}", "timestamp": "{t}", "alert_name": "n", "raw_log": "r"}}' for i, t in (("A", "2026-03-01T00:00:00Z"), ("B", "soon"))]
    claims = C.without_read_bodies(C.with_event_time(C.claim_alert_ids(read_alerts(alert_records(spark, bodies)))))
    assert {r["alert_id"]: r["body"] for r in claims.collect()} == {"A": None, "B": bodies[1]}
