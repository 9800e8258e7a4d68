"""Indicator extraction on small texts: patterns, offsets, context and de-duplication."""

from __future__ import annotations

import re

from alertsmith.functions import patterns
from alertsmith.operators import extraction as X


def _texts(spark, *texts):
    rows = [(f"A{i}", i, t, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "alert_id string, seq long, raw_log string, src_ip string, dst_ip string")


def _iocs(spark, text):
    out = X.extract_text_iocs(_texts(spark, text)).orderBy("ioc_pos").collect()
    return [(r["ioc_type"], r["value"]) for r in out]


def test_type_order_and_values(spark):
    text = ("Beacon to https://Evil-Site.com/path. from 8.8.8.8 and 10.0.0.1; see a.co.uk, mail "
            "Bob.Smith@Corp.Example.ORG hash " + "A" * 64 + " and " + "b" * 32)
    assert _iocs(spark, text) == [
        ("ip", "8.8.8.8"), ("url", "https://Evil-Site.com/path"), ("domain", "a.co"),
        ("domain", "corp.example.org"), ("hash_sha256", "a" * 64), ("hash_md5", "b" * 32),
        ("email", "bob.smith@corp.example.org")]


def test_url_hosts_suppress_domains_only_for_lower_case_scheme(spark):
    text = "https://bad.xyz/a HTTP://up.top/b bad.xyz up.top sub.google.com google.com"
    assert _iocs(spark, text) == [("url", "https://bad.xyz/a"), ("url", "HTTP://up.top/b"),
                                  ("domain", "up.top"), ("domain", "up.top"), ("domain", "sub.google.com")]


def test_short_hash_inside_longer_one_is_dropped(spark):
    sha = "0123456789abcdef" * 4
    text = f"{sha} {sha[:32].upper()} {sha[:40]} {'c' * 40}"
    assert _iocs(spark, text) == [("hash_sha256", sha), ("hash_sha1", "c" * 40)]


def test_octets_and_word_bounds(spark):
    text = "1.2.3.256 01.2.3.4 5.6.7.8x ٣1.2.3.4 9.9.9.9"
    assert _iocs(spark, text) == [("ip", "9.9.9.9")]


def test_matches_at_both_ends_with_context(spark):
    text = "8.8.4.4 " + "x" * 120 + " evil.top"
    out = X.extract_text_iocs(_texts(spark, text)).orderBy("ioc_pos").collect()
    assert out[0]["context"] == "8.8.4.4 " + "x" * 49 + "..."
    assert out[1]["context"] == "..." + "x" * 49 + " evil.top"


def test_context_uses_each_match_position_and_replaces_newlines(spark):
    text = "1.1.1.1\nfirst " + "y" * 60 + " then 1.1.1.1 again"
    out = X.extract_text_iocs(_texts(spark, text)).orderBy("ioc_pos").collect()
    assert out[0]["context"].startswith("1.1.1.1 first")
    assert out[1]["context"].endswith("then 1.1.1.1 again")


def test_offsets_are_code_points(spark):
    text = "Überweisung 😀 an 7.7.7.7 und evil.top"
    out = X.extract_ips(_texts(spark, text)).collect()
    assert out[0]["char_offset"] == text.index("7.7.7.7")
    out = X.extract_domains(_texts(spark, text)).collect()
    assert out[0]["char_offset"] == text.index("evil.top")


def test_alert_fields_come_first_and_per_alert_dedup(spark):
    df = spark.createDataFrame([("A", 1, "x 5.5.5.5 y 5.5.5.5 z 10.1.1.1", "5.5.5.5", "10.0.0.1")],
                               "alert_id string, seq long, raw_log string, src_ip string, dst_ip string")
    rows = X.extract_alert_iocs(df).orderBy("ioc_pos").collect()
    assert [(r["ioc_pos"], r["value"], r["context"][:12]) for r in rows] == [
        (0, "5.5.5.5", "Alert field:"), (1, "5.5.5.5", "x 5.5.5.5 y "), (2, "5.5.5.5", "x 5.5.5.5 y ")]
    kept = X.dedup_iocs_per_alert(df).collect()
    assert [(r["ioc_pos"], r["value"]) for r in kept] == [(0, "5.5.5.5")]


def test_run_scope_keeps_first_sighting_by_alert_order(spark):
    df = spark.createDataFrame([("B", 2, "see 6.6.6.6 and evil.top", None, None),
                                ("A", 1, "evil.top", None, None)],
                               "alert_id string, seq long, raw_log string, src_ip string, dst_ip string")
    rows = X.dedup_iocs(X.extract_alert_iocs(df)).collect()
    got = sorted((r["ioc_type"], r["value"], r["alert_id"]) for r in rows)
    assert got == [("domain", "evil.top", "A"), ("ip", "6.6.6.6", "B")]


def test_long_dotted_label_runs_do_not_break_the_matcher(spark):
    text = ".".join(["ab"] * 5000) + ".com"
    out = X.extract_domains(_texts(spark, text)).collect()
    assert len(out) >= 1
    assert all(re.fullmatch(r"[a-z.]+", r["value"]) for r in out)


def test_summary_counts_rows_and_distinct_values(spark):
    df = spark.createDataFrame([("A", "ip", "1.1.1.1"), ("B", "ip", "1.1.1.1"), ("B", "domain", "x.top"),
                                ("C", "url", "1.1.1.1")], "alert_id string, ioc_type string, value string")
    got = {r["ioc_type"]: (r["iocs"], r["distinct_values"]) for r in X.ioc_summary(df).collect()}
    assert got == {"ip": (2, 1), "domain": (1, 1), "url": (1, 1), None: (4, 2)}
    approx = {r["ioc_type"]: (r["iocs"], r["distinct_values"]) for r in X.approx_ioc_summary(df).collect()}
    assert approx == got


def test_prefix_sums_at_block_edges(spark):
    from itertools import accumulate

    from pyspark.sql import functions as F

    from alertsmith.functions.text import prefix_sums

    sizes = [0, 1, 2, 63, 64, 65, 128, 129, 5000]
    arrays = [[(i * 7 + n) % 13 for i in range(n)] for n in sizes]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<int>")
    got = [r[0] for r in df.select(prefix_sums(F.col("a"))).collect()]
    assert got == [list(accumulate(a)) for a in arrays]


def test_a_text_is_searched_once_per_pattern(spark):
    rows = spark.createDataFrame([("a", "mail x@evil.com\x1f1.2.3.4\x1e5.6.7.8")], "alert_id string, raw_log string")
    found = X.extract_text_iocs(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(p) for p in (patterns.IPV4, patterns.URL, patterns.DOMAIN, patterns.EMAIL)] == [1] * 4
    assert [r["value"] for r in found.orderBy("ioc_pos").collect()] == ["1.2.3.4", "5.6.7.8", "evil.com", "x@evil.com"]


def test_estimated_counts_read_stored_indicators(spark):
    iocs = spark.range(9).selectExpr("'ip' as ioc_type", "concat('value ', id % 3) as value").where("value != 'costly search'")
    counts = X.approx_ioc_summary(iocs)
    assert "costly search" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, counts.collect()), key=str) == [("ip", 9, 3), (None, 9, 3)]
