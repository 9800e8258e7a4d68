"""Streaming jobs fed from landing folders in several files: the result equals
the batch job, and a restart after more files land neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from alertsmith import jobs
from alertsmith.operators import cleaning
from alertsmith.sources.alerts import read_alerts
from alertsmith.streaming import  streaming_log_detection
from tests.util import log_rows


def _land(df, folder, name):
    """Write ``df`` as one Parquet file ``name.parquet`` into the landing folder."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _body(alert_id, ts="2026-03-01 00:00:00"):
    return json.dumps({"alert_id": alert_id, "timestamp": ts, "alert_name": "n", "raw_log": "r"})


def test_log_stream_counts_hourly_windows_with_late_rows_and_copies(spark, scratch):
    landing = os.path.join(scratch, "landing")
    t0 = dt.datetime(2026, 3, 2, 10, 5)
    rows = [dict(log_id=i, action="deny", dst_port="22", src_ip="45.1.1.1",
                 timestamp=(t0 + dt.timedelta(seconds=30 * i)).strftime("%Y-%m-%dT%H:%M:%SZ")) for i in range(25)]
    rows += [dict(log_id=100 + i, action="deny", dst_port="22", src_ip="45.2.2.2",
                  timestamp=(t0 + dt.timedelta(days=3)).strftime("%Y-%m-%dT%H:%M:%SZ")) for i in range(20)]
    # a late row for the first window, arriving three days later, and a copy of an earlier row
    late = [dict(log_id=200, action="deny", dst_port="22", src_ip="45.1.1.1", timestamp="2026-03-02T10:59:59Z"),
            dict(log_id=3, action="deny", dst_port="22", src_ip="45.1.1.1",
                 timestamp=(t0 + dt.timedelta(seconds=90)).strftime("%Y-%m-%dT%H:%M:%SZ"))]
    _land(log_rows(spark, rows), landing, "f1")
    tables = os.path.join(scratch, "tables")
    streaming_log_detection(spark, tables, source=landing)
    _land(log_rows(spark, late), landing, "f2")
    got = sorted(tuple(r) for r in streaming_log_detection(spark, tables, source=landing).collect())
    assert got == [("45.1.1.1", dt.datetime(2026, 3, 2, 10), 26, 200),
                   ("45.2.2.2", dt.datetime(2026, 3, 5, 10), 20, 119)]


def test_log_stream_counts_every_row_however_late_and_first_copies_only(spark, scratch):
    landing = os.path.join(scratch, "landing")

    def denied(log_id, timestamp, **cells):
        return dict(log_id=log_id, timestamp=timestamp, src_ip="45.1.1.1", dst_port="22", **{"action": "deny"} | cells)

    early = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # made-up rows: one far in the future, one two months late, and copies that differ in their action
    files = [[denied(1, "2026-03-02T10:05:00Z"), denied(2, "2999-01-01T00:00:00Z"), denied(3, "2026-03-02T10:07:00Z")],
             [denied(4, "2026-03-02T10:06:00Z"), denied(5, "2026-03-02T10:08:00Z", action="allow", received_at=early)],
             [denied(6, "2026-01-01T00:00:00Z"), denied(5, "2026-03-02T10:08:00Z", received_at=early + dt.timedelta(days=1)),
              denied(3, "2026-03-02T10:07:00Z", action="allow", received_at=early - dt.timedelta(days=1))],
             [denied(7, "2026-03-02T10:59:59Z"), denied(1, "2026-03-02T10:05:00Z")]]
    for i, rows in enumerate(files):
        _land(log_rows(spark, rows), landing, f"f{i}")
    got = streaming_log_detection(spark, os.path.join(scratch, "tables"), source=landing, min_attempts=1)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (dt.datetime(2026, 1, 1), 1, 6), (dt.datetime(2026, 3, 2, 10), 3, 7), (dt.datetime(2999, 1, 1), 1, 2)]
