"""Helpers to build small typed tables for tests.

All rows built here are made up for the tests: addresses, alert bodies and
log cells, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from alertsmith.sources.tables import NETLOGS, RAW_ALERTS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def log_rows(spark, rows):
    """Network log rows from dicts of cells; log_id and received_at are filled in order."""
    cells = [f.name for f in NETLOGS.fields[2:]]
    data = []
    for i, r in enumerate(rows):
        data.append((r.get("log_id", i), r.get("received_at", T0 + dt.timedelta(seconds=i)),
                     *[r.get(c, "") for c in cells]))
    return spark.createDataFrame(data, NETLOGS)


def alert_records(spark, bodies, file_name="alerts/test.json"):
    """Landed alert records, one per body text, in landing order."""
    data = [(i, file_name, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, RAW_ALERTS)


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
