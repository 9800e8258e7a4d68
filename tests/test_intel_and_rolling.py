"""Compacted intel history and rolling counts against plain Python models, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from alertsmith import jobs
from alertsmith.plans import rolling
from alertsmith.sources.tables import INTEL_CACHE


def entries(spark, rows):
    kept = {"entry_id", "ioc_type", "ioc_value", "enrichment_source", "is_malicious", "fetched_at"}
    table = spark.createDataFrame(rows, "entry_id long, ioc_value string, is_malicious boolean, fetched_at timestamp").selectExpr(
        "*", "'ip' as ioc_type", "'api' as enrichment_source")
    return table.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in INTEL_CACHE.fields])


def test_rolling_counts_come_from_stored_days(spark, scratch):
    rng, start, root = random.Random(5), dt.date(2026, 1, 1), f"{scratch}/days"
    rows = [(start + dt.timedelta(days=d), t, str(rng.randrange(400))) for d in (0, 1, 2, 9, 33, 34) for t in ("ip", "url") for _ in range(200) if (d, t) != (34, "url")]
    table = spark.createDataFrame(rows, "day date, ioc_type string, value string")
    days = sorted({r[0] for r in rows})
    for part in (days[:3], days, days):
        rolling.summarise_days(table.where(F.col("day").isin(part)), root, part)
    want = []
    for day in (start + dt.timedelta(days=i) for i in range(35)):
        for kind in ("ip", "url"):
            counts = [len({v for d, t, v in rows if t == kind and 0 <= (day - d).days < span}) for span in rolling.SPANS]
            if counts[2]:
                want.append((day, kind, sum(d == day and t == kind for d, t, _ in rows), *counts))
    assert sorted(map(tuple, rolling.rolling_counts(spark, root).collect())) == want
    # The first day again, with a value less of each type: only its new summary counts.
    rolling.summarise_days(table.where((F.col("day") == start) & (F.col("value") != rows[0][2])), root, [start], again=True)
    again = {(r["day"], r["ioc_type"]): r["distinct_1d"] for r in rolling.rolling_counts(spark, root).collect()}
    assert again[start, "ip"] == want[0][3] - 1


def test_rolling_counts_cover_all_indicators(spark, scratch, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = jobs.rolling_ioc_counts(spark, tables).collect()
    assert sum(r["iocs"] for r in got) == jobs.dedup_iocs_per_alert(spark, tables).count()
    assert sorted(jobs.rolling_ioc_counts(spark, tables).collect()) == sorted(got)
