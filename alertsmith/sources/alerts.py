"""Landed alert records: parse each JSON body into named string fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith.functions.json_text import json_object, numbers_as_text
from alertsmith.functions.text import let

# Fields of an alert record, all read as text (numbers and booleans keep their JSON text).
ALERT_FIELDS = ("alert_id", "timestamp", "alert_name", "alert_type", "source", "severity_hint",
                "raw_log", "src_ip", "dst_ip", "user", "mitre_tactic")

REQUIRED_FIELDS = ("alert_id", "timestamp", "alert_name", "raw_log")


def alert_fields(body: Column) -> Column:
    """The named fields of a JSON object as texts, numbers as they are written; null for anything else."""
    return json_object(numbers_as_text(body, ALERT_FIELDS), ",".join(f"`{f}`:string" for f in ALERT_FIELDS))


def read_alerts(raw_alerts: DataFrame) -> DataFrame:
    """One row per landed record: ``is_object`` and the named fields (null when
    the key is absent or JSON null, and for bodies that are not JSON objects)."""
    # A generator's result is worked out once; an expression would be, again, for every condition on a field.
    record = let(alert_fields(F.col("body")), lambda j: F.struct(
        j.isNotNull().alias("is_object"), *[j[f].alias(f) for f in ALERT_FIELDS]))
    return raw_alerts.select("record_id", "file_name", F.inline_outer(F.array(record)), "body")


# DuckDB statement of the parsed records over a view ``raw_alerts``, for tests.
READ_ALERTS_SQL = """
WITH r AS (
  SELECT record_id, file_name,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj
  FROM raw_alerts)
SELECT record_id, file_name, obj IS NOT NULL AS is_object,
       obj->>'$.alert_id' AS alert_id, obj->>'$.timestamp' AS timestamp, obj->>'$.alert_name' AS alert_name,
       obj->>'$.alert_type' AS alert_type, obj->>'$.source' AS source, obj->>'$.severity_hint' AS severity_hint,
       obj->>'$.raw_log' AS raw_log, obj->>'$.src_ip' AS src_ip, obj->>'$.dst_ip' AS dst_ip,
       obj->>'$.user' AS user, obj->>'$.mitre_tactic' AS mitre_tactic
FROM r
"""
