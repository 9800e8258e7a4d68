"""Stored incident documents: parse, flag corrupt files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertsmith.functions.json_text import json_object

_S = T.StringType()

INTEL_ENTRY = T.StructType([
    T.StructField("ioc_value", _S),
    T.StructField("ioc_type", _S),
    T.StructField("vt_malicious", T.IntegerType()),
    T.StructField("vt_total", T.IntegerType()),
    T.StructField("vt_detection_ratio", T.DoubleType()),
    T.StructField("abuse_confidence_score", T.IntegerType()),
    T.StructField("abuse_country", _S),
    T.StructField("otx_pulse_count", T.IntegerType()),
    T.StructField("malware_families", T.ArrayType(_S)),
    T.StructField("is_malicious", T.BooleanType()),
    T.StructField("enrichment_source", _S),
    T.StructField("vt_link", _S),
])

TECHNIQUE_ENTRY = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("tactic", _S),
    T.StructField("description", _S),
    T.StructField("severity", T.IntegerType()),
])

ACTION_ENTRY = T.StructType([
    T.StructField("action_id", _S),
    T.StructField("type", _S),
    T.StructField("timestamp", _S),
    T.StructField("target", _S),
    T.StructField("alert_id", _S),
    T.StructField("status", _S),
    T.StructField("details", _S),
])

INCIDENT_DOC = T.StructType([
    T.StructField("incident_id", _S),
    T.StructField("generated_at", _S),
    T.StructField("status", _S),
    T.StructField("summary", T.StructType([
        T.StructField("alert_id", _S),
        T.StructField("name", _S),
        T.StructField("severity", _S),
        T.StructField("score", T.DoubleType()),
        T.StructField("source", _S),
        T.StructField("timestamp", _S),
        T.StructField("mitre_primary_tactic", _S),
    ])),
    T.StructField("investigation", T.StructType([
        T.StructField("raw_log", _S),
        T.StructField("source_ip", _S),
        T.StructField("destination_ip", _S),
        T.StructField("user", _S),
    ])),
    T.StructField("threat_intelligence", T.ArrayType(INTEL_ENTRY)),
    T.StructField("mitre_attack_mapping", T.ArrayType(TECHNIQUE_ENTRY)),
    T.StructField("automated_responses", T.ArrayType(ACTION_ENTRY)),
])


def parse_incidents(files: DataFrame) -> DataFrame:
    """``file_path``, ``corrupt``, the parsed document ``doc`` (null when corrupt)
    and the original ``content``. A file is corrupt unless it is a JSON object
    holding a string incident_id; empty and truncated files are corrupt."""
    fields = INCIDENT_DOC.simpleString()[len("struct<"):-1].replace("incident_id:string", "incident_id:variant", 1)
    parsed = files.select("file_path", "modified_at", "content", json_object(F.col("content"), fields).alias("doc"))
    named = F.coalesce(F.schema_of_variant("doc.incident_id") == "STRING", F.lit(False))
    return parsed.select(
        "file_path", "modified_at", "content", (~named).alias("corrupt"),
        F.when(named, F.struct(F.col("doc.incident_id").cast("string").alias("incident_id"),
                               *[F.col(f"doc.{f}") for f in INCIDENT_DOC.names[1:]])).alias("doc"),
    )


def read_incidents(files: DataFrame) -> DataFrame:
    """One row per stored file: the corrupt flag and the headline fields."""
    p = parse_incidents(files)
    d = F.col("doc")
    ok = ~F.col("corrupt")
    return p.select(
        "file_path", "corrupt",
        d["incident_id"].alias("incident_id"),
        d["summary"]["alert_id"].alias("alert_id"),
        d["summary"]["severity"].alias("severity"),
        d["summary"]["score"].alias("score"),
        d["summary"]["mitre_primary_tactic"].alias("mitre_primary_tactic"),
        F.when(ok, F.coalesce(F.size(d["threat_intelligence"]), F.lit(0))).cast("int").alias("n_intel"),
        F.when(ok, F.coalesce(F.size(d["automated_responses"]), F.lit(0))).cast("int").alias("n_actions"),
    )


def valid_incidents(files: DataFrame) -> DataFrame:
    """Parsed documents of the files that are not corrupt (corrupt ones are skipped)."""
    return parse_incidents(files).filter(~F.col("corrupt")).select("file_path", "modified_at", "content", "doc")


# DuckDB statement of the corrupt flag and headline fields over a view
# ``incident_files``, for tests.
READ_INCIDENTS_SQL = """
WITH f AS (
  SELECT file_path, content,
         CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS obj
  FROM incident_files),
g AS (
  SELECT file_path, CASE WHEN obj THEN content END AS doc FROM f),
h AS (
  SELECT file_path, doc, NOT coalesce(json_type(doc, '$.incident_id') = 'VARCHAR', false) AS corrupt FROM g)
SELECT file_path, corrupt,
       CASE WHEN NOT corrupt THEN doc->>'$.incident_id' END AS incident_id,
       CASE WHEN NOT corrupt THEN doc->>'$.summary.alert_id' END AS alert_id,
       CASE WHEN NOT corrupt THEN doc->>'$.summary.severity' END AS severity,
       CASE WHEN NOT corrupt THEN (doc->>'$.summary.score')::DOUBLE END AS score,
       CASE WHEN NOT corrupt THEN doc->>'$.summary.mitre_primary_tactic' END AS mitre_primary_tactic,
       CASE WHEN NOT corrupt THEN coalesce(json_array_length(doc->'$.threat_intelligence'), 0)::INTEGER END AS n_intel,
       CASE WHEN NOT corrupt THEN coalesce(json_array_length(doc->'$.automated_responses'), 0)::INTEGER END AS n_actions
FROM h
"""
