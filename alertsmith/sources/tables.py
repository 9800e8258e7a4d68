"""Explicit schemas of the landed tables, and a loader that never infers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

NETLOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *[T.StructField(c, _S) for c in ("timestamp", "src_ip", "dst_ip", "action", "bytes", "protocol",
                                       "url", "attachment", "src_port", "dst_port", "event_type")],
])

RAW_ALERTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("file_name", _S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", _S),
])

INTEL_FEED = T.StructType([
    T.StructField("ioc_value", _S),
    T.StructField("vt_malicious", T.IntegerType()),
    T.StructField("vt_total", T.IntegerType()),
    T.StructField("abuse_confidence_score", T.IntegerType()),
    T.StructField("abuse_country", _S),
    T.StructField("otx_pulse_count", T.IntegerType()),
    T.StructField("malware_families", T.ArrayType(_S)),
    T.StructField("is_malicious", T.BooleanType()),
])

INTEL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("provider", _S),
    T.StructField("ioc_type", _S),
    T.StructField("ioc_value", _S),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", _S),
    T.StructField("fetched_at", T.TimestampType()),
])

INTEL_CACHE = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("ioc_type", _S),
    T.StructField("ioc_value", _S),
    T.StructField("enrichment_source", _S),
    T.StructField("vt_malicious", T.IntegerType()),
    T.StructField("vt_suspicious", T.IntegerType()),
    T.StructField("vt_total", T.IntegerType()),
    T.StructField("abuse_confidence_score", T.IntegerType()),
    T.StructField("abuse_country", _S),
    T.StructField("otx_pulse_count", T.IntegerType()),
    T.StructField("otx_tags", T.ArrayType(_S)),
    T.StructField("malware_families", T.ArrayType(_S)),
    T.StructField("is_malicious", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ATTACK_TECHNIQUES = T.StructType([
    T.StructField("technique_id", _S),
    T.StructField("name", _S),
    T.StructField("tactic", _S),
    T.StructField("description", _S),
    T.StructField("sub_techniques", T.ArrayType(_S)),
    T.StructField("indicators", T.ArrayType(_S)),
    T.StructField("severity", T.IntegerType()),
])

ATTACK_LINKS = T.StructType([
    T.StructField("link_kind", _S),
    T.StructField("link_key", _S),
    T.StructField("technique_id", _S),
    T.StructField("position", T.IntegerType()),
])

INCIDENT_FILES = T.StructType([
    T.StructField("file_path", _S),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", _S),
])

REPORT_HISTORY = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("incident_id", _S),
    T.StructField("alert_name", _S),
    T.StructField("severity", _S),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", _S),
    T.StructField("mitre_tactic", _S),
    T.StructField("raw_report_json", _S),
])

SCHEMAS = {
    "netlogs": NETLOGS,
    "raw_alerts": RAW_ALERTS,
    "intel_feed": INTEL_FEED,
    "intel_responses": INTEL_RESPONSES,
    "intel_cache": INTEL_CACHE,
    "attack_techniques": ATTACK_TECHNIQUES,
    "attack_links": ATTACK_LINKS,
    "incident_files": INCIDENT_FILES,
    "report_history": REPORT_HISTORY,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """The jobs format dates and hours in UTC; make the session's zone UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its explicit schema (in a UTC session)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_stream(spark: SparkSession, tables_dir: str, name: str, source: str | None = None,
                 files_per_batch: int = 1) -> DataFrame:
    """Read a landed table as a file stream with its explicit schema.

    ``source`` is a landing folder of Parquet files; by default the table's
    own file in ``tables_dir`` is the whole stream.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if source is None:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(source)
