"""Analyst views over stored incident documents.

All views read the documents that parse (corrupt files are reported by
:func:`alertsmith.sources.incidents.read_incidents` and skipped here). Nested
arrays are unnested with ``posexplode`` so each view is one narrow pass over
the files; counts aggregate partially before their single small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.sources.incidents import valid_incidents

DEFAULT_QUEUE = ("CRITICAL", "HIGH", "MEDIUM")

# ISO date-times with an offset (or Z), with or without a fraction.
_ISO_OFFSET = ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX")


def _iso_instant(c):
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in _ISO_OFFSET])


def incident_alerts(files: DataFrame) -> DataFrame:
    """One analyst row per stored document (two files with one id give two rows)."""
    s = F.col("doc.summary")
    return valid_incidents(files).select(
        "file_path", F.col("doc.incident_id").alias("incident_id"), s["alert_id"].alias("alert_id"),
        s["name"].alias("name"), s["severity"].alias("severity"), s["score"].alias("score"),
        _iso_instant(s["timestamp"]).alias("timestamp"), s["mitre_primary_tactic"].alias("mitre_tactic"))


def incident_iocs(files: DataFrame) -> DataFrame:
    """One row per intel entry of each stored document, ``pos`` from 0."""
    docs = valid_incidents(files).select(
        "file_path", F.col("doc.incident_id").alias("incident_id"),
        F.posexplode("doc.threat_intelligence").alias("pos", "e"))
    e = F.col("e")
    return docs.select(
        "file_path", F.col("pos").cast("int").alias("pos"), "incident_id",
        e["ioc_value"].alias("value"), e["ioc_type"].alias("type"), e["is_malicious"].alias("malicious"),
        F.concat(F.coalesce(e["vt_malicious"], F.lit(0)).cast("string"), F.lit("/"),
                 F.coalesce(e["vt_total"], F.lit(0)).cast("string")).alias("vt_score"),
        F.coalesce(e["abuse_confidence_score"], F.lit(0)).cast("int").alias("abuse_confidence"),
        F.coalesce(e["otx_pulse_count"], F.lit(0)).cast("int").alias("otx_pulses"),
        F.coalesce(F.array_join(e["malware_families"], ", "), F.lit("")).alias("malware_families"))


def incident_actions(files: DataFrame) -> DataFrame:
    """One row per recorded action; the type is shown title-cased with spaces."""
    docs = valid_incidents(files).select(
        "file_path", F.col("doc.incident_id").alias("incident_id"),
        F.posexplode("doc.automated_responses").alias("pos", "a"))
    a = F.col("a")
    return docs.select(
        "file_path", F.col("pos").cast("int").alias("pos"), a["action_id"].alias("action_id"), "incident_id",
        F.initcap(F.translate(a["type"], "_", " ")).alias("type"), a["target"].alias("target"),
        a["status"].alias("status"))


def incident_kpis(files: DataFrame) -> DataFrame:
    """Headline counts in one pass: incidents, CRITICAL ones, malicious intel rows, actions."""
    d = F.col("doc")
    malicious = F.coalesce(F.size(F.filter(d["threat_intelligence"],
                                           lambda e: F.coalesce(e["is_malicious"], F.lit(False)))), F.lit(0))
    actions = F.coalesce(F.size(d["automated_responses"]), F.lit(0))
    return valid_incidents(files).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(d["summary"]["severity"] == "CRITICAL").alias("critical"),
        F.coalesce(F.sum(malicious.cast("bigint")), F.lit(0)).cast("bigint").alias("malicious_iocs"),
        F.coalesce(F.sum(actions.cast("bigint")), F.lit(0)).cast("bigint").alias("actions"),
    )


def severity_distribution(files: DataFrame) -> DataFrame:
    return (incident_alerts(files).filter(F.col("severity").isNotNull())
            .groupBy("severity").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.col("incidents").desc(), F.col("severity")))


def tactic_distribution(files: DataFrame) -> DataFrame:
    return (incident_alerts(files).filter(F.col("mitre_tactic").isNotNull())
            .groupBy("mitre_tactic").agg(F.count(F.lit(1)).alias("incidents")))


def triage_queue(files: DataFrame, severities=DEFAULT_QUEUE) -> DataFrame:
    """Incidents of the chosen severities (an empty choice means all), highest score first."""
    rows = incident_alerts(files)
    if severities:
        rows = rows.filter(F.col("severity").isin(*severities))
    return rows.orderBy(F.col("score").desc(), F.col("incident_id"), F.col("file_path"))


def malicious_iocs(files: DataFrame) -> DataFrame:
    rows = incident_iocs(files).filter(F.col("malicious"))
    return rows.drop("malicious").orderBy(F.col("abuse_confidence").desc(), F.col("incident_id"), F.col("pos"))


# DuckDB statements of the views over a view ``incident_files``, for tests.
# A document counts when it is a JSON object with a string incident_id.
_DOCS = """
WITH docs AS (
  SELECT file_path, content FROM incident_files
  WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.incident_id') = 'VARCHAR')
"""

INCIDENT_ALERTS_SQL = _DOCS + """
SELECT file_path, content->>'$.incident_id' AS incident_id, content->>'$.summary.alert_id' AS alert_id,
       content->>'$.summary.name' AS name, content->>'$.summary.severity' AS severity,
       (content->>'$.summary.score')::DOUBLE AS score,
       timezone('UTC', try_strptime(content->>'$.summary.timestamp', '%Y-%m-%dT%H:%M:%S%z')) AS timestamp,
       content->>'$.summary.mitre_primary_tactic' AS mitre_tactic
FROM docs
"""

INCIDENT_IOCS_SQL = _DOCS + """
SELECT file_path, (pos - 1)::INTEGER AS pos, content->>'$.incident_id' AS incident_id,
       e->>'$.ioc_value' AS value, e->>'$.ioc_type' AS type, (e->>'$.is_malicious')::BOOLEAN AS malicious,
       coalesce(e->>'$.vt_malicious', '0') || '/' || coalesce(e->>'$.vt_total', '0') AS vt_score,
       coalesce((e->>'$.abuse_confidence_score')::INTEGER, 0) AS abuse_confidence,
       coalesce((e->>'$.otx_pulse_count')::INTEGER, 0) AS otx_pulses,
       coalesce(array_to_string(CAST(e->'$.malware_families' AS VARCHAR[]), ', '), '') AS malware_families
FROM docs, unnest(CAST(content->'$.threat_intelligence' AS JSON[])) WITH ORDINALITY AS t(e, pos)
"""

INCIDENT_ACTIONS_SQL = _DOCS + """
SELECT file_path, (pos - 1)::INTEGER AS pos, a->>'$.action_id' AS action_id,
       content->>'$.incident_id' AS incident_id,
       array_to_string(list_transform(string_split(replace(a->>'$.type', '_', ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS type,
       a->>'$.target' AS target, a->>'$.status' AS status
FROM docs, unnest(CAST(content->'$.automated_responses' AS JSON[])) WITH ORDINALITY AS t(a, pos)
"""

INCIDENT_KPIS_SQL = _DOCS + """
SELECT count(*) AS incidents,
       count(*) FILTER (WHERE content->>'$.summary.severity' = 'CRITICAL') AS critical,
       coalesce(sum(len(list_filter(CAST(content->'$.threat_intelligence' AS JSON[]),
                                    lambda e: (e->>'$.is_malicious')::BOOLEAN))), 0)::BIGINT AS malicious_iocs,
       coalesce(sum(json_array_length(content->'$.automated_responses')), 0)::BIGINT AS actions
FROM docs
"""

SEVERITY_DISTRIBUTION_SQL = _DOCS + """
SELECT content->>'$.summary.severity' AS severity, count(*) AS incidents
FROM docs WHERE content->>'$.summary.severity' IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

TACTIC_DISTRIBUTION_SQL = _DOCS + """
SELECT content->>'$.summary.mitre_primary_tactic' AS mitre_tactic, count(*) AS incidents
FROM docs WHERE content->>'$.summary.mitre_primary_tactic' IS NOT NULL GROUP BY 1
"""

TRIAGE_QUEUE_SQL = f"""
SELECT * FROM ({INCIDENT_ALERTS_SQL}) WHERE severity IN ('CRITICAL', 'HIGH', 'MEDIUM')
ORDER BY score DESC NULLS LAST, incident_id, file_path
"""

MALICIOUS_IOCS_SQL = f"""
SELECT file_path, pos, incident_id, value, type, vt_score, abuse_confidence, otx_pulses, malware_families
FROM ({INCIDENT_IOCS_SQL}) WHERE malicious ORDER BY abuse_confidence DESC, incident_id, pos
"""
