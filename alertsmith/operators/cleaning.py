"""Alert cleaning: validate, claim ids, parse times, normalise, quarantine.

The steps run in this order and the order matters: an id is claimed by the
first valid record before its time is checked, so a first record with a bad
time still suppresses later copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.text import blank_to_null, strip_ws
from alertsmith.functions.timeparse import parse_alert_time
from alertsmith.sources.alerts import ALERT_FIELDS, REQUIRED_FIELDS


def _missing(df_cols=REQUIRED_FIELDS) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in df_cols]))


def _is_valid() -> Column:
    return F.col("is_object") & F.size(_missing()).__eq__(0)


def tag_records(parsed: DataFrame) -> DataFrame:
    """Adds ``missing`` (absent required keys, in order) and ``precheck``:
    'malformed', 'missing_fields' or 'candidate' (valid, may still be a duplicate)."""
    return parsed.withColumn("missing", F.when(F.col("is_object"), _missing())
                             .otherwise(F.array().cast("array<string>"))) \
        .withColumn("precheck", F.when(~F.col("is_object"), F.lit("malformed"))
                    .when(F.size("missing") > 0, F.lit("missing_fields"))
                    .otherwise(F.lit("candidate")))


def validate_alerts(parsed: DataFrame) -> DataFrame:
    """Records that are JSON objects with all four required keys (empty values pass)."""
    return parsed.filter(_is_valid()).select("record_id", "alert_id")


def claim_alert_ids(parsed: DataFrame) -> DataFrame:
    """The first valid record (smallest record_id) per trimmed alert id, with
    all its fields; ``alert_id`` is the trimmed id.

    Records are parsed once and ranked within their id, first in each map task, so
    an id that returns very often costs its task one record per map task. The result is dealt to a fixed
    number of tasks: searching texts takes far more time than their size suggests, so
    Spark must not merge the partitions. Both columns are
    named because Spark leaves out a step that deals rows as they already lie.
    """
    fields = ["record_id", "file_name", *[f for f in ALERT_FIELDS if f != "alert_id"], "body"]
    tasks = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trimmed = parsed.filter(_is_valid()).select(strip_ws(F.col("alert_id")).alias("alert_id"), *fields)
    place = F.rank().over(Window.partitionBy("alert_id").orderBy("record_id"))
    return (trimmed.withColumn("place", place).filter("place = 1").select("alert_id", *fields)
            .repartition(tasks, "record_id", "alert_id"))


def dedup_alerts(parsed: DataFrame) -> DataFrame:
    """The trimmed id and the record_id of each first valid record."""
    return (parsed.filter(_is_valid()).groupBy(strip_ws(F.col("alert_id")).alias("alert_id"))
            .agg(F.min("record_id").alias("record_id")))


def with_event_time(claims: DataFrame) -> DataFrame:
    return claims.withColumn("event_time", parse_alert_time(F.col("timestamp")))


def without_read_bodies(timed_claims: DataFrame) -> DataFrame:
    """The claims to store for later steps: only records that will be rejected for their time keep their ``body``."""
    return timed_claims.withColumn("body", F.when(F.col("event_time").isNull(), F.col("body")))


def normalize_timestamps(timed_claims: DataFrame) -> DataFrame:
    """Claimed ids whose time parses in one of the six accepted formats."""
    return timed_claims.filter(F.col("event_time").isNotNull()).select("alert_id", "record_id", "event_time")


def _lower_trim(c: str) -> Column:
    return F.lower(strip_ws(F.col(c)))


def _ip(c: str) -> Column:
    v = strip_ws(F.col(c))
    return F.when(v.contains("."), v)


def normalize_alerts(timed_claims: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """Clean alerts: one per claimed id whose time parses."""
    t = _lower_trim("alert_type")
    return timed_claims.filter(F.col("event_time").isNotNull()).select(
        "alert_id", "record_id", "event_time",
        strip_ws(F.col("alert_name")).alias("alert_name"),
        F.when(t.isin(*config.ALERT_TYPES), t).otherwise(F.lit("unknown")).alias("alert_type"),
        F.coalesce(_lower_trim("source"), F.lit("unknown")).alias("source"),
        F.coalesce(_lower_trim("severity_hint"), F.lit("medium")).alias("severity_hint"),
        "raw_log",
        _ip("src_ip").alias("src_ip"),
        _ip("dst_ip").alias("dst_ip"),
        blank_to_null(strip_ws(F.col("user"))).alias("user"),
        "mitre_tactic",
    )


def alert_rejects(tagged: DataFrame, timed_claims: DataFrame) -> DataFrame:
    """Records that are errors, with their reason; duplicates are not errors."""
    early = tagged.filter(F.col("precheck") != "candidate").select(
        "record_id", F.col("precheck").alias("reason"), "missing", "body")
    late = timed_claims.filter(F.col("event_time").isNull()).select(
        "record_id", F.lit("bad_timestamp").alias("reason"),
        F.array().cast("array<string>").alias("missing"), "body")
    return early.unionByName(late)


def ingest_tally(tagged: DataFrame, timed_claims: DataFrame) -> DataFrame:
    """Records per ingest outcome; the counts sum to the input rows.

    Valid records that lost their id to an earlier record are duplicates, so
    'duplicate' = candidates - claimed ids. The counts are added up from signed
    contributions, so no count has to travel through the driver.
    """
    pre = tagged.groupBy("precheck").agg(F.count(F.lit(1)).alias("n"))
    pre = pre.select(F.when(F.col("precheck") == "candidate", F.lit("duplicate"))
                     .otherwise(F.col("precheck")).alias("status"), "n")
    bad = F.col("event_time").isNull()
    claimed = timed_claims.select(
        F.explode(F.array(
            F.struct(F.lit("duplicate").alias("status"), F.lit(-1).cast("bigint").alias("n")),
            F.struct(F.when(bad, F.lit("bad_timestamp")).otherwise(F.lit("valid")).alias("status"),
                     F.lit(1).cast("bigint").alias("n")),
        )).alias("c")).select("c.*")
    return (pre.unionByName(claimed).groupBy("status").agg(F.sum("n").cast("bigint").alias("records"))
            .filter(F.col("records") > 0))


# DuckDB statements over a view ``raw_alerts``, for tests. White space is
# trimmed as Python's str.strip() does (RE2's \s is ASCII only, so the other
# Unicode spaces are listed).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TRIM_ID = f"regexp_replace(alert_id, '^{_WS}+|{_WS}+$', '', 'g')"
_TRIM_TS = f"regexp_replace(ts, '^{_WS}+|{_WS}+$', '', 'g')"

_RECORDS = f"""
WITH r0 AS (
  SELECT record_id,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj
  FROM raw_alerts),
r AS (
  SELECT record_id, obj IS NOT NULL AS is_object, obj->>'$.alert_id' AS alert_id, obj->>'$.timestamp' AS ts,
         obj->>'$.alert_name' AS alert_name, obj->>'$.raw_log' AS raw_log
  FROM r0),
v AS (
  SELECT *, is_object AND alert_id IS NOT NULL AND ts IS NOT NULL AND alert_name IS NOT NULL
            AND raw_log IS NOT NULL AS valid
  FROM r),
c AS (
  SELECT {_TRIM_ID} AS alert_id, min(record_id) AS record_id FROM v WHERE valid GROUP BY 1)
"""

VALID_RECORDS_SQL = _RECORDS + "SELECT record_id, alert_id FROM v WHERE valid"

ALERT_ID_CLAIMS_SQL = _RECORDS + "SELECT alert_id, record_id FROM c"

INGEST_TALLY_SQL = _RECORDS + f"""
, t AS (
  SELECT v.record_id, v.is_object, v.valid, v.ts, c.record_id IS NOT NULL AS claimed,
         coalesce(try_strptime({_TRIM_TS}, '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime({_TRIM_TS}, '%Y-%m-%dT%H:%M:%S.%fZ'),
                  timezone('UTC', try_strptime({_TRIM_TS}, '%Y-%m-%dT%H:%M:%S%z')),
                  try_strptime({_TRIM_TS}, '%Y-%m-%d %H:%M:%S'),
                  try_strptime({_TRIM_TS}, '%Y/%m/%d %H:%M:%S'),
                  try_strptime({_TRIM_TS}, '%b %d %Y %H:%M:%S')) IS NOT NULL AS timed
  FROM v LEFT JOIN c ON v.record_id = c.record_id)
SELECT CASE WHEN NOT is_object THEN 'malformed' WHEN NOT valid THEN 'missing_fields'
            WHEN NOT claimed THEN 'duplicate' WHEN NOT timed THEN 'bad_timestamp' ELSE 'valid' END AS status,
       count(*) AS records
FROM t GROUP BY 1
"""
