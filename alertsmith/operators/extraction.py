"""Indicator (IOC) extraction from free text and alert fields.

Each text is scanned once per pattern, for digests of all lengths together,
and match positions come from the lengths of the pieces between matches (see
:func:`alertsmith.functions.text.match_offsets`). All per-text work -- typing,
filtering, evidence snippets and per-alert de-duplication -- is done on arrays
inside one row, so extraction is a narrow, shuffle-free stage next to the scan.

Each step adds a column that later steps reference by name. Spark does not
merge a projection into the next one when that would copy a costly
expression, so every regular expression runs once per text however often its
matches are used.

An indicator element is ``struct<ioc_type, value, start, end, is_private>``,
with ``[start, end)`` the match span in code points (null for alert fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions import patterns as P
from alertsmith.functions.addresses import is_private
from alertsmith.functions.text import add_matches, let, snippet
from alertsmith.plans.staging import stored

ELEMENT = "struct<ioc_type:string,value:string,start:int,end:int,is_private:boolean>"


def _empty() -> Column:
    return F.array().cast(f"array<{ELEMENT}>")

# Order in which indicator types are listed for one text.
TYPE_ORDER = ("ip", "url", "domain", "hash_sha256", "hash_sha1", "hash_md5", "email")

_SCANS = {"_ip": P.IPV4, "_url": P.URL, "_dom": P.DOMAIN, "_hex": P.DIGEST, "_em": P.EMAIL}
# What every match of a pattern holds.
_PARTS = {"_ip": ".", "_url": "://", "_dom": ".", "_em": "@"}
_DIGESTS = {"_h256": 64, "_h1": 40, "_h5": 32}


def _elem(ioc_type: str, value: Column, start: Column, end: Column, private: Column) -> Column:
    return F.struct(F.lit(ioc_type).alias("ioc_type"), value.alias("value"), start.cast("int").alias("start"),
                    end.cast("int").alias("end"), private.alias("is_private"))


def _typed(matches: Column, ioc_type: str, value=lambda v: v, private=lambda v: F.lit(False)) -> Column:
    return F.transform(matches, lambda m: _elem(
        ioc_type, value(m["value"]), m["start"], m["start"] + F.length(m["value"]), private(m["value"])))


def _of_length(matches: Column, chars: int) -> Column:
    return F.filter(matches, lambda m: F.length(m["value"]) == chars)


def _drop_inside(items: Column, longer: Column) -> Column:
    """Drop the elements whose value occurs inside a value of ``longer``."""
    return let(longer, lambda lo: F.filter(items, lambda x: ~F.exists(
        lo, lambda y: F.instr(y["value"], x["value"]) > 0)))


def add_text_indicators(df: DataFrame, text: str = "raw_log", out: str = "_found",
                        keep_private: bool = False, allowlist=config.DOMAIN_ALLOWLIST,
                        types=TYPE_ORDER) -> DataFrame:
    """Add column ``out``: all indicators of ``text`` in type order (ip, url,
    domain, sha256, sha1, md5, email), each type left to right.

    * ip: word-bounded dotted quads; private ones dropped unless ``keep_private``.
    * url: trailing '.' and ':' removed from the value; the span is the raw match's.
    * domain: lower-cased; allowlisted values and hosts of URLs written with a
      lower-case scheme in the same text are dropped.
    * hashes: lower-cased; a digest inside a longer one from the same text is dropped.
    * email: lower-cased.
    """
    by_type = {"ip": "_ip", "url": "_url", "domain": "_dom", "hash_sha256": "_h256", "hash_sha1": "_h1",
               "hash_md5": "_h5", "email": "_em"}
    need = {"_hex" if t.startswith("hash_") else by_type[t] for t in types} | ({"_url"} if "domain" in types else set())
    empty = F.array().cast("array<struct<value:string,start:int>>")
    for name, pattern in _SCANS.items():
        df = add_matches(df, text, pattern, name, _PARTS.get(name, "")) if name in need else df.withColumn(name, empty)
    df = df.withColumns({name: _of_length(F.col("_hex"), digits) for name, digits in _DIGESTS.items()})
    ip = _typed(F.col("_ip"), "ip", private=is_private)
    urls = F.col("_url")
    hosts = F.transform(F.filter(urls, lambda m: m["value"].rlike(r"^https?://")),
                        lambda m: F.lower(F.regexp_extract(m["value"], P.URL_HOST, 1)))
    allowed = F.array(*[F.lit(d) for d in allowlist])
    df = (df.withColumn("_hosts", hosts)
          .withColumn("_ip", ip if keep_private else F.filter(ip, lambda x: ~x["is_private"]))
          .withColumn("_url", _typed(urls, "url", value=lambda v: F.regexp_replace(v, r"[.:]+$", "")))
          .withColumn("_dom", let(F.array_union(allowed, F.col("_hosts")), lambda banned: F.filter(
              _typed(F.col("_dom"), "domain", value=F.lower), lambda x: ~F.array_contains(banned, x["value"]))))
          .withColumn("_h256", _typed(F.col("_h256"), "hash_sha256", value=F.lower))
          .withColumn("_h1", _drop_inside(_typed(F.col("_h1"), "hash_sha1", value=F.lower), F.col("_h256")))
          .withColumn("_h5", _drop_inside(_typed(F.col("_h5"), "hash_md5", value=F.lower),
                                          F.concat(F.col("_h256"), F.col("_h1"))))
          .withColumn("_em", _typed(F.col("_em"), "email", value=F.lower)))
    parts = [F.col(by_type[t]) for t in types]
    return (df.withColumn(out, F.concat(*parts) if len(parts) > 1 else parts[0])
            .drop("_hosts", *_SCANS, *_DIGESTS))


def field_indicators(*cols: str) -> Column:
    """Address fields as ``ip`` indicators, in the given order: kept when
    non-null, non-empty and not private (no syntax check)."""
    parts = []
    for c in cols:
        v = F.col(c)
        keep = v.isNotNull() & (v != "") & ~is_private(v)
        parts.append(F.when(keep, F.array(_elem("ip", v, F.lit(None), F.lit(None), F.lit(False))))
                     .otherwise(_empty()))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def with_context(items: Column, text: Column, window: int = 50) -> Column:
    """Number the elements (``ioc_pos``) and add ``context``: the evidence
    snippet around each span, or ``'Alert field: ' + value`` for field
    indicators. ``items`` and ``text`` should be column references."""
    return F.transform(items, lambda x, i: F.struct(
        i.alias("ioc_pos"), x["ioc_type"].alias("ioc_type"), x["value"].alias("value"),
        F.when(x["start"].isNull(), F.concat(F.lit("Alert field: "), x["value"]))
         .otherwise(snippet(text, x["start"], x["end"], window)).alias("context"),
        x["is_private"].alias("is_private"), x["start"].alias("char_offset")))


def first_per_key(items: Column) -> Column:
    """Keep the first element per (ioc_type, value), in order (per-alert scope).

    ``items`` must be numbered by :func:`with_context` (``ioc_pos`` is the
    index). Sorting by (type, value, position) puts each key's first sighting
    first, so the kept positions come from one comparison with the previous
    element: O(n log n) however many repeats a long text holds.
    """
    def kept(arr):
        keyed = F.array_sort(F.transform(arr, lambda x: F.struct(
            x["ioc_type"].alias("t"), x["value"].alias("v"), x["ioc_pos"].alias("p"))))

        def firsts(s):
            return F.array_sort(F.filter(F.transform(s, lambda x, i: F.when(
                (i == 0) | (F.element_at(s, F.greatest(i, F.lit(1)))["t"] != x["t"])
                | (F.element_at(s, F.greatest(i, F.lit(1)))["v"] != x["v"]), x["p"])), lambda p: p.isNotNull()))

        return let(let(keyed, firsts), lambda pos: F.transform(pos, lambda p: F.element_at(arr, p + 1)))

    return let(items, kept)


def _explode(df: DataFrame, key: str, items: str, extra=()) -> DataFrame:
    """One row per array element. ``explode_outer`` plus a null filter keeps
    the optimizer from inferring a ``size(array) > 0`` filter and pushing it
    below the projections, which would compute the whole extraction twice."""
    return (df.select(key, *extra, F.explode_outer(items).alias("x"))
            .filter(F.col("x").isNotNull())
            .select(key, *extra, "x.*"))


def _matches_of(df: DataFrame, key: str, text: str, types, keep_private: bool = False) -> DataFrame:
    found = add_text_indicators(df.select(key, text), text, "_found", keep_private, types=types)
    return _explode(found, key, "_found")


# --- table-level extractors --------------------------------------------------------------

def extract_ips(alerts: DataFrame, keep_private: bool = False, key: str = "alert_id",
                text: str = "raw_log") -> DataFrame:
    return _matches_of(alerts, key, text, ("ip",), keep_private).select(
        key, F.col("start").alias("char_offset"), "value", "is_private")


def extract_urls(alerts: DataFrame, key: str = "alert_id", text: str = "raw_log") -> DataFrame:
    return _matches_of(alerts, key, text, ("url",)).select(key, F.col("start").alias("char_offset"), "value")


def extract_domains(alerts: DataFrame, key: str = "alert_id", text: str = "raw_log") -> DataFrame:
    return _matches_of(alerts, key, text, ("domain",)).select(key, F.col("start").alias("char_offset"), "value")


def extract_hashes(alerts: DataFrame, key: str = "alert_id", text: str = "raw_log") -> DataFrame:
    return _matches_of(alerts, key, text, ("hash_sha256", "hash_sha1", "hash_md5")).select(
        key, F.col("start").alias("char_offset"), "ioc_type", "value")


def extract_emails(alerts: DataFrame, key: str = "alert_id", text: str = "raw_log") -> DataFrame:
    return _matches_of(alerts, key, text, ("email",)).select(key, F.col("start").alias("char_offset"), "value")


def extract_text_iocs(df: DataFrame, key: str = "alert_id", text: str = "raw_log",
                      window: int = 50) -> DataFrame:
    """Every indicator of every text, ``ioc_pos`` numbered from 0 per text."""
    found = add_text_indicators(df.select(key, text).filter(F.col(text).isNotNull()), text, "_found")
    items = found.withColumn("_items", with_context(F.col("_found"), F.col(text), window))
    return _explode(items, key, "_items").select(key, "ioc_pos", "ioc_type", "value", "context", "is_private")


def ioc_context(alerts: DataFrame, window: int = 50) -> DataFrame:
    return extract_text_iocs(alerts, window=window).select("alert_id", "ioc_pos", "context")


def add_alert_items(alerts: DataFrame, window: int = 50, out: str = "_items") -> DataFrame:
    """Add column ``out``: one alert's indicators, address fields then its text,
    numbered and with evidence context."""
    found = add_text_indicators(alerts, "raw_log", "_found")
    raw = found.withColumn("_all", F.concat(field_indicators("src_ip", "dst_ip"), F.col("_found")))
    return raw.withColumn(out, with_context(F.col("_all"), F.col("raw_log"), window)).drop("_found", "_all")


def extract_alert_iocs(alerts: DataFrame, window: int = 50) -> DataFrame:
    """Each alert's indicators, address fields first; nothing de-duplicated."""
    items = add_alert_items(alerts.select("alert_id", "seq", "src_ip", "dst_ip", "raw_log"), window)
    return _explode(items, "alert_id", "_items", extra=("seq",)).select(
        "alert_id", "seq", "ioc_pos", "ioc_type", "value", "context", "is_private")


def dedup_iocs_per_alert(alerts: DataFrame, window: int = 50) -> DataFrame:
    """First sighting of each (ioc_type, value) within each alert.

    The filter runs on the alert's own array, so no shuffle is needed.
    """
    items = add_alert_items(alerts.select("alert_id", "seq", "src_ip", "dst_ip", "raw_log"), window)
    kept = items.withColumn("_kept", first_per_key(F.col("_items")))
    return _explode(kept, "alert_id", "_kept", extra=("seq",)).select(
        "alert_id", "seq", "ioc_pos", "ioc_type", "value", "context", "is_private")


def dedup_iocs(iocs: DataFrame) -> DataFrame:
    """First sighting of each (ioc_type, value) across the whole run: the one with
    the smallest (seq of its alert, ioc_pos). ``iocs`` are extract_alert_iocs rows.

    ``min_by`` aggregates partially on each map task, so an indicator that
    appears in a third of all alerts reaches the shuffle as one row per task.
    """
    order = F.struct("seq", "ioc_pos")
    best = F.struct("alert_id", "seq", "ioc_pos", "context", "is_private")
    return (iocs.groupBy("ioc_type", "value")
            .agg(F.min_by(best, order).alias("b"))
            .select("ioc_type", "value", "b.alert_id", "b.seq", "b.ioc_pos", "b.context", "b.is_private"))


def ioc_summary(iocs: DataFrame) -> DataFrame:
    """Rows and distinct values per type, plus a null-type row over all types.

    Rows are first folded to (ioc_type, value) counts with partial
    aggregation, so hot values are combined before the one shuffle; both the
    per-type and the overall distinct counts come from that folded set.
    """
    pairs = iocs.groupBy("ioc_type", "value").agg(F.count(F.lit(1)).alias("n"))
    per_type = pairs.groupBy("ioc_type").agg(F.sum("n").cast("bigint").alias("iocs"),
                                             F.count(F.lit(1)).alias("distinct_values"))
    values = pairs.groupBy("value").agg(F.sum("n").alias("n"))
    overall = values.agg(F.sum("n").cast("bigint").alias("iocs"),
                         F.count(F.lit(1)).alias("distinct_values"))
    overall = overall.select(F.lit(None).cast("string").alias("ioc_type"),
                             F.coalesce("iocs", F.lit(0).cast("bigint")).alias("iocs"), "distinct_values")
    return per_type.select("ioc_type", "iocs", "distinct_values").unionByName(overall)


def approx_ioc_summary(iocs: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """As :func:`ioc_summary`, with HyperLogLog++ estimates of the distinct values.

    The indicators are found once and stored, since they are read several times.
    Each task keeps one fixed-size sketch per type, so the values themselves are
    not shuffled for it. Groups whose estimate is small (under twice ``exact_below``)
    are recounted exactly; those groups are small by definition. The recount
    of a type is gated by a broadcast semi-join on the few small type keys and
    the overall recount by a scalar subquery, so a large group costs nothing
    extra.
    """
    iocs = stored(iocs.select("ioc_type", "value"), "indicators")
    grouped = iocs.rollup("ioc_type").agg(
        F.count(F.lit(1)).alias("iocs"),
        F.approx_count_distinct("value", rsd).alias("approx"),
        F.grouping("ioc_type").alias("g"))
    small = grouped.filter(F.col("approx") < 2 * exact_below)
    small_types = small.filter(F.col("g") == 0).select("ioc_type")
    exact_typed = (iocs.join(F.broadcast(small_types), "ioc_type", "left_semi")
                   .groupBy("ioc_type").agg(F.count_distinct("value").alias("exact_t")))
    overall_small = small.filter(F.col("g") == 1).select(F.count(F.lit(1))).scalar()
    exact_all = (iocs.select("value").filter(overall_small > 0)
                 .agg(F.count_distinct("value").alias("exact"), F.count(F.lit(1)).alias("rows_a"))
                 .filter(F.col("rows_a") > 0)
                 .select(F.lit(None).cast("string").alias("ioc_type"), F.lit(1).alias("g"), "exact"))
    exact = exact_typed.select("ioc_type", F.lit(0).alias("g"), F.col("exact_t").alias("exact")) \
        .unionByName(exact_all)
    out = grouped.join(exact, grouped["ioc_type"].eqNullSafe(exact["ioc_type"]) & (grouped["g"] == exact["g"]),
                       "left")
    est = F.coalesce(F.col("exact"), F.col("approx"))
    return out.select(grouped["ioc_type"], "iocs", est.cast("bigint").alias("distinct_values"))
