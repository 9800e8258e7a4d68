"""What the network logs hold about an alert's addresses around its time.

A popular address can have many alerts and many log rows, so the two are never
paired. Instead each address has one time line of running totals, and an alert
reads it at the start and at the end of its window. Rows are summed by second
before that: a time line is as long as the period the logs cover, however busy
the address is.

Other addresses count once per alert. One is *present* from ``window`` before to
``window`` after each contact; where these spans overlap they are one, so the
number present at the alert's time is a running total as well. For an alert with
two addresses, a time line of the pair holds what both have in common, which is
taken off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertsmith.plans.staging import stored

# Order of what happens at the same instant: a window includes both of its bounds.
_OPENS, _WITHIN, _CLOSES = 0, 1, 2
_TOTALS = ("log_rows", "denied", "bytes", "peers")
_BYTES = "decimal(38,0)"


def _contacts(logs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Log rows by address, address at the other end (null for the same one) and time."""
    src, dst = F.col("src_ip"), F.col("dst_ip")

    def end(own: Column, other: Column) -> Column:
        return F.struct(own.alias("a"), other.alias("other"))

    ends = F.when(src == dst, F.array(end(src, F.lit(None).cast("string")))).otherwise(F.array(end(src, dst), end(dst, src)))
    rows = logs.where("event_time is not null").select(F.explode(ends).alias("e"), "event_time", "action", "bytes")
    return (rows.select("e.*", "event_time", "action", "bytes").join(addresses, "a", "left_semi")
            .groupBy("a", "other", "event_time").agg(
                F.count("*").alias("log_rows"), F.count_if(F.col("action") == "deny").alias("denied"),
                F.sum(F.coalesce("bytes", F.lit(0)).cast("decimal(28,0)")).cast(_BYTES).alias("bytes")))


def _presence(contacts: DataFrame, window: Column) -> DataFrame:
    """When each other address is within reach of an alert about ``a``: spans that don't overlap."""
    by_time = Window.partitionBy("a", "other").orderBy("event_time")
    apart = F.coalesce(F.col("event_time") > F.lag("event_time").over(by_time) + window + window, F.lit(False))
    met = contacts.where("other != ''").select("a", "other", "event_time", apart.cast("int").alias("apart"))
    return (met.withColumn("span", F.sum("apart").over(by_time)).groupBy("a", "other", "span")
            .agg((F.min("event_time") - window).alias("opens"), (F.max("event_time") + window).alias("closes")).drop("span"))


def _shared_presence(pairs: DataFrame, presence: DataFrame) -> DataFrame:
    """Spans in which another address is present for both addresses of a pair.

    The less busy address of each pair is looked up first, so a busy one is not copied for all its pairs.
    """
    busy = presence.groupBy("a").agg(F.count("*").alias("spans"))
    sized = (pairs.join(busy.withColumnRenamed("spans", "a_spans"), "a")
             .join(busy.select(F.col("a").alias("b"), F.col("spans").alias("b_spans")), "b"))
    calm_first = F.col("a_spans") <= F.col("b_spans")
    sized = sized.select("a", "b", F.when(calm_first, F.col("a")).otherwise(F.col("b")).alias("calm"),
                         F.when(calm_first, F.col("b")).otherwise(F.col("a")).alias("busy"))
    calm = presence.select(F.col("a").alias("calm"), "other", F.col("opens").alias("o1"), F.col("closes").alias("c1"))
    rest = presence.select(F.col("a").alias("busy"), "other", F.col("opens").alias("o2"), F.col("closes").alias("c2"))
    return (sized.join(calm, "calm").join(rest, ["busy", "other"]).where("o1 <= c2 and o2 <= c1")
            .select("a", "b", F.greatest("o1", "o2").alias("opens"), F.least("c1", "c2").alias("closes")))


def _entries(rows: DataFrame, at: str, order: Column, **totals: Column) -> DataFrame:
    """Rows of a time line; totals that are not given are 0."""
    values = [totals.get(c, F.lit(0)).cast(_BYTES if c == "bytes" else "long").alias(c) for c in _TOTALS]
    return rows.select("a", "b", F.col(at).alias("at"), order.alias("order"), *values,
                       totals.get("seen", F.lit(None)).cast("timestamp").alias("seen"))


def _time_lines(entries: DataFrame) -> DataFrame:
    """Running totals per address or pair, with the last row ``before`` and the next one ``after`` each instant."""
    summed = entries.groupBy("a", "b", "at", "order").agg(*[F.sum(c).cast(entries.schema[c].dataType).alias(c) for c in _TOTALS],
                                                          F.max("seen").alias("seen"))
    so_far = (Window.partitionBy("a", "b").orderBy("at", "order")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    to_come = (Window.partitionBy("a", "b").orderBy(F.desc("at"), F.desc("order"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return summed.select("a", "b", "at", "order", *[F.sum(c).over(so_far).alias(c) for c in _TOTALS],
                         F.max("seen").over(so_far).alias("before"), F.min("seen").over(to_come).alias("after"))


def investigate_alerts(alerts: DataFrame, logs: DataFrame, window_hours: int = 24) -> DataFrame:
    """One row per alert with the log rows of its addresses up to ``window_hours`` before or after it.

    ``alerts`` have ``alert_id``, ``event_time``, ``src_ip`` and ``dst_ip``; ``logs`` are typed log
    rows without copies. A row counts once per alert, also if it joins both
    addresses. ``peers`` are the different other addresses in these rows. Alerts
    without addresses, or without rows, have zeros and null times.
    """
    window = F.make_dt_interval(hours=F.lit(window_hours))
    own = F.array_sort(F.array_distinct(F.array_compact(F.array("src_ip", "dst_ip"))))
    alerts = stored(alerts.select("alert_id", "event_time", own.alias("own")), "alert-addresses")

    def line(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    lines = F.concat(F.transform("own", lambda x: line(x, F.lit(""))),
                     F.when(F.size("own") == 2, F.array(line(F.get("own", F.lit(0)), F.get("own", F.lit(1))))).otherwise(F.array()))
    asked = alerts.select("alert_id", "event_time", F.explode(lines).alias("l")).select("alert_id", "event_time", "l.*")
    pairs = asked.where("b != ''").select("a", "b").distinct()
    contacts = stored(_contacts(logs, asked.where("b = ''").select("a").distinct()), "contacts")
    presence = stored(_presence(contacts, window), "presence")

    # Both ends of a row between a pair are in the contacts; that of its smaller address stands for the row.
    between = contacts.withColumnRenamed("other", "b").join(pairs, ["a", "b"], "left_semi")
    rows = contacts.withColumn("b", F.lit("")).select(between.columns).union(between)
    spans = presence.select("a", F.lit("").alias("b"), "opens", "closes").union(_shared_presence(pairs, presence))
    readings = asked.select("alert_id", "a", "b", F.explode(F.array(
        F.struct((F.col("event_time") - window).alias("at"), F.lit(_OPENS).alias("order")),
        F.struct(F.col("event_time").alias("at"), F.lit(_WITHIN).alias("order")),
        F.struct((F.col("event_time") + window).alias("at"), F.lit(_CLOSES).alias("order")))).alias("r")).select(
            "alert_id", "a", "b", "r.*")
    totals = {c: F.col(c) for c in ("log_rows", "denied", "bytes")}
    entries = (_entries(rows, "event_time", F.lit(_WITHIN), seen=F.col("event_time"), **totals)
               .union(_entries(spans, "opens", F.lit(_OPENS), peers=F.lit(1)))
               .union(_entries(spans, "closes", F.lit(_CLOSES), peers=F.lit(-1)))
               .union(_entries(readings, "at", F.col("order"))))
    read = readings.join(_time_lines(entries), ["a", "b", "at", "order"])

    single, opens, closes = F.col("b") == "", F.col("order") == _OPENS, F.col("order") == _CLOSES
    part = F.when(single, 1).otherwise(-1)
    in_window = F.when(closes, 1).when(opens, -1).otherwise(0)
    found = read.groupBy("alert_id").agg(
        *[F.sum(F.col(c) * part * in_window).alias(c) for c in ("log_rows", "denied", "bytes")],
        F.sum(F.when(F.col("order") == _WITHIN, F.col("peers") * part)).alias("peers"),
        F.sum(F.when(~single, F.col("log_rows") * in_window)).alias("between"),
        F.min(F.when(single & opens & (F.col("after") <= F.col("at") + window + window), F.col("after"))).alias("first_seen"),
        F.max(F.when(single & closes & (F.col("before") >= F.col("at") - window - window), F.col("before"))).alias("last_seen"))
    # The alert's own two addresses are each other's peers if they met.
    peers = F.col("peers") - F.when(F.col("between") > 0, 2).otherwise(0)
    found = found.withColumn("peers", peers)
    return alerts.select("alert_id").join(found, "alert_id", "left").select(
        "alert_id", *[F.coalesce(c, F.lit(0)).cast(_BYTES if c == "bytes" else "long").alias(c) for c in _TOTALS],
        "first_seen", "last_seen")
