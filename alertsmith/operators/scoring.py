"""Risk scoring, severity bands and analyst advice.

Each of the five score parts is rounded to 2 places, half to even on the
computed double (as Python's ``round`` does), before the parts are summed. The
sum, the boost and the clamp are then done in ``decimal(5,2)``, so a score of
exactly 80.00 is CRITICAL however the parts add up in binary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.numeric import round_half_even_2
from alertsmith.operators.enrichment import literal_map

D = "decimal(5,2)"


def _part(x: Column) -> Column:
    return round_half_even_2(x.cast("double"))


def _listed_part(key: Column, values: dict, default: float, weight: float) -> Column:
    """The part of a listed value; there are few of them, so they are rounded here and not again for every alert."""
    parts = {k: round(float(v) * weight, 2) for k, v in values.items()}
    return F.coalesce(F.try_element_at(literal_map(parts), key), F.lit(round(float(default) * weight, 2)))


def score_parts(cfg: config.TriageConfig = config.DEFAULT) -> list[Column]:
    """The five rounded parts, over columns max_ratio, max_abuse, max_type_risk,
    mitre_tactic (before backfill), source and severity_hint."""
    w = cfg.weights
    return [
        _part((F.col("max_ratio") * F.lit(100.0)) * F.lit(w["detection"])).alias("detection_part"),
        _part(F.col("max_abuse").cast("double") * F.lit(w["abuse"])).alias("abuse_part"),
        _listed_part(F.col("mitre_tactic"), cfg.tactic_scores, cfg.tactic_default, w["tactic"]).alias("tactic_part"),
        _part(F.col("max_type_risk").cast("double") * F.lit(w["ioc_type"])).alias("type_part"),
        _listed_part(F.lower(F.col("source")), cfg.source_priority, cfg.source_default, w["source"]).alias("source_part"),
    ]


def severity_of(score: Column, cfg: config.TriageConfig = config.DEFAULT) -> Column:
    """Label of the highest inclusive floor the score reaches."""
    floors = sorted(cfg.severity_floors, key=lambda f: f[1], reverse=True)
    out = None
    for label, floor in floors:
        cond = score >= F.lit(floor)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(floors[-1][0]))


def recommended_action(severity: Column, cfg: config.TriageConfig = config.DEFAULT) -> Column:
    return F.coalesce(F.try_element_at(literal_map(config.RECOMMENDED_ACTIONS), F.upper(severity)),
                      F.lit(config.RECOMMENDED_DEFAULT))


def score_alerts(scored_input: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    """``scored_input`` holds alert_id, mitre_tactic, source, severity_hint and
    the evidence maxima. Adds the parts, hint_boost, score and severity."""
    parts = scored_input.select("*", *score_parts(cfg))
    total = sum((F.col(p).cast(D) for p in ("detection_part", "abuse_part", "tactic_part",
                                            "type_part", "source_part")), F.lit(0).cast(D))
    critical_floor = dict(cfg.severity_floors)["CRITICAL"]
    boost = F.when((F.lower(F.col("severity_hint")) == "critical") & (F.col("raw_sum") < critical_floor),
                   F.lit(cfg.critical_hint_boost)).otherwise(F.lit(0.0))
    out = (parts.withColumn("raw_sum", total)
           .withColumn("hint_boost", boost)
           .withColumn("score_dec", F.least(F.greatest(F.col("raw_sum") + F.col("hint_boost").cast(D),
                                                       F.lit(0).cast(D)), F.lit(100).cast(D))))
    return (out.withColumn("score", F.col("score_dec").cast("double"))
            .withColumn("severity", severity_of(F.col("score_dec"), cfg))
            .drop("raw_sum", "score_dec"))


def classify_severity(scores: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    return scores.select("alert_id", "score", severity_of(F.col("score"), cfg).alias("severity"))


def recommend_actions(severities: DataFrame, cfg: config.TriageConfig = config.DEFAULT) -> DataFrame:
    return severities.select("alert_id", "severity",
                             recommended_action(F.col("severity"), cfg).alias("recommended_action"))
