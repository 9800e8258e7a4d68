"""The ATT&CK technique catalog and its links from alert and indicator types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_attack_catalog(techniques: DataFrame, links: DataFrame) -> DataFrame:
    """One row per distinct (link_kind, link_key, technique_id), resolved
    against the catalog: ``in_catalog``, and the technique's tactic and severity."""
    cat = techniques.select("technique_id", "tactic", "severity", F.lit(True).alias("in_catalog"))
    return (links.select("link_kind", "link_key", "technique_id").distinct()
            .join(cat, "technique_id", "left")
            .select("link_kind", "link_key", "technique_id",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "tactic", "severity"))


def technique_tactics(techniques: DataFrame, links: DataFrame) -> DataFrame:
    """Tactic of every technique id the links name, or 'Unknown' when the id
    is not in the catalog."""
    return (links.select("technique_id").distinct()
            .join(techniques.select("technique_id", "tactic"), "technique_id", "left")
            .select("technique_id", F.coalesce("tactic", F.lit("Unknown")).alias("tactic")))


# DuckDB statements of the resolved links and technique tactics over views
# ``attack_techniques`` and ``attack_links``, for tests.
CATALOG_LINKS_SQL = """
SELECT l.link_kind, l.link_key, l.technique_id, t.technique_id IS NOT NULL AS in_catalog, t.tactic, t.severity
FROM (SELECT DISTINCT link_kind, link_key, technique_id FROM attack_links) l
LEFT JOIN attack_techniques t USING (technique_id)
"""

TECHNIQUE_TACTICS_SQL = """
SELECT l.technique_id, coalesce(t.tactic, 'Unknown') AS tactic
FROM (SELECT DISTINCT technique_id FROM attack_links) l LEFT JOIN attack_techniques t USING (technique_id)
"""
