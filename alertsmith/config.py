"""Triage settings: every threshold, weight and lookup list the jobs use.

All operators take a :class:`TriageConfig` (defaulting to :data:`DEFAULT`), so a
team can tune thresholds or lists without touching job code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The ten alert types an alert may carry; anything else becomes "unknown".
ALERT_TYPES = (
    "phishing_email",
    "malware_detected",
    "c2_communication",
    "brute_force",
    "data_exfiltration",
    "ransomware",
    "suspicious_powershell",
    "credential_theft",
    "lateral_movement",
    "persistence_mechanism",
)

# Inclusive score floors of the severity bands, highest first.
SEVERITY_FLOORS = (("CRITICAL", 80), ("HIGH", 60), ("MEDIUM", 40), ("LOW", 20), ("INFO", 0))

# Weights of the five score parts.
WEIGHTS = {
    "detection": 0.4,
    "abuse": 0.2,
    "tactic": 0.2,
    "ioc_type": 0.1,
    "source": 0.1,
}

# Base score of each ATT&CK tactic (case-sensitive); any other tactic scores 50.
TACTIC_SCORES = {
    "Impact": 95,
    "Exfiltration": 90,
    "Command and Control": 85,
    "Lateral Movement": 80,
    "Credential Access": 75,
    "Collection": 70,
    "Execution": 70,
    "Persistence": 65,
    "Privilege Escalation": 65,
    "Defense Evasion": 60,
    "Initial Access": 50,
    "Discovery": 40,
    "Reconnaissance": 30,
    "Resource Development": 20,
}
TACTIC_DEFAULT = 50

# Risk of each indicator type; other types, and alerts with no indicator, score 10.
IOC_TYPE_RISK = {
    "hash_sha256": 90,
    "hash_sha1": 85,
    "hash_md5": 80,
    "url": 70,
    "domain": 60,
    "ip": 50,
    "email": 30,
}
IOC_TYPE_RISK_DEFAULT = 10

# Priority of each alert source (lower-cased); any other source scores 50.
SOURCE_PRIORITY = {
    "edr": 90,
    "siem_correlation": 85,
    "firewall": 80,
    "ids": 75,
    "email_gateway": 70,
    "proxy": 60,
    "dns": 55,
    "user_report": 40,
}
SOURCE_DEFAULT = 50

# Analyst advice per severity label; any other label gets "Review alert.".
RECOMMENDED_ACTIONS = {
    "CRITICAL": "IMMEDIATE ESCALATION (P1). Contain affected endpoint. Trigger IR Playbook.",
    "HIGH": "Escalate to Tier 2. Investigate immediately. Block malicious IOCs.",
    "MEDIUM": "Add to triage queue. Review within 4 hours.",
    "LOW": "Log and monitor. Close if no further activity.",
    "INFO": "Informational only. No action required.",
}
RECOMMENDED_DEFAULT = "Review alert."

# Domains never reported as indicators (exact match; subdomains still count).
DOMAIN_ALLOWLIST = (
    "google.com",
    "microsoft.com",
    "github.com",
    "amazonaws.com",
    "cloudflare.com",
    "mozilla.org",
)

# Top-level suffixes a domain indicator must end with, in the order they are tried.
DOMAIN_SUFFIXES = (
    "com", "net", "org", "xyz", "info", "io", "co", "biz", "ru", "cn", "tk", "ml",
    "ga", "cf", "gq", "top", "club", "online", "site", "tech", "store", "app", "dev", "me",
)

# IPv4 blocks counted as private for valid dotted quads (192.0.0.9 and
# 192.0.0.10 are carved out of 192.0.0.0/24). Multicast and 100.64/10 are public.
PRIVATE_IPV4_BLOCKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
)
PRIVATE_IPV4_EXCEPTIONS = ("192.0.0.9", "192.0.0.10")

# Text prefixes that mark a string that is not a valid IPv4 address as private.
PRIVATE_TEXT_PREFIXES = ("10.", "172.16.", "172.17.", "172.18.", "172.19.", "172.20.",
                         "172.21.", "172.22.", "172.23.", "172.24.", "172.25.", "172.26.",
                         "172.27.", "172.28.", "172.29.", "172.30.", "172.31.", "192.168.",
                         "127.", "0.", "169.254.", "255.")

# Attachment extensions that make an email row suspicious.
RISKY_EXTENSIONS = (".exe", ".vbs", ".docm", ".bat", ".ps1")

# Provider routing: provider -> {ioc_type: route}. Email goes to no provider.
PROVIDER_ROUTES = {
    "virustotal": {
        "ip": "ip-addresses",
        "domain": "domains",
        "hash_sha256": "files",
        "hash_sha1": "files",
        "hash_md5": "files",
        "url": "urls",
    },
    "abuseipdb": {"ip": "check"},
    "otx": {
        "ip": "IPv4",
        "domain": "domain",
        "hash_sha256": "file",
        "hash_sha1": "file",
        "hash_md5": "file",
    },
}
ABUSE_MAX_AGE_DAYS = 90

# Alert types whose CRITICAL alerts get their host quarantined.
QUARANTINE_TYPES = ("ransomware", "malware_detected", "lateral_movement")

DEFAULT_RUN_TS = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class DetectionRules:
    """Thresholds of the five log detection rules."""

    brute_force_min_attempts: int = 20
    brute_force_port: str = "22"
    beacon_min_hits: int = 3
    beacon_port: str = "443"
    beacon_words: tuple[str, ...] = ("beacon", "callback")
    exfil_min_bytes: int = 1_000_000_000
    lateral_min_targets: int = 3
    lateral_port: str = "3389"
    lateral_listed_targets: int = 5


@dataclass(frozen=True)
class TriageConfig:
    """Every tunable of the triage jobs, with their default values."""

    run_ts: _dt.datetime = DEFAULT_RUN_TS
    rules: DetectionRules = field(default_factory=DetectionRules)
    severity_floors: tuple = SEVERITY_FLOORS
    weights: dict = field(default_factory=lambda: dict(WEIGHTS))
    tactic_scores: dict = field(default_factory=lambda: dict(TACTIC_SCORES))
    tactic_default: int = TACTIC_DEFAULT
    ioc_type_risk: dict = field(default_factory=lambda: dict(IOC_TYPE_RISK))
    ioc_type_risk_default: int = IOC_TYPE_RISK_DEFAULT
    source_priority: dict = field(default_factory=lambda: dict(SOURCE_PRIORITY))
    source_default: int = SOURCE_DEFAULT
    critical_hint_boost: float = 15.0
    domain_allowlist: tuple = DOMAIN_ALLOWLIST
    # Context window of evidence snippets, in characters each side.
    context_window: int = 50
    # Intel results are reused for this many seconds after they were fetched.
    intel_ttl_seconds: int = 86_400
    # A feed miss reports this many engines and no detections.
    clean_vt_total: int = 89

    def with_run_ts(self, run_ts: _dt.datetime) -> "TriageConfig":
        from dataclasses import replace

        return replace(self, run_ts=run_ts)


DEFAULT = TriageConfig()
