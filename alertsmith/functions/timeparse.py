"""Strict time parsing in fixed formats, always giving UTC instants.

Zone-less texts get ``+0000`` appended and are parsed with an offset pattern,
so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertsmith.functions.text import strip_ws

# The six accepted alert time formats, tried in this order, as Spark patterns.
# ``True`` marks zone-less formats, which are read as UTC.
ALERT_TIME_FORMATS = (
    ("yyyy-M-d'T'H:m:s'Z'", True),              # ISO with Z
    ("yyyy-M-d'T'H:m:s.SSSSSS'Z'", True),       # ISO with a 1-6 digit fraction and Z
    ("yyyy-M-d'T'H:m:sXXX", False),             # ISO with +HH:MM / -HH:MM
    ("yyyy-M-d'T'H:m:sXX", False),              # ISO with +HHMM / -HHMM
    ("yyyy-M-d H:m:s", True),                   # dashed date and time
    ("yyyy/M/d H:m:s", True),                   # slashed date and time
    ("MMM d yyyy H:m:s", True),                 # English month abbreviation
)

# Log timestamps: ISO with Z or an offset and perhaps a fraction, or to the second without zone (UTC).
LOG_TIME_FORMATS = (
    ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX", False),
    ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX", False),
    ("yyyy-MM-dd'T'HH:mm:ss", True),
    ("yyyy-MM-dd HH:mm:ss", True),
)

# ISO times as other tools write them: a fraction and an offset may be missing.
ISO_TIME_FORMATS = LOG_TIME_FORMATS[:2] + (("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]", True),)


def _parse(c: Column, formats) -> Column:
    attempts = []
    for fmt, zoneless in formats:
        if zoneless:
            attempts.append(F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(fmt + "XX")))
        else:
            attempts.append(F.try_to_timestamp(c, F.lit(fmt)))
    return F.coalesce(*attempts)


def parse_alert_time(c: Column) -> Column:
    """Trimmed text parsed by the first fitting alert format, else null."""
    return _parse(strip_ws(c), ALERT_TIME_FORMATS)


def parse_log_time(c: Column) -> Column:
    """Trimmed log timestamp cell as an instant, else null."""
    return _parse(strip_ws(c), LOG_TIME_FORMATS)


def parse_iso_time(c: Column) -> Column:
    """An ISO date-time as an instant, UTC without an offset, else null."""
    return _parse(c, ISO_TIME_FORMATS)
