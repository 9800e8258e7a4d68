"""Address tests: valid dotted IPv4, private blocks, text prefixes."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertsmith import config
from alertsmith.functions.text import let

# One decimal octet 0-255 without leading zeros (ASCII digits only).
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_EXACT = rf"^{OCTET}(?:\.{OCTET}){{3}}$"


def is_valid_ipv4(c: Column) -> Column:
    return F.coalesce(c.rlike(IPV4_EXACT), F.lit(False))


def ipv4_to_long(c: Column) -> Column:
    """Numeric value of a dotted quad; only meaningful when :func:`is_valid_ipv4` holds."""
    def number(parts):
        value = F.lit(0).cast("bigint")
        for i in range(4):
            value = value * F.lit(256) + F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint")
        return value

    return let(F.split(c, r"\."), number)


def _block_ranges(blocks, exceptions):
    ranges = [(int(n.network_address), int(n.broadcast_address))
              for n in (ipaddress.ip_network(b) for b in blocks)]
    holes = sorted(int(ipaddress.ip_address(a)) for a in exceptions)
    out = []
    for lo, hi in ranges:
        cur = lo
        for h in holes:
            if lo <= h <= hi:
                if cur <= h - 1:
                    out.append((cur, h - 1))
                cur = h + 1
        if cur <= hi:
            out.append((cur, hi))
    return out


PRIVATE_RANGES = _block_ranges(config.PRIVATE_IPV4_BLOCKS, config.PRIVATE_IPV4_EXCEPTIONS)


def _ranges() -> Column:
    return F.array(*[F.struct(F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi"))
                     for lo, hi in PRIVATE_RANGES])


def in_private_block(c: Column) -> Column:
    return let(ipv4_to_long(c), lambda n: F.exists(_ranges(), lambda r: n.between(r["lo"], r["hi"])))


def has_private_prefix(c: Column) -> Column:
    cond = F.lit(False)
    for p in config.PRIVATE_TEXT_PREFIXES:
        cond = cond | c.startswith(p)
    return F.coalesce(cond, F.lit(False))


def is_private(c: Column) -> Column:
    """Private for a valid IPv4 means a private block; other text falls back to prefixes."""
    return let(c, lambda v: F.when(is_valid_ipv4(v), in_private_block(v)).otherwise(has_private_prefix(v)))


def is_internal(c: Column) -> Column:
    """Internal only for a valid IPv4 in a private block (IPv6 and other text never are)."""
    return let(c, lambda v: F.when(is_valid_ipv4(v), in_private_block(v)).otherwise(F.lit(False)))
