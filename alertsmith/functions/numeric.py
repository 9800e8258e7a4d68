"""Rounding that agrees with Python's ``round(x, 2)`` on doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(x: Column) -> Column:
    """Round a non-negative double to 2 places, half to even on its exact binary value.

    ``bround`` rounds the shortest decimal text of the double, so 2.675 (stored
    as 2.67499999...) would become 2.68. Here the double is scaled by a power of
    two to an exact integer N = x * 2^k, and N * 100 / 2^k is rounded with
    integer arithmetic, which is exact.
    """
    k = F.lit(53) - F.floor(F.log2(x)).cast("int")
    n = (x * F.pow(F.lit(2.0), k)).cast("bigint")
    p = n * F.lit(100)
    d = F.call_function("shiftleft", F.lit(1).cast("bigint"), k)
    f = F.call_function("shiftright", p, k)
    r = p - F.call_function("shiftleft", f, k)
    q = (F.when(r * 2 > d, f + 1)
         .when(r * 2 < d, f)
         .otherwise(f + F.pmod(f, F.lit(2))))
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x < F.lit(0.004), F.lit(0.0)) \
        .otherwise(q.cast("double") / F.lit(100.0))
