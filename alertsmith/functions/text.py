"""String helpers: white-space trimming as Python's ``str.strip`` does it, and
evidence snippets around regex matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode White_Space plus
# the four ASCII separator controls U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{WS}+|{WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (tabs, new lines and Unicode spaces included)."""
    return F.regexp_replace(c, _STRIP, "")


def blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) == 0, F.lit(None).cast("string")).otherwise(c)


def snippet(text: Column, start: Column, end: Column, window: int) -> Column:
    """Evidence snippet of ``text`` around the match ``[start, end)`` (0-based code points).

    ``window`` characters each side are kept, line feeds become spaces, the
    result is trimmed, and ``...`` marks each side that was cut.
    """
    lo, hi = F.greatest(F.lit(0), start - window), end + window
    body = strip_ws(F.translate(F.substring(text, lo + 1, hi - lo), "\n", " "))
    # Looking for one more character spares counting those of the whole text for each match.
    return F.concat(
        F.when(lo > 0, F.lit("...")).otherwise(F.lit("")),
        body,
        F.when(F.substring(text, hi + 1, F.lit(1)) != "", F.lit("...")).otherwise(F.lit("")),
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    A one-element array carries the value into the lambda. Use it whenever an
    array is needed inside another lambda: a lambda body is evaluated once per
    element, and the optimizer may inline a projected column's defining
    expression there.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _running_sums(values: Column) -> Column:
    """Inclusive running sums of a short int array; each step copies the sums so far."""
    start = F.struct(F.lit(0).alias("s"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(values, start, lambda acc, x: F.struct(
        (acc["s"] + x).alias("s"), F.array_append(acc["out"], acc["s"] + x).alias("out")), lambda acc: acc["out"])


def prefix_sums(values: Column, block: int = 16, levels: int = 2) -> Column:
    """Inclusive running sums of an int array in near-linear work.

    The array is cut into blocks of ``block`` elements. The running sums of the
    blocks are found in the same way, ``levels`` deep, and each element adds the
    sum of its own block up to itself to that of all blocks before. That is
    O(n * block + (n / block^levels)^2), exact at any length.
    """
    if levels == 0:
        return _running_sums(values)

    def total(a, start, count):
        return F.aggregate(F.slice(a, start, count), F.lit(0), lambda s, y: s + y)

    def body(a):
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / block).cast("int")),
                           lambda b: total(a, b * block + 1, F.lit(block)))
        return F.when(F.size(a) <= block, _running_sums(a)).otherwise(let(
            prefix_sums(sums, block, levels - 1), lambda ends: F.transform(a, lambda x, i: (
                x + total(a, i - i % block + 1, i % block)
                + F.coalesce(F.get(ends, F.floor(i / block).cast("int") - 1), F.lit(0))))))

    return let(values, body)


def match_offsets(pieces: Column) -> Column:
    """Pair each regex match with its 0-based start in code points.

    ``pieces`` is the text cut at both ends of every match, so the second,
    fourth ... piece is a match, and it ends where the running length ends.
    """
    def body(p):
        ends = prefix_sums(F.transform(F.sequence(F.lit(1), F.floor(F.size(p) / 2).cast("int")), lambda i: (
            F.length(F.element_at(p, 2 * i - 1)) + F.length(F.element_at(p, 2 * i)))))
        return F.zip_with(F.filter(p, lambda _, i: i % 2 == 1), ends, lambda m, e: F.struct(
            m.alias("value"), (e - F.length(m)).cast("int").alias("start")))

    return let(pieces, lambda p: F.when(F.size(p) > 1, body(p)).otherwise(
        F.array().cast("array<struct<value:string,start:int>>")))


# Marks the ends of matches. No pattern's matches may hold it or the character that stands in for it.
_END, _LIKE_END = "\x1f", "\x1e"


def add_matches(df, text: str, pattern: str, name: str, part: str = ""):
    """Add column ``name``: all matches of ``pattern`` in column ``text`` with
    their starts, as ``array<struct<value:string,start:int>>`` (empty for null text).

    The text is searched once. Both ends of each match get a separator character
    (U+001F), and the text is then cut there; separators in the text itself are
    taken for another one (U+001E), which no match holds either. Texts without
    ``part``, which every match holds, are not searched.
    """
    t = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_END), F.lit(_LIKE_END))
    marked = F.when(F.contains(t, F.lit(part)), F.regexp_replace(t, pattern, f"{_END}$0{_END}")).otherwise(t)
    return df.withColumn(name, match_offsets(F.split(marked, _END, -1)))
