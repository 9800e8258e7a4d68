"""Judge web addresses by lists of rules, few of which are tried on any one address.

A rule names a host and the start of a path. It fits that host and all its
subdomains. In its text ``*`` stands for any characters but ``/``, ``**`` for any
characters, ``^`` for the border of a word and a final ``|`` for the end of the
path; a text that starts with ``*`` fits any host. Words are runs of ASCII
letters and digits.

Every address that a rule fits holds certain words of the rule's text. Of these,
the one that the fewest addresses hold is the rule's key. An address looks up its
own words among the keys, and only the rules found that way run as regular
expressions. Rules without such a word are tried on every address.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    text: str
    verdict: str


# Sites that are taken or left whatever their addresses look like.
SITE_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)

# Words in the names of hosts that sell, gamble, track or show adult content, and paths without prose.
UNWANTED = tuple(
    [UrlRule(f"*^{word}^", "block") for word in (
        "ads", "adserver", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")]
    + [UrlRule(f"**/{page}", "block") for page in ("cart/", "checkout/", "login|", "login/", "signin|", "wp-login.php|")]
    + [UrlRule(f"**.{kind}|", "block") for kind in ("exe", "gif", "iso", "jpg", "mp3", "mp4", "png", "zip")])

_WORD = "[0-9A-Za-z]"
_PARTS = re.compile(r"\*\*|\*|\^|\|$|[^*^|]+|\|")
_PATTERNS = {"**": ".*", "*": "[^/]*", "^": f"(?:(?<!{_WORD})|(?!{_WORD}))"}


def rule_pattern(text: str) -> str:
    """The regular expression of a rule, to be matched at the start of host and path."""
    parts = _PARTS.findall(text)
    if parts[-1:] == ["|"]:
        parts[-1] = None
    start = "" if text.startswith("*") else r"(?:[^/]*\.)?"
    return start + "".join(r"\Z" if p is None else _PATTERNS.get(p) or re.escape(p) for p in parts)


def certain_words(text: str) -> set[str]:
    """The words, in lower case, that stand as whole words in every address the rule fits."""
    bordered = (text if text.startswith("*") else "^" + text)
    return {w.lower() for w in re.findall(rf"(?<![*0-9A-Za-z]){_WORD}+(?=[^*0-9A-Za-z])", bordered)}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z in lower case, and the path without query and fragment.

    Both are empty for a null and for a text without ``://``.
    """
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


class RuleIndex:
    """Rules by their keys. The rules of an earlier list win over those of later ones, then the longest text, then the first."""

    def __init__(self, lists: tuple[tuple[UrlRule, ...], ...], holders: dict[str, int]):
        ranked = [(number, rule) for number, rules in enumerate(lists)
                  for rule in sorted(rules, key=lambda r: -len(r.text))]
        self.rules = [(number, rule.text, rule.verdict, rule_pattern(rule.text)) for number, rule in ranked]
        self.keyed: dict[str, list[int]] = {}
        self.always: list[int] = []
        for at, (_, text, _, _) in enumerate(self.rules):
            words = certain_words(text)
            key = min(words, key=lambda w: (holders.get(w, 0), w), default=None)
            (self.always if key is None else self.keyed.setdefault(key, [])).append(at)

    def candidates(self, address: str) -> list[int]:
        """The rules to try on an address, best first."""
        found = [self.keyed[w] for w in set(re.findall(f"{_WORD}+", address.lower())) if w in self.keyed]
        return sorted({at for rules in (self.always, *found) for at in rules})

    def judge(self, address: str) -> tuple[int, str, str] | None:
        """Number of the list, text and verdict of the best rule that fits, or None."""
        for at in self.candidates(address):
            number, text, verdict, pattern = self.rules[at]
            if _compiled(pattern).match(address):
                return number, text, verdict
        return None


@lru_cache(maxsize=1 << 17)
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.DOTALL)


def word_holders(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How many of all addresses (column ``address``) hold each word that could be a rule's key."""
    words = sorted(set().union(*(certain_words(r.text) for r in rules)))
    if not words:
        return {}
    # The words come from the list of rules, which every task holds anyway.
    known = F.broadcast(addresses.sparkSession.createDataFrame([(w,) for w in words], "word string"))
    held = addresses.select(F.explode(F.array_distinct(F.split(F.lower("address"), "[^0-9a-z]+"))).alias("word"))
    return {r["word"]: r["n"] for r in held.join(known, "word").groupBy("word").agg(F.count("*").alias("n")).collect()}


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES, patterns: tuple[UrlRule, ...] = UNWANTED,
               otherwise: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` of each address.

    ``rule`` is the longest of ``rules`` that fits. Where none does, it is null
    and ``pattern`` is the longest of ``patterns`` that fits, if any. The verdict
    is that of the rule or pattern, or ``otherwise``. A null or broken address
    has an empty host and path. Every row gives one row, repeated ones too; columns with the
    names of added ones are replaced. The rules travel to every task, so their
    number is bounded by what fits one process.
    """
    added = ["host", "path", "rule", "pattern", "verdict"]
    own = [c for c in pages.columns if c not in added]
    host, path = host_and_path(F.col(url_col).cast("string"))
    index = RuleIndex((rules, patterns), word_holders(pages.select(F.concat(host, path).alias("address")), (*rules, *patterns)))

    @F.pandas_udf("number int, text string, verdict string")
    def best(addresses: pd.Series) -> pd.DataFrame:
        judge = lru_cache(maxsize=1 << 12)(index.judge)
        return pd.DataFrame([judge(a) or (None, None, None) for a in addresses], columns=["number", "text", "verdict"], dtype=object)

    judged = (pages.select(*own, host.alias("host"), path.alias("path")).withColumn("__best", best(F.concat("host", "path"))))
    return judged.select(
        *own, "host", "path", F.when(F.col("__best.number") == 0, F.col("__best.text")).alias("rule"),
        F.when(F.col("__best.number") == 1, F.col("__best.text")).alias("pattern"),
        F.coalesce("__best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
