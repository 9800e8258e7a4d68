"""Verdicts on web addresses against trying every rule on every address."""

import itertools
import re

import pytest

from alertsmith.llm import url_rules
from alertsmith.llm.url_rules import SITE_RULES, UNWANTED, UrlRule

# Made-up addresses, odd ones included.
URLS = ["http://a.example.org/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://example.org", "http://org/",
        "https://Blog.X.COM/fr/a?x=/de/", "https://x.com/de/", "https://x.com/DE/", "http://notorg/", "http://x.com#/fr/", "x.com/fr/",
        "http://casino-win.example.com/en/", "http://mycasino.example.net/", "http://x.net/night/casino", "http://x.net/a/b.zip",
        "http://x.net/a/b.zip/c", "http://x.net/login", "http://x.net/login?next=1", "http://x.net/logins", "ftp://u:p@h.net:80/x://y",
        "://", "", None, "http://x.com/fr/\n/é", "http://é.com/de/" + "a" * 50000, "http://x.com/fr/a?x=/de/", "http://example.org/en/12"]


def plain(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url or "://").groups() if "://" in (url or "") else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (h := r.text.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r.text[len(h):])]
    return host, path, max(fits, key=lambda r: len(r.text), default=None)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id int, url string, host string")


def test_site_rules_go_by_host_and_path(pages):
    got = url_rules.judge_urls(pages).collect()
    assert len(got) == len(URLS)
    for r in got:
        host, path, rule = plain(URLS[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule.text), URLS[r["page_id"]]
        assert rule is None or (r["verdict"], r["pattern"]) == (rule.verdict, None)
    unwanted = {URLS[r["page_id"]]: r["pattern"] for r in got if r["pattern"]}
    assert unwanted == {"http://casino-win.example.com/en/": "*^casino^", "http://x.net/a/b.zip": "**.zip|",
                        "http://x.net/login": "**/login|", "http://x.net/login?next=1": "**/login|"}


def test_the_index_finds_what_trying_all_rules_finds():
    parts = ["*", "**", "^", "a", "b.c", "/", "ab", "-a/", "|"]
    rules = tuple(UrlRule("".join(p), "block") for n in (1, 2, 3, 4) for p in itertools.product(parts, repeat=n))[:2500]
    index = url_rules.RuleIndex((rules,), {"a": 9, "c": 2, "b": 5})
    assert len(index.always) < len(rules)
    for address in ("a/", "b.c/a", "ab.c/b-a/ab", "x.ab/a", "", "A.b/C", "a-b.c/ab|", "b.c", "*^/a"):
        all_fit = {at for at, r in enumerate(index.rules) if re.compile(r[3], re.DOTALL).match(address)}
        assert all_fit <= set(index.candidates(address)), address
        best = index.judge(address)
        assert (best and best[1]) == (index.rules[min(all_fit)][1] if all_fit else None)


def test_no_pages_and_no_rules(pages):
    assert url_rules.judge_urls(pages.where("page_id < 0")).count() == 0
    assert {(r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, (), ()).collect()} == {(None, "allow")}


def test_unwanted_patterns_have_keys():
    assert not url_rules.RuleIndex((SITE_RULES, UNWANTED), {}).always
