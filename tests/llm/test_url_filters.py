"""Verdicts on web addresses, against worked cases and a plain search for each term."""

import re

import pytest

from daycarbon.llm.url_filters import RULES, SOFT, STRICT, Rule, RuleBook, judge_urls, split_url


@pytest.mark.parametrize("url, parts", [
    (None, ("", "")), ("", ("", "")), ("no scheme/path", ("", "")), ("http://", ("", "")),
    ("http://A.Example.NET", ("a.example.net", "")), ("http://a.net?q=/x", ("a.net", "")),
    ("HTTP://É.net/P/?u=http://b.org/", ("É.net", "/P/")), ("//x://y/z#://", ("y", "/z")), ("a://b#/c", ("b", ""))])
def test_hosts_and_paths(url, parts):
    assert split_url(url) == parts


def test_rules_fit_subdomains_below_a_path(spark):
    # Made-up addresses.
    want = {"http://net/": ("net/", "block"), "http://x.net": (None, "allow"), "http://xnet/": (None, "allow"),
            "http://a.example.net/en/1": ("example.net/en/", "allow"), "http://myexample.net/en/1": ("net/", "block"),
            "http://example.net/en": ("net/", "block"), "http://b.example.com/de/": ("example.com/de/", "block"),
            "http://b.example.com/DE/": (None, "allow"), "http://w.org/fr/porn": ("org/fr/", "allow"),
            "http://w.org/en/porn": (None, "block"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, u, "x") for u in [*want, None]], "page_id string, url string, verdict string")
    got = judge_urls(pages).collect()
    assert len(got) == len(want) + 1
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == want
    assert judge_urls(pages.limit(0)).count() == 0


def test_the_longest_rule_wins():
    rules = [Rule("allow", "a.b", "/x"), Rule("block", "b", "/xyz/"), Rule("allow", "b", "/xy"), Rule("block", "a.b", "/x/1")]
    assert RuleBook(rules).find("c.a.b", "/xyz/") == rules[1]
    assert RuleBook(rules).find("c.a.b", "/xy") == rules[0]
    assert RuleBook(rules).find("c.b", "/xy") == rules[2]
    assert RuleBook([*RULES]).find("", "/") is None


def test_terms_count_once_and_only_as_whole_words(spark):
    urls = [f"http://a.com/{a}{mark}{b}" for a in ("sex", "casino", "the", "porn", "xxx") for b in ("bet", "sex", "casino", "essex", "cam")
            for mark in ("", "-", "/", ".", "1", "é", "%2D", "_", "?SEX=")] + ["http://a.com/" + "x" * 100_000 + "/warez"]
    got = judge_urls(spark.createDataFrame([(u, u) for u in urls], "page_id string, url string"), rules=()).collect()
    for row in got:
        words = set(re.split(r"[\W_]+", row["page_id"].replace("%2D", "-").lower()))
        bad = bool(words & set(STRICT)) or len(words & set(SOFT)) >= 2
        assert (row["page_id"], row["verdict"]) == (row["page_id"], "block" if bad else "allow")
    plain = judge_urls(spark.createDataFrame([(1, urls[0])], "page_id int, url string"), (), (), ()).collect()
    assert plain[0]["verdict"] == "allow"
