"""Judge web addresses by host rules and, where none fits, by the words in them.

A rule allows or blocks a host with all its subdomains, below a path. Other addresses are searched for all
terms of a weighted vocabulary at once (Aho-Corasick). A term counts only where no letter or digit touches it,
so "essex" holds no "sex". One strict term blocks an address, and so do several different soft ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daycarbon.llm.tables import read


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))
#: Terms that mark adult, gambling and piracy sites by themselves, and terms that other sites use as well.
STRICT = ("porn", "porno", "pornography", "xxx", "xvideos", "hentai", "milf", "camgirls", "warez", "keygen")
SOFT = ("adult", "bet", "betting", "cam", "casino", "crack", "dating", "escort", "gambling", "jackpot", "nude",
        "poker", "sex", "sexy", "slots", "torrent", "viagra", "webcam")
#: Different soft terms that block an address.
SOFT_HITS = 2

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for an address without `://`."""
    parts = PARTS.search(url or "")
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


class RuleBook:
    """Rules by host, so that an address costs one look-up per label of its host however many rules there are."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones that with the longer host."""
        best = None
        while host:
            for rule in self.by_host.get(host, ()):
                if path.startswith(rule.path) and (best is None or
                                                   len(rule.host + rule.path) > len(best.host + best.path)):
                    best = rule
            host = host.partition(".")[2]
        return best


class Vocabulary:
    """Finds all strict and soft terms of an address in one pass over it."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str], soft_hits: int):
        self.terms, self.soft_hits = ahocorasick.Automaton(), soft_hits
        for term in soft:
            self.terms.add_word(term, (term, 1))
        for term in strict:
            self.terms.add_word(term, (term, soft_hits))
        self.terms.make_automaton()

    def blocks(self, url: str | None) -> bool:
        """Whether the different terms found weigh enough; percent codes are decoded first."""
        text, found = unquote(url or "").translate(LOWER), {}
        if not len(self.terms):
            return False
        for last, (term, weight) in self.terms.iter(text):
            before, after = text[:last + 1 - len(term)][-1:], text[last + 1:last + 2]
            if not before.isalnum() and not after.isalnum():
                found[term] = weight
        return sum(found.values()) >= self.soft_hits


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, strict: Sequence[str] = STRICT,
               soft: Sequence[str] = SOFT, soft_hits: int = SOFT_HITS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages`, repeats included.

    `rule` is the host and path of the rule that decided, NULL where the vocabulary did. A NULL, empty or
    incomplete address has an empty host and path, fits no rule and is searched for terms like any other.
    An empty table gives an empty result; other columns are not read. Rules and terms go to each task, so
    they have to fit in memory.
    """
    source = pages.select("page_id", "url")
    kind = source.schema["page_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, vocabulary = RuleBook(rules), Vocabulary(strict, soft, soft_hits)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = book.find(host, path)
                rows.append((host, path, rule and rule.host + rule.path,
                             rule.verdict if rule else "block" if vocabulary.blocks(url) else "allow"))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"])

    return source.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of each of the `pages`."""
    return judge_urls(read(spark, folder, "pages"))
