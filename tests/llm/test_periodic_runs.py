"""Periodic runs against trying every period at every word."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from daycarbon.llm.periodic_runs import find_runs, run_summary

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words):
    """(start, end, period) of all runs, by trying each period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            if len(stretch) >= max(6, 4 * q) and all(stretch[d:] != stretch[:-d] for d in range(1, q)):
                found.append((start, end + q, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng, letters):
    words = [rng.randrange(letters) for _ in range(rng.randrange(80))]
    for _ in range(rng.randrange(3)):
        if words:
            at, q = rng.randrange(len(words)), rng.randint(1, 12)
            words[at:] = [words[at + (i - at) % q] if at + (i - at) % q < len(words) else words[i]
                          for i in range(at, len(words))]
    return words * rng.randint(1, 3)


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_runs_equal_trying_every_period(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = made_up(rng, letters)
        assert find_runs(words, letters) == plain_runs(words)


def test_long_and_repetitive_lists():
    assert find_runs([0] * 100_000, 1) == [(0, 100_000, 1)]
    phrase = list(range(9_000))
    assert find_runs([0, *phrase * 5, 0, 0], 9_000) == [(1, 45_002, 9_000)]
    assert find_runs(phrase * 3, 9_000) == []


def test_summary_of_odd_texts(spark, documents):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a a a a a", "a\ta\na a  a a", "x b b b b b b y b b b b b b", "é ü " * 4 + "é", "A a " * 4,
             "a a a a a a b " * 5] + [" \n".join(map(str, made_up(rng, 3))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "z", 0) for i, t in enumerate([*texts, texts[5]])],
                                 "doc_id int, text string, runs string, start int")
    for docs in (rows, documents):
        got = sorted(map(tuple, run_summary(docs).collect()), key=str)
        want = []
        for doc_id, text in docs.select("doc_id", "text").collect():
            words = re.findall(WORD, text or "")
            runs = plain_runs(words) if len(words) < 5_000 else []
            top = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]), default=None)
            kept = (w for i, w in enumerate(words) if not any(s + q <= i < e for s, e, q in runs))
            listed = "".join(f"{s},{e - s},{q}\n" for s, e, q in runs)
            most = (top[0], top[1] - top[0], top[2], 1000 * (top[1] - top[0]) // top[2]) if top else (None,) * 4
            want.append((doc_id, len(runs), *most, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, " ".join(kept)))))
        assert got == sorted(want, key=str)
    assert run_summary(documents.limit(0)).count() == 0
