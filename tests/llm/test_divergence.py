"""Divergence of sources against a plain version that visits every term of every pair."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from daycarbon.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def plain_divergence(rows):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    result = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= 3]
        table = {s: [counts[lang, s][t] for t in kept] for s in sources}
        table[None] = [sum(column) for column in zip(*table.values())] if kept else []
        p = {s: [1 + 10**9 * (n + 1) // (sum(row) + len(kept)) for n in row] for s, row in table.items()}
        for s in sources:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode()) for o in sources - {s}]
            terms = [(-((a - b) ** 2 // b), t.encode()) for t, n, a, b in zip(kept, table[s], p[s], p[None]) if n and a > b]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                result += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(listed, 1)]
    return sorted(result)


def check(spark, rows, **tile):
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    got = sorted(map(tuple, divergence.source_divergence(table.repartition(3), **tile).collect()))
    assert got == plain_divergence(rows)


def test_odd_rows_equal_a_plain_version(spark, documents):
    # Made-up texts.
    rows = [("The cat, the Cat 3dogs é1É", "en", "a"), ("the cat dogs", "en", "b"), ("THE cat dogs dogs", "en", None),
            (None, None, None), ("", "en", "none"), ("x", "de", "b"), ("naïve naïve x" * 400, "en", "a"), ("the\x00cat\x7fé", "en", "é")]
    check(spark, rows + rows[:3])
    check(spark, [tuple(r) for r in documents.select("text", "lang", "source").collect()])
    assert divergence.source_divergence(documents.limit(0)).count() == 0


@pytest.mark.parametrize("rows, columns", [(64, 4096), (4, 32), (1, 7)])
def test_tiles_do_not_change_the_result(spark, rows, columns):
    random = np.random.default_rng(4)
    texts = []
    for k in range(160):
        words = (random.pareto(0.7, random.integers(0, 90)) * (1 + k % 3)).astype(int) % 400
        texts.append((" ".join("".join(chr(97 + int(d)) for d in str(w)) for w in words), "en" if k % 5 else "fr", f"s{k % 11}"))
    check(spark, texts, tile_rows=rows, tile_columns=columns)


def test_few_quadrants_at_a_time(monkeypatch):
    random = np.random.default_rng(1)
    table = np.where(random.random((5, 60)) < 0.2, random.integers(1, 99, (5, 60)), 0)
    zero = random.integers(1, 99, 5)
    tree = divergence.Quadtree(*np.nonzero(table), table[table > 0], 6)
    whole = divergence.compare_rows(tree, tree, zero, zero, 6, True)
    monkeypatch.setattr(divergence, "FRONTIER", 7)
    assert all((a == b).all() for a, b in zip(whole, divergence.compare_rows(tree, tree, zero, zero, 6, True)))
    assert whole[2][0, 1] == ((table[0] > 0) | (table[1] > 0)).sum()
