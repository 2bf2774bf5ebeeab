"""Stretches of a text that repeat the same few words over and over, found in a grammar of the text.

A run is a stretch of words with smallest period q (words q apart are equal), at least 6 words and 4 q long, that
cannot be made longer. Each text is compressed by Re-Pair: its most frequent pair of neighbours becomes a new
symbol until no pair occurs twice. A run lies across the seam of the smallest symbol that holds it whole, so it is
sought once per symbol, however often the symbol occurs, and then carried to all places that derive from it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.words import STEP, Words, mix, slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Re-Pair over a list of numbers. Symbol k stands for `length[k]` of them, first at place `first[k]`.

    Symbols below `terminals` are the numbers themselves; the others have two `parts`. What is left of the
    list after the last replacement is joined pairwise, so that one symbol derives all of it.
    """

    def __init__(self, numbers: list[int], terminals: int):
        self.terminals = terminals
        self.parts: list[tuple[int, int]] = []
        self.length = [1] * terminals
        self.first = [0] * terminals
        rest = self._replace_pairs(numbers)
        while len(rest) > 1:
            joined = [(self._add(a, b, at), at) for (a, at), (b, _) in zip(rest[::2], rest[1::2])]
            rest = joined + rest[len(joined) * 2:]
        self.root = rest[0][0]

    def _add(self, a: int, b: int, at: int) -> int:
        self.parts.append((a, b))
        self.length.append(self.length[a] + self.length[b])
        self.first.append(at)
        return len(self.length) - 1

    def _replace_pairs(self, numbers: list[int]) -> list[tuple[int, int]]:
        """Replace pairs from the most frequent on; returns the symbols left with their places.

        A symbol stays at the place of its first number, and `after` and `before` link the places in use.
        All places of a pair are known once its newer symbol is made, and later only get fewer, so they are
        counted again when the pair's turn comes.
        """
        size = len(numbers)
        symbol, after, before = [*numbers, -1], list(range(1, size + 2)), list(range(-1, size))
        places = defaultdict(list)
        for at, pair in enumerate(zip(numbers, numbers[1:])):
            places[pair].append(at)
        queue = [(-len(found), order, pair) for order, (pair, found) in enumerate(places.items()) if len(found) > 1]
        heapq.heapify(queue)
        order = len(places)
        while queue:
            count, turn, pair = heapq.heappop(queue)
            a, b = pair
            found, last = [], -1
            for at in places.pop(pair):
                if at != last and symbol[at] == a and symbol[after[at]] == b:
                    found.append(at)
                    last = after[at]
            if len(found) < 2:
                continue
            if len(found) < -count:
                places[pair] = found
                heapq.heappush(queue, (-len(found), turn, pair))
                continue
            new = self._add(a, b, found[0])
            fresh = defaultdict(list)
            for at in found:
                gone, left = after[at], before[at]
                right = after[gone]
                symbol[at], symbol[gone], after[at], before[right] = new, -1, right, at
                if left >= 0:
                    fresh[symbol[left], new].append(left)
                if right < size:
                    fresh[new, symbol[right]].append(at)
            for pair, found in fresh.items():
                if len(found) > 1:
                    places[pair] = found
                    heapq.heappush(queue, (-len(found), order, pair))
                    order += 1
        rest, at = [], 0
        while at < size:
            rest.append((symbol[at], at))
            at = after[at]
        return rest


def runs_at_seam(w: list[int], low: int, seam: int, high: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of w[low:high] with words on both sides of `seam`, maximal in that range.

    Such a run has two whole periods on one side, so its period is the distance from the word at the seam to
    an equal one on that side.
    """
    found: list[tuple[int, int, int]] = []
    longest = (high - low) // LEAST_PERIODS
    for edge, way, room in ((seam, 1, high - seam), (seam - 1, -1, seam - low)):
        word, q, last = w[edge], 1, min(longest, room // 2)
        while q <= last:
            if w[edge + way * q] != word or w[edge + way * (2 * q - 1)] != w[edge + way * (q - 1)]:
                q += 1
                continue
            # Two periods inside a run already found, of a period no longer, can only repeat that run.
            far = edge + way * (2 * q - 1)
            inside = next((r for r in found if r[2] <= q and r[0] <= min(edge, far) and max(edge, far) < r[1]), None)
            if inside:
                q = max(q, (inside[1] - edge if way > 0 else edge + 1 - inside[0]) // 2) + 1
                continue
            # Grow from one period beside the seam while the word a period away is equal.
            start = seam if way > 0 else seam - q
            end = start + q
            while end < high and w[end] == w[end - q]:
                end += 1
            while start > low and w[start - 1] == w[start - 1 + q]:
                start -= 1
            side = end - seam if way > 0 else seam - start
            if start < seam < end and side >= 2 * q and end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.append((start, end, q))
            q += 1
    return found


def find_runs(numbers: list[int], terminals: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of a list of numbers from 0 to `terminals` - 1, by start, then period."""
    if len(numbers) < LEAST_WORDS:
        return []
    grammar = Grammar(numbers, terminals)
    own: dict[int, list[tuple[int, int, int]]] = {}
    holds = [False] * len(grammar.length)
    for k, (a, b) in enumerate(grammar.parts, terminals):
        if grammar.length[k] >= LEAST_WORDS:
            at = grammar.first[k]
            runs = runs_at_seam(numbers, at, at + grammar.length[a], at + grammar.length[k])
            if runs:
                own[k] = [(s - at, e - at, q) for s, e, q in runs]
            holds[k] = bool(runs) or holds[a] or holds[b]
    # A symbol is older than those made of it, so all places of a symbol are known when its turn comes.
    places = defaultdict(list, {grammar.root: [0]})
    spans = set()
    for k in range(len(holds) - 1, terminals - 1, -1):
        if holds[k]:
            a, b = grammar.parts[k - terminals]
            at = places.pop(k)
            spans.update((q, p + s, -p - e) for s, e, q in own.get(k, ()) for p in at)
            if holds[a]:
                places[a] += at
            if holds[b]:
                places[b] += [p + grammar.length[a] for p in at]
    # A span cut short by the end of its symbol lies inside the whole run, which comes first in this order.
    runs, period, reached = [], 0, 0
    for q, start, end in sorted(spans):
        if q != period or -end > reached:
            runs.append((start, -end, q))
            period, reached = q, -end
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: Words) -> list[tuple[int, int]]:
    """Word ranges, each inside one text, that hold all runs.

    Each three words in sequence inside a run stand in the text three times or more, so a run never reaches
    over three words that don't. This leaves out most of an ordinary text.
    """
    hashes, text_of = words.hashes, words.text_of
    if len(hashes) < LEAST_WORDS:
        return []
    window = mix((hashes[:-2] * STEP + hashes[1:-1]) * STEP + hashes[2:] + text_of[2:].astype(np.uint64) * STEP)
    window[text_of[2:] != text_of[:-2]] = 0
    ordered = np.sort(window)
    often = np.unique(ordered[2:][ordered[2:] == ordered[:-2]])
    often = often[often > 0]
    if not len(often):
        return []
    inside = often[np.minimum(np.searchsorted(often, window), len(often) - 1)] == window
    change = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return [(a, b + 2) for a, b in change.reshape(-1, 2).tolist() if b + 2 - a >= LEAST_WORDS]


def runs_of_texts(words: Words) -> list[list[tuple[int, int, int]]]:
    """The runs (start, end, period) of each text, by start, then period; words are numbered per text."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words.counts]
    stretches = defaultdict(list)
    for a, b in repetitive_stretches(words):
        stretches[int(words.text_of[a])].append((a, b))
    for text, ranges in stretches.items():
        _, numbers = np.unique(np.concatenate([words.hashes[a:b] for a, b in ranges]), return_inverse=True)
        terminals = int(numbers.max()) + 1
        # The stretches share one grammar, each closed by a number of its own that no run can cross.
        listed, starts, at = [], [], 0
        for k, (a, b) in enumerate(ranges):
            starts.append((len(listed), a - int(words.bounds[text])))
            listed += numbers[at:at + b - a].tolist() + [terminals + k]
            at += b - a
        shift = iter([*starts[1:], (len(listed), 0)])
        (until, following), move = next(shift), starts[0][1] - starts[0][0]
        for start, end, q in find_runs(listed, terminals + len(ranges)):
            while start >= until:
                move = following - until
                until, following = next(shift)
            runs[text].append((start + move, end + move, q))
        runs[text].sort(key=lambda r: (r[0], r[2]))
    return runs


def collapse(words: Words, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """Each text's words joined by single spaces, with only the first period of every run."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    for first, found in zip(words.bounds.tolist(), runs):
        for start, end, q in found:
            change[first + start + q] += 1
            change[first + end] -= 1
    kept = np.cumsum(change)[:-1] == 0
    lengths = words.ends - words.starts
    data = words.data[words.inside][np.repeat(kept, lengths)]
    lengths = lengths[kept]
    joined = np.full(len(data) + len(lengths), 32, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)] = data
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])[np.concatenate([[0], np.cumsum(kept)])[words.bounds]]
    # The space after a text's last word belongs to no text.
    last = np.zeros(len(joined), bool)
    last[ends[1:][np.diff(ends) > 0] - 1] = True
    ends -= np.concatenate([[0], np.cumsum(last)])[ends]
    return pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(ends.astype(np.int64)),
                                            pa.py_buffer(joined[~last])).cast(pa.string())


def _find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        runs = runs_of_texts(words)
        flat = [{"start": s, "length": e - s, "period": q} for found in runs for s, e, q in found]
        offsets = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(flat, RUN)), collapse(words, runs)],
            ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(id, runs, collapsed) for every row of `docs` (doc_id, text), rows that repeat an id included.

    `runs` lists start (number of the first word, from 0), length and period, by start, then period;
    `collapsed` is the text with only the first period of each run and single spaces. A NULL, empty or blank
    text has no runs and collapses to an empty string. An empty table gives an empty result; other columns
    are not read. A text has to fit in a task's memory.
    """
    source = docs.selectExpr("doc_id as id", "text")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_find_batches, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                            "collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): how many runs it has, the most repetitive one, and two digests.

    The most repetitive run has the greatest length / period, the first and then the shorter-period one of
    equals; a text without runs has NULLs. `runs_sha256` covers a line `start,length,period` per run,
    `collapsed_sha256` the collapsed text, so that two corpora can be compared without their texts.
    """
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"].cast("decimal(19,0)") * best["period"] > best["length"].cast("decimal(19,0)") * run["period"], run)
        .otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n")))
    return periodic_runs(docs).withColumn("top", top).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
