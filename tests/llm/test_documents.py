"""Operators on documents: odd rows, empty tables, and comparison with plain versions."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from daycarbon.llm import (mixing, near_duplicates, packing, quality_classifier, quality_rules, sharding,
                           statistics, toxicity, training_order)
from daycarbon.llm.tokens import WordTokenizer, vocabulary

WORD = r"[^\x20\x09-\x0D]+"


def _plain_groups(texts, percent):
    """Shingle sets of the texts and for each text the first one that links lead to, by comparing all pairs."""
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (re.findall(WORD, t) for t in lower)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    group, before = list(range(len(sets))), None
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return sets, group


def test_near_duplicates_equal_comparing_all_pairs(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    sets, group = _plain_groups([r["text"] for r in rows], 85)
    ids = [r["doc_id"] for r in rows]
    first = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), first[g]) for i, s, g in zip(ids, sets, group))
    got = near_duplicates.near_duplicate_groups(documents, 85).collect()
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in got) == want
    kept = near_duplicates.drop_near_duplicates(documents, 85)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "3", "4", "5", "6", "7", "8", "9", "None"]
    with pytest.raises(ValueError, match="80 %"):
        near_duplicates.near_duplicate_groups(documents, 70)


def test_near_duplicate_keys_are_counted_without_a_sort(spark, documents, monkeypatch):
    plans, original = {}, near_duplicates.stored

    def stored(df, name, *more):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original(df, name, *more)

    monkeypatch.setattr(near_duplicates, "stored", stored)
    near_duplicates.near_duplicate_groups(documents, 85)
    plan = plans["near-duplicate-keys"]
    assert "HashAggregate(keys=[key#" in plan and "SortAggregate(key=[key#" not in plan


def test_groups_that_share_a_long_passage(spark, monkeypatch):
    """Texts of all groups meet under the passage's keys, mostly without the partner that is near enough."""
    confirmed = []
    original = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda *a: confirmed.append(original(*a)) or confirmed[-1])
    random = np.random.default_rng(3)
    passage, texts = [f"common{i}" for i in range(200)], []
    for g in range(150):
        for changes in (1, 2):
            words = passage + [f"own{g}x{i}" for i in range(28)]
            for place in random.integers(5, 220, changes):
                words[place] = "changed"
            texts.append(" ".join(words))
    _, group = _plain_groups(texts, 85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(rows, 85).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 100
    assert confirmed[1].count() > 0


def test_different_texts_under_one_id_or_none_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (2, texts[0])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(kept.collect(), key=lambda r: r["text"]) == list(zip([1, 1, None, None], texts))


def test_mix_reaches_each_target(spark, documents):
    mix = mixing.mix_sources(mixing._sized(documents)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mix:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, size in sizes.items():
        assert target[source] <= 3 * size + 1e-6
        assert abs(taken[source] - target[source]) <= max(r["size"] for r in mix if r["source"] == source) / 2 + 1
    assert mixing.repeat_documents(documents).columns == documents.columns


def test_mix_rates_equal_a_plain_solver(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_ROWS", 40)  # several cells per source and size
    rows = [(i, i, "abc"[i % 3], (i * i) % 97 * (10 if i % 3 == 1 else 1)) for i in range(600)]
    docs = spark.createDataFrame(rows, "id bigint, text_key bigint, source string, size bigint")
    mix = mixing.mix_sources(docs, (9.0, 1.0, 0.5)).collect()
    assert len({r["rate"] for r in mix}) > 50 and {r["copies"] for r in mix} == {0, 1, 2, 3}
    for source in "abc":
        own = [r for r in mix if r["source"] == source]
        low, high = -20.0, 20.0
        for _ in range(200):  # halve the interval until the words fit
            middle = (low + high) / 2
            words = sum(r["size"] * min(3, math.exp(middle * math.log1p(r["size"]))) for r in own)
            low, high = (middle, high) if words < own[0]["target"] else (low, middle)
        for r in own:
            assert r["rate"] == pytest.approx(min(3, math.exp(low * math.log1p(r["size"]))), rel=1e-3)
            assert abs(r["copies"] - r["rate"]) < 1
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "a b c d", "x")] * 50 + [(2, "e f " * 60, "y"), (3, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    want = Counter()
    for r in mixing.mix_sources(mixing._sized(docs), (1.0, 1.7)).collect():
        want[r["id"]] += r["copies"]
    got = Counter(r["doc_id"] for r in mixing.repeat_documents(docs, (1.0, 1.7)).collect())
    assert got == +want and want[1] % 50 != 0
    assert mixing.repeat_documents(docs.limit(0)).count() == 0


def test_source_targets_share_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 1480 * 2 / 3, None: 1480 / 3})


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(1001).selectExpr("id as doc_id", "id % 7 as other")
    first, again = (sorted(tuple(r) for r in sharding.assign_shards(table, ["doc_id", "other"], 24).collect())
                    for table in (rows, rows.repartition(5)))
    assert first == again
    slots = defaultdict(list)
    for _, _, shard, slot in first:
        slots[shard].append(slot)
    assert {len(s) for s in slots.values()} == {41, 42} and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_counts_equal_a_plain_version(spark, documents):
    extra = spark.createDataFrame([(50, "a b c a b c\nx\nx\n \n#x"), (51, "a a a a"), (52, "a b\na b\n")], "doc_id bigint, text string")
    texts = {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").unionByName(extra).collect()}
    for r in statistics.text_counts(documents.select("doc_id", "text").unionByName(extra)).collect():
        text = texts[r["id"]]
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))


def test_scores_exist_for_odd_rows(spark, documents, labels):
    for scored in (quality_classifier.score_quality(documents, labels), toxicity.score_toxicity(documents, labels)):
        rows = scored.collect()
        assert len(rows) == 12 and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_rules.judge_documents(documents, labels).where("kept is null").count() == 0


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, least in ((quality_classifier.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.95)):
        held = query(spark, folder).where("held_out").join(labels, "doc_id")
        assert held.selectExpr(f"avg(cast(predicted = {label} as int)) as right").first()["right"] >= least


def test_copies_are_drawn_one_by_one(spark, monkeypatch):
    """Many copies of a text neither fill the bounded training samples nor stay out of them together."""
    drawn = []
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 200)
    fit = toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda buckets, starts, labels: drawn.append(len(labels)) or fit(buckets, starts, labels))
    rows = spark.range(2000).selectExpr(
        "id", "id % 2 as text_key", "if(id % 2 = 0, 'one text', 'another text') as text", "cast(id % 2 as int) as label")
    toxicity.fit_toxicity(rows.drop("label"), rows.drop("text"))
    monkeypatch.setattr(quality_rules, "FOREST_ROWS", 200)
    grow = quality_rules.grow_forest
    monkeypatch.setattr(quality_rules, "grow_forest", lambda rows: drawn.append(len(rows)) or grow(rows))
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.range(2000).selectExpr("id as doc_id", f"'{text}' as text")
    quality_rules.judge_documents(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert len(drawn) == 2 and all(100 < n < 300 for n in drawn)


def test_copies_of_one_bad_text_do_not_hide_it(spark):
    """The sample holds copies one by one, so a text with thousands of them is neither missed nor all there is."""
    rows = spark.range(33_000).selectExpr("id", "if(id < 3000, 7, id) as text_key", "if(id < 3000, 0, 1) as label", *(
        f"if(id < 3000, 0.9, rand({k}) / 2) as {name}" for k, name in enumerate(statistics.shares())))
    bad = quality_classifier.fit_rules(rows).score()
    assert rows.select("label", bad.alias("score")).where("(score >= 0.5) <> (label = 1)").count() == 0


def test_rare_toxic_rows_fill_half_of_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 200)
    rows = spark.range(20_000).selectExpr("id", "id as text_key", "if(id % 200 = 0, 1, 0) as label")
    drawn, share = toxicity.draw_rows(rows)
    counts = Counter(r["label"] for r in drawn.collect())
    assert counts[1] == 100 and share[1] == 1 and 60 < counts[0] < 140


def test_factorization_machine_learns_a_pair_of_terms():
    """Either term alone is harmless, both together are not: no sum of weights tells these apart."""
    sets = [[1], [2], [1, 2], [3]] * 400
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    labels = np.array([len(s) == 2 for s in sets], float)
    model = toxicity.fit(np.concatenate(sets).astype(np.int32), starts, labels)
    scores = model.probability(*model.find(np.concatenate(sets[:4]).astype(np.int32), starts[:5]))
    assert scores[2] > 0.5 > max(scores[0], scores[1], scores[3])


def test_shards_of_odd_and_empty_tables(spark, documents):
    got = sharding.assign_shards(documents, ["doc_id", "text"], 5)
    places = sorted((r["slot"], r["shard"]) for r in got.collect())
    assert places == [(i // 5, i % 5) for i in range(12)] and got.columns == [*documents.columns, "shard", "slot"]
    assert sharding.assign_shards(documents.limit(0), ["doc_id"], 5).count() == 0


def test_packing_holds_each_token_once(spark, documents):
    from tokenizers import Tokenizer

    path = vocabulary(packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    want = Counter(tuple(plain.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in documents.collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, path, window=256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends == 256 or ends & (ends - 1) == 0
    assert sum(len(ids) for own in pieces.values() for _, ids in own) == sum(len(t) * n for t, n in want.items())
    whole = {tuple(i for _, ids in sorted(own) for i in ids) for (doc_id, _), own in pieces.items() if doc_id != 0}
    assert whole <= set(want)


def test_tokenizer_asks_for_a_word_once_whatever_punctuation_follows():
    tokenizer = WordTokenizer(vocabulary(packing.VOCABULARY))
    tokenizer.encode(pa.array(["river river! river? fée! fée?"]), 2)
    assert len(tokenizer.words) == len(["river", "fée", "!", "?"])


def test_words_tokenized_apart_equal_the_whole_text():
    """The texts are made up: punctuation, accents, special tokens and long words in odd places."""
    from tokenizers import Tokenizer

    path = vocabulary(packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    texts = ["don't we're 'tis rock'n'roll's", "É. e\u0301. İ. ×. ÷, à×! ÿ? ß) ſ; K", None, "", " \n", "a" * 64 + " " + "a" * 65,
             "a\0 a a\0\0", "x-1.5,y_2|z<w>", "я. ж! 中. é½² …", "b" * 200 + "c " + "b" * 200 + "d"]
    for own in (texts, [*texts, "End<|endoftext|>. a<|ENDOFTEXT|>b <|startoftext|>!"]):
        ids, starts = WordTokenizer(path).encode(pa.array(own), 2)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == \
            [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in own]


def test_heaviest_tokens_of_documents():
    row, token = np.array([0, 0, 0, 1, 2, 2, 2], np.int32), np.array([3, 5, 9, 2, 1, 4, 7], np.uint16)
    first, second = packing.heaviest(row, token, np.array([1, 2, 2, 0, 0, 0, 3], np.float32), 3)
    assert (first.tolist(), second.tolist()) == ([5, 2, 7], [9, 2, 1])


def _subject_shares(pieces, subjects):
    """Mean share of a window's tokens that its main subject has; `doc_id` modulo `subjects` is the subject."""
    windows = defaultdict(Counter)
    for r in pieces.collect():
        windows[r["sequence_id"]][r["doc_id"] % subjects] += r["length"]
    return np.mean([max(own.values()) / sum(own.values()) for own in windows.values()])


def test_packing_finds_relatives_by_common_words(spark):
    """Each subject has half of the documents, so all of its words are common."""
    words = ["river water boat fish lake rain".split(), "music piano song dance drum choir".split()]
    rows = [(i, " ".join(words[i % 2] * 3)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert _subject_shares(packing.pack_documents(docs, vocabulary(packing.VOCABULARY), window=256), 2) > 0.9


def test_packing_brings_distant_relatives_together(spark, monkeypatch):
    """Subjects alternate in the file, and a shard holds a fraction of it."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2000)
    names = "river music bread horse paper stone garden winter".split()
    rows = [(i, " ".join([names[i % 8]] * 19)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert _subject_shares(packing.pack_documents(docs, vocabulary(packing.VOCABULARY), window=512), 8) > 0.8


def test_training_shards_read_back_in_order(spark, documents, tmp_path):
    sequences = training_order.training_sequences(documents, vocabulary(training_order.VOCABULARY), 64, shard_sequences=100)
    rows = {r["slot"]: bytes(r["tokens"]) for r in sequences.collect()}
    assert sorted(rows) == list(range(len(rows)))
    shards = training_order.write_shards(sequences, str(tmp_path / "shards")).orderBy("shard").collect()
    assert [record for s in shards for record in training_order.read_sequences(s["path"], 64)] == [rows[i] for i in range(len(rows))]
    assert next(training_order.read_sequences(shards[0]["path"], 64, position=17)) == rows[17]


def test_training_tokens_equal_the_tokenizer(spark, documents):
    """One sequence that is long enough for all documents holds them in their order."""
    from tokenizers import Tokenizer

    path = vocabulary(training_order.VOCABULARY)
    plain = Tokenizer.from_file(path)
    docs = documents.where("length(text) < 10000 or text is null").coalesce(1)
    want = [i for r in docs.collect() for i in plain.encode(r["text"] or "", add_special_tokens=False).ids + [2]]
    (row,) = training_order.training_sequences(docs, path, 1 << 14).collect()
    assert np.frombuffer(row["tokens"], "<u2").tolist() == want + [2] * ((1 << 14) - len(want))
    assert training_order.training_sequences(docs.limit(0), path).count() == 0


def test_stages_accept_odd_and_empty_tables(spark, documents, labels, tmp_path):
    import corpus_pipeline

    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (documents, documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            assert out.count() >= 0 and (name == "packing" or out.columns == docs.columns)


def test_last_stage_returns_the_training_sequences(spark, documents):
    import corpus_pipeline

    rows = corpus_pipeline.pack(spark, documents, "").collect()
    assert rows and all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
