"""The text-corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from estatelens.llm import (
    bpe, components, fingerprints, jaccard, licenses, lm_score, mixing, quality, sharding, toxicity, url_filter,
)
from estatelens.llm.chars import VOCABULARY, places_of
from estatelens.llm.jobs import ranks_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and to in is that it river stone cloud seven green paper".split()) + rng.choice(["", "s", "ly"])
                    for _ in range(n))


def _documents(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame(
        [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty and a long text, repeated rows, ties, and columns named like results."""
    texts = [None, "", "one two", _words(20_000, 1), _words(80, 2), _words(80, 2), None, " \n\t ", "x" * 5_000]
    docs = _documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id in (4, 2)"))
    return docs.withColumns({c: F.lit("clash") for c in ("size", "kept", "score", "row_id", "label", "shard", "n_words", "ids")})


def _run(name, docs, folder):
    spark = docs.sparkSession
    if name == "bpe":
        return docs.select("doc_id", bpe.TextCodec(spark, ranks_file()).encode_and_decode(F.col("text")).alias("both"))
    if name == "jaccard":
        return jaccard.near_duplicates(docs)
    if name == "lm_score":
        return lm_score.score_documents(docs, docs.where("doc_id > 3"), docs)
    if name == "mixing":
        return mixing.words_taken(*mixing.mix_sources(docs))
    if name == "licenses":
        return licenses.label_documents(*licenses.scan_licenses(docs))
    if name == "toxicity":
        labelled = docs.select("doc_id", "text", (F.col("doc_id") % 2).alias("toxic"))
        return docs.withColumn("score", toxicity.fit(docs, labelled).score(F.col("text")))
    if name == "quality":
        return quality.judge_quality(docs, quality.learn_references(docs))
    return sharding.shard_documents(docs, os.path.join(folder, "maps"))


@pytest.mark.parametrize("name", ["bpe", "jaccard", "lm_score", "mixing", "licenses", "toxicity", "quality", "sharding"])
def test_odd_rows_all_get_a_result_and_an_empty_table_gives_none(name, odd, scratch_dir):
    assert _run(name, odd, scratch_dir).count() == 11
    assert _run(name, odd.where("false"), f"{scratch_dir}/empty").count() == 0


def test_likeness_counts_every_word_and_pair(spark, monkeypatch):
    # Made up for the test; more kinds of characters than a small alphabet has, and a text that occurs twice.
    texts = ["".join(chr(0x4E00 + 7 * i + k) for k in range(40)) for i in range(30)]
    texts += [_words(60, i) for i in range(20)] + ["River stone", "stone river", "stone river", "", None]
    docs = _documents(spark, texts)
    target = docs.where("doc_id % 3 = 0")

    def grams(text):
        words = (text or "").lower()
        words = words.split() if words.isascii() else list(words)
        return words + list(zip(words, words[1:], strict=False))

    every, good = Counter(g for t in texts for g in grams(t)), Counter(g for t in texts[::3] for g in grams(t))

    def loss(text, counts):
        found = grams(text)
        return -sum(math.log2((counts[g] + 1) / (counts.total() + len(every))) for g in found) / len(found) if found else None

    for most in (lm_score.MAX_COMMON, 3):  # common ones that are counted apart
        monkeypatch.setattr(lm_score, "MAX_COMMON", most)
        for background in (None, docs):
            for r in lm_score.score_documents(docs, target, background).collect():
                assert r.n_tokens == len(grams(texts[r.doc_id]))
                assert r.target_loss == pytest.approx(loss(texts[r.doc_id], good))
                assert r.background_loss == pytest.approx(loss(texts[r.doc_id], every))


def test_encoding_equals_the_library_and_decodes_to_the_text():
    with open(ranks_file(), "rb") as file:
        codec = bpe.Codec(file.read())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["", "a" * 999, "abab" * 99, "it's 12 o'clock\n\n  ñandú 東京 🙂", _words(300, 4)] + [
        "".join(rng.choice("etaoin é\n'1") for _ in range(150)) for _ in range(150)]
    for text in texts:
        ids = list(codec.encode(text))
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def _brute_components(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 5 * len(a & b) >= 4 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    links = [sum(i != j and bool(a and b) and 5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    return {i: (len(s), smallest[i], links[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", "one", "ONE", "one two three four five six"]
    for base in range(6):
        words = _words(rng.choice([6, 12, 60, 200]), base).split()
        for edits in range(9):
            changed = list(words)
            for _ in range(edits * len(words) // 120 + edits % 2):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    expected = _brute_components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(_documents(spark, texts)).collect()}
    assert got == {i: (n, component) for i, (n, component, _) in expected.items()}
    counted = jaccard.near_duplicates(_documents(spark, texts), count_links=True).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in counted} == expected
    kept = jaccard.keep_one_of_each(_documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, c in got.values()})


def test_large_families_are_compared_without_a_row_for_each_pair(spark, monkeypatch):
    rng, texts = random.Random(11), []
    for edits in (2, 5):  # the first family is linked throughout, most pairs of the second aren't
        words = [f"w{edits}x{k}" for k in range(200)]
        for _ in range(25):
            changed = list(words)
            for k in rng.sample(range(200), edits):
                changed[k] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    texts.append(texts[0])
    expected, compared, compare = _brute_components(texts), [], jaccard._links

    def noted(*args):
        compared.append(compare(*args))
        return compared[-1]

    monkeypatch.setattr(jaccard, "_links", noted)
    for shingles in (1 << 20, 2000):  # whole families, then families cut into tiles
        monkeypatch.setattr(jaccard, "TILE_SHINGLES", shingles)
        found = jaccard.near_duplicates(_documents(spark, texts), count_links=True).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected
    assert compared[0].count() <= len(texts) < compared[1].count()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | {90: 90, 91: 90}


def test_longest_url_rule_decides(spark):
    cases = {None: (None, "block"), "no scheme": (None, "block"), "http://A.Example.NET/en/1?q": ("example.net/en/", "allow"),
             "https://example.net/fr": ("net/", "block"), "https://example.net": (None, "allow"),
             "http://badexample.com/de/": (None, "allow"), "http://x.example.com/de/#a": ("example.com/de/", "block"),
             "http://best-casino.org/": (None, "block")}
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_filter.filter_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases)
    assert {r.url: (r.rule, r.verdict) for r in rows} == cases
    assert url_filter.filter_urls(pages.where("false"), rules).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = _documents(spark, [_words(n, n) for n in range(100, 1600, 10)], ("a", "b", "c", "d"))
    first, second = (mixing.words_taken(*mixing.mix_sources(docs)).orderBy("doc_id").collect() for _ in range(2))
    assert first == second
    assert all(r.taken <= 3 * r["size"] for r in first)
    for source in "abcd":
        own = [r for r in first if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r["size"] for r in first))
    mixed = {r.doc_id: r.text for r in mixing.mixed_documents(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(set(text.split()) <= set(texts[i].split()) for i, text in mixed.items())


def test_mix_keeps_texts_without_an_id_apart(spark):
    texts = {" ".join(f"w{i}x{k}" for k in range(50)) for i in range(40)}
    docs = _documents(spark, sorted(texts), ("a",)).withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.text for r in mixing.mixed_documents(docs, block_words=50).collect()} == texts


def test_mix_meets_the_targets_of_small_sources(spark):
    docs = _documents(spark, [_words(100, n) for n in range(3)], ("a", "b", "c"))
    taken = {r.source: r for r in mixing.words_taken(*mixing.mix_sources(docs)).collect()}
    assert {s: r.target for s, r in taken.items()} == {"a": 187.5, "b": 75, "c": 37.5}
    assert all(abs(r.taken - r.target) <= 0.05 * r.target for r in taken.values())


def test_licence_phrases_are_found_at_their_words(spark):
    filler = " ".join(["word"] * 30)
    texts = [f"{filler} MIT License, {filler} mit-license", "gnu general\npublic LICENSE v3", "general gnu public license", "CC BY-NC 4.0"]
    scanned = licenses.label_documents(*licenses.scan_licenses(_documents(spark, texts)))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels) for r in scanned.collect()}
    assert got == {0: (2, 30, 62, "mit"), 1: (1, 0, 0, "gpl"), 2: (0, None, None, ""), 3: (1, 0, 0, "cc-by")}


def test_disguised_insults_are_restored_and_scored(spark):
    # Mild insults, made up for the test.
    insults = ("rotter", "scoundrel")
    texts = [_words(60, i) + (f" you {insults[i // 4 % 2]} and {insults[i // 8 % 2]}" if i % 4 == 0 else "") for i in range(240)]
    docs = _documents(spark, texts)
    model = toxicity.fit(docs, docs.select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    asked = _documents(spark, [_words(60, 999), _words(60, 998) + " you r0tter and sc0undr3l", _words(60, 997) + " s c o u n d r e l r0tt3r"])
    scores = [r.score for r in asked.select("doc_id", model.score(F.col("text")).alias("score")).orderBy("doc_id").collect()]
    assert scores[0] < 0.3 and min(scores[1:]) > 0.7


def test_long_strings_are_read_but_not_remembered():
    # Made up for the test: long strings without spaces, as encoded data has them.
    data = [f"{i}x1y" * 1_000 for i in range(20)]
    restorer = toxicity.Restorer(np.zeros(VOCABULARY ** 3, np.float32), places_of([]))
    cache = {}
    assert restorer.words(" ".join([*data, "plain"])) == [*data, "plain"]
    assert toxicity._evidence([*data, "plain"], {f"{data[0][:4]}-": 1.0}, cache)[:2] == (1.0, 1.0)
    assert list(restorer.known) == list(cache) == ["plain"]


def test_every_disguise_of_an_insult_is_seen_through(spark):
    # Mild insults and their disguises, made up for the test.
    texts = [_words(60, i) + (f" you {('imbecile', 'scoundrel')[i // 4 % 2]}" if i % 4 == 0 else "") for i in range(240)]
    docs = _documents(spark, texts)
    model = toxicity.fit(docs, docs.select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    disguised = ["sscounddrel", "scoundr" + "e" * 30 + "l", "$ c o u n d r e l", "! m b e c i l e", "i m b e c ! l e!", "!mbecile", "|mbecile", "(*mbecile)"]
    asked = _documents(spark, [_words(60, 999), *(f"{_words(60, 998)} you {word}" for word in disguised)])
    scores = [r.score for r in asked.select("doc_id", model.score(F.col("text")).alias("score")).orderBy("doc_id").collect()]
    assert scores[0] < 0.3
    assert {word: score for word, score in zip(disguised, scores[1:], strict=True) if score < 0.7} == {}


def test_fingerprints_of_long_texts(spark):
    lines = [f"line {i}" for i in range(20_000)]
    changed = ["new " + line if i % 10 == 0 else line for i, line in enumerate(lines)]
    texts = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "one string, other string")
    alike = fingerprints.likeness(fingerprints.paragraphs(F.col("one")), fingerprints.paragraphs(F.col("other")))
    assert texts.select(alike).first()[0] == pytest.approx(0.9)


def test_fingerprints_recover_what_differs(spark):
    texts = ["\n".join(f"{_words(12, 100 * i + k)}" for k in range(i % 7 + 1)) for i in range(20)] + [None, "", "é🙂" * 9]
    docs = _documents(spark, texts)
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        assert rows[i].edited == own[:len(own) - half] + following[:half]
        assert rows[i].n_chars == len(own)
    parts = docs.select("doc_id", fingerprints.paragraphs(F.col("text")).alias("p")).collect()
    sets = {r.doc_id: set(r.p) for r in parts}
    for i in range(19):
        apart, both = len(sets[i] ^ sets[i + 1]), len(sets[i]) + len(sets[i + 1])
        assert rows[i].near_next == pytest.approx(1 - apart / both)
    assert rows[20].fingerprint == rows[21].fingerprint


def test_changed_paragraphs_are_recovered(spark):
    lines = [f"line {i}" for i in range(500)]
    for step in (1, 7, 499):
        other = ["new " + line if i % step == 0 else line for i, line in enumerate(lines)]
        row = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "one string, other string").select(
            *(fingerprints.paragraphs(F.col(c)).alias(c) for c in ("one", "other"))).select(
            "*", fingerprints.changed_paragraphs(F.col("one"), F.col("other")).alias("changed")).first()
        assert sorted(row.changed) == sorted(set(row.one) ^ set(row.other))


def test_a_text_without_an_id_has_a_fingerprint(spark):
    docs = spark.createDataFrame([(None, "one\ntwo"), (None, None), (1, "one\ntwo"), (2, "three")], "doc_id long, text string")
    rows = fingerprints.compare_with_edits(docs).collect()
    assert sorted((r.n_chars, r.near_next is None) for r in rows) == [(0, True), (5, False), (7, False), (7, True)]
    assert len({r.fingerprint for r in rows if r.n_chars == 7}) == 1


def test_quality_counts():
    text = "a b c d\na b c x\n\n#a b c d\na b c d"
    assert quality.text_stats(text)[:5] == (16, 17, 1, 1, 14)
    assert quality.text_stats("")[:5] == (0, 0, 0, 0, 0)


def test_shards_are_even_and_a_grown_map_moves_only_what_it_must(spark, scratch_dir):
    texts = [_words(random.Random(i).randrange(20, 400), i) for i in range(400)] + ["copy"] * 100
    docs, folder = _documents(spark, texts), os.path.join(scratch_dir, "maps")
    before = {r.doc_id: r for r in sharding.shard_documents(docs, folder, shards=8).collect()}
    for rows in (before, {r.doc_id: r for r in sharding.shard_documents(docs, folder, shards=9, version=2, previous=1).collect()}):
        shards = {r.shard for r in rows.values()}
        sizes = [sum(r["size"] for r in rows.values() if r.shard == s) for s in shards]
        assert max(sizes) < 1.1 * min(sizes)
        for s in shards:
            positions = sorted(r.position for r in rows.values() if r.shard == s)
            assert positions == list(range(len(positions)))
    moved = [i for i, r in rows.items() if r.shard != before[i].shard]
    assert len(moved) < 0.3 * len(texts)
    assert all(r.text_crc32 == zlib.crc32(texts[i].encode()) for i, r in before.items())


def test_copies_share_a_shard_unless_it_cannot_hold_them(spark, scratch_dir):
    rng = random.Random(8)
    texts = [_words(30, i) for i in range(300)]
    texts += [text for k in range(20) for text in [_words(30, 1000 + k)] * rng.randrange(2, 12)] + [None] * 90 + ["hot " * 60] * 150
    rows = sharding.shard_documents(_documents(spark, texts), os.path.join(scratch_dir, "maps"), shards=10).collect()
    shards, sizes = {}, Counter()
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert {text for text, found in shards.items() if len(found) > 1} == {"hot " * 60}
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    for shard in range(10):
        assert sorted(r.position for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_encoded_digests(spark):
    codec = bpe.TextCodec(spark, ranks_file())
    both = _documents(spark, ["héllo", None]).select(codec.encode_and_decode(F.col("text")).alias("b")).select("b.*").collect()
    assert hashlib.sha256(both[0].decoded).digest() == hashlib.sha256("héllo".encode()).digest()
    assert both[1].ids == [] and both[1].decoded == b""
