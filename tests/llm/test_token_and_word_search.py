"""Top scores, token alignment and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estatelens.llm import alignment, spelling, top_scores
from estatelens.llm.jobs import tokenizer_file


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")


@pytest.mark.parametrize("block", [40, 8192])
def test_top_scores_equal_brute_force_with_ties_copies_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(top_scores, "BLOCK", block)
    monkeypatch.setattr(top_scores, "QUERIES", block)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-9, -2, 0, 1, 7]) * (1 + i % 3) for _ in range(6)], "clash") for i in range(400)]
    rows += [rows[10], rows[10], (900, None, "x"), (910, [1, None, 2, 3, 4, 5], "x"), (None, [9] * 6, "x"),
             (920, [5, 5], "short"), (930, [], "empty"), (940, [0] * 6, "zeros")]
    found = top_scores.top_scores(_vectors(spark, rows), F.col("vec_id") % 10 == 0).collect()

    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None and None not in v]
    want = Counter()
    for at, (query_id, query) in enumerate(usable):
        if query_id % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=False)), i) for k, (i, v) in enumerate(usable) if k != at)
            want.update((query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1))
    assert Counter(map(tuple, found)) == want


def test_few_or_no_vectors_give_few_or_no_results(spark):
    two = _vectors(spark, [(0, [1, 2], ""), (1, [3, 4], "")])
    assert [tuple(r) for r in top_scores.top_scores(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert top_scores.top_scores(two.limit(0), F.lit(True)).count() == 0
    assert top_scores.top_scores(two, F.lit(False)).count() == 0


def _spans(tokens):
    ends = []
    for t in tokens:
        ends.append((ends[-1][1] if ends else 0, (ends[-1][1] if ends else 0) + len(t)))
    return ends


def _aligned(text, a, b, letters):
    """Ids by group and links of one text, from the joined bytes of its tokens."""
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    x = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    y = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := b.id_to_piece(i)) else p.replace("▁", " ").encode() for i in b_ids]
    if b"".join(x) != f" {text}".encode() or b"".join(y) != f" {text}".encode():
        return None
    x, y = _spans(x), _spans(y)
    links = [(i, j) for i, r in zip(a_ids, x, strict=True) for j, s in zip(b_ids, y, strict=True) if r[0] < s[1] and s[0] < r[1]]
    groups, start = [], 0
    for end in sorted({e for _, e in x} & {e for _, e in y}):
        groups.append("|".join(",".join(str(i) for i, s in zip(ids, spans, strict=True) if start < s[1] <= end)
                               for ids, spans in ((a_ids, x), (b_ids, y))))
        start = end
    return a_ids, b_ids, groups, links


def test_alignment_equals_brute_force_on_all_kinds_of_characters(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SHEET_CHARS", 2_000)  # several sheets
    monkeypatch.setattr(alignment, "TOGETHER_CHARS", 300)
    monkeypatch.setattr(alignment, "REMEMBERED_CHARS", 500)
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢", "字", "🙂", "'s", "12", "!", "<s>", "<|endoftext|>", "ing", "\x00", "ción", " of"]
    texts = [None, "", " ", "a ", "\n", "a▁b", "x" * 3_000, "the end", "the end"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(None if i == 8 else i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = {r.doc_id: r for r in alignment.align_tokenizers(docs, *files).collect()}

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    want = [_aligned(t, a, b, letters) if t else None for t in texts]
    counts = Counter(link for x in want if x for link in x[3])
    highest = {}
    for (_, second), n in counts.items():
        highest[second] = max(n, highest.get(second, 0))
    assert len(found) == len(texts)
    for i, x in enumerate(want):
        r = found[None if i == 8 else i]
        if x is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, "", 0, 0)
        else:
            a_ids, b_ids, groups, links = x
            assert tuple(r)[1:] == (len(a_ids), len(b_ids), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest(),
                                    sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = len(os.path.commonprefix([a, b]))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@pytest.mark.parametrize("list_size", [7, spelling.LIST_SIZE])
def test_spellings_equal_brute_force_and_follow_forms_to_the_last(spark, list_size):
    rng = random.Random(2)
    times = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 30, 30, 400]) for _ in range(400)}
    times |= {"parliament": 5000, "parliment": 400, "parlimnt": 30, "parlmnt": 2, "z" * 3_000: 2, "z" * 3_001: 90, "alonewords": 9}
    words = spark.createDataFrame([*((w, n, 1) for w, n in times.items()), (None, 3, 1)], "word string, n long, root int")
    found = {r.word: r for r in spelling.group_spellings(words, list_size).collect()}

    assert set(found) == set(times)
    forms = {}
    for word, n in times.items():
        near = [w for w in times if _one_edit(w, word)]
        best = min(near, key=lambda w: (-times[w], w), default=None)
        forms[word] = best if near and times[best] >= 10 * n else None
        assert (found[word].n_near, found[word].form) == (len(near), forms[word])
        assert found[word].form_n == (times[best] if forms[word] else None)
    for word in times:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert found["parlmnt"].root == "parliament"
    assert spelling.group_spellings(words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters_in_whole_texts(spark):
    texts = ["Parliament parliament PARLIAMENT-parliamenT", "Éclairs Éclairs éclairs", None, "", "short1short short", "x" * 50_000 + " " + "x" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"parliament": 4, "Éclairs": 2, "x" * 50_000: 2}
