"""Alignment of the tokens that two tokenizers cut the same text into.

The tokenizers' own character spans give the coarse cuts. Where a token is only part of a
character, or one of the bytes that stand for an unknown character, its decoded bytes place
the cut inside that character. Where tokens of both end at the same byte, they form a group.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estatelens.operators.lineage import written

#: Characters whose documents are looked up together.
SHEET_CHARS = 1_000_000
#: Characters whose new words are aligned together.
TOGETHER_CHARS = 100_000

#: How much text of words is remembered by a task before it starts anew.
REMEMBERED_CHARS = 6_000_000

_BYTE = re.compile("<0x([0-9A-F]{2})>")

#: ids of the first and the second tokenizer in one number.
_SHIFT = 32

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_SHEET = ("doc_id", "sheet", *_COUNTS, "groups", "links", "times", "pairs")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    characters for themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """Digest of the groups' ids; how many tokens of each, groups and links; linked ids and how often (a pair may come again)."""

    groups: str
    counts: tuple[int, int, int, int]
    pairs: np.ndarray
    times: np.ndarray


#: What a null or empty text has, and one that the tokens don't add up to.
NOTHING = Alignment("", (0, 0, 0, 0), np.array([], np.int64), np.array([], np.int64))


class TokenAligner:
    """Aligns a byte-level BPE of the tokenizers library (its JSON) with a sentencepiece model.

    As no token reaches over a space into the next word, each word is aligned once and remembered.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        special = {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        found = {i: token.encode() if i in special else bytes(map(letters.__getitem__, token))
                 for token, i in self.a.get_vocab().items()}
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.a_bytes = [found.get(i, b"") for i in range(max(found) + 1)]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.a_size, self.b_size = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # How an id is written: before another of its side, as the last one of its group, and of its word.
        sides = ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;\n"))
        self.written = [f"{i}{mark}".encode() for n, marks in sides for mark in marks for i in range(n)]
        joined = any(re.search(r"\S ", t.decode(errors="ignore")) for t in (*self.a_bytes, *self.b_bytes))
        self.cut = re.compile("(?!)" if joined else r"(?<=\S)(?= .)", re.DOTALL)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes | None] = []
        self.counts, self.links, self.link_ends, self.chars = array("q"), array("q"), array("q", [0]), 0

    def align(self, texts: list[str | None]) -> Iterator[Alignment]:
        """Align each text with a space put before it."""
        if self.chars > REMEMBERED_CHARS:
            self._forget()
        split = [self.cut.split(f" {text}") if text else [] for text in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.known]
        last = {w for w in new if w[-1].isspace()}  # ends of texts, which can't have words after them
        if len(new) > len(last):
            self._learn([w for w in new if w not in last])
        for word in last:
            self._learn([word])
        return map(self._joined, split)

    def _joined(self, words: list[str]) -> Alignment:
        if not words:
            return NOTHING
        known = self.known
        places = [*map(known.__getitem__, words)]
        groups = [*map(self.groups.__getitem__, places)]
        if None in groups:
            return NOTHING
        kinds, times = np.unique(np.array(places), return_counts=True)
        ends = np.frombuffer(self.link_ends, np.int64)
        first, sizes = ends[kinds], ends[kinds + 1] - ends[kinds]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        counts = times @ np.frombuffer(self.counts, np.int64).reshape(-1, 4)[kinds]
        return Alignment(hashlib.sha256(b";".join(groups)).hexdigest(), tuple(counts.tolist()), np.frombuffer(self.links, np.int64)[at], np.repeat(times, sizes))

    def _learn(self, words: list[str]) -> None:
        """Align words, each of which begins with a space, as one text."""
        text = "".join(words)
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        if any(b"".join(map(table.__getitem__, ids)) != data for ids, table in ((a.ids, self.a_bytes), (b["ids"], self.b_bytes))):
            if len(words) > 1:  # find the words that tokens don't add up to
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            else:
                self._remember(words, [None], np.zeros((1, 4), np.int64), np.array([], np.int64))
            return
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.cumsum(np.concatenate([[0], 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)]))
        a_ids, b_ids = np.array(a.ids), np.array(b["ids"])
        a_ends = _ends(a.offsets, 0, self.a_size[a_ids], at)
        b_ends = _ends(b["offsets"], 1, self.b_size[b_ids], at)  # these spans leave out the space put first

        # Between two neighbouring cuts of any side lies one token of each: a link.
        cuts = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, cuts)] << _SHIFT | b_ids[np.searchsorted(b_ends, cuts)]
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = at[np.cumsum([*map(len, words)])]
        counts = np.stack([np.diff(np.searchsorted(x, word_ends, "right"), prepend=0) for x in (a_ends, b_ends, both, cuts)], 1)
        self._remember(words, self._groups(a_ids, b_ids, *(np.searchsorted(x, both) + 1 for x in (a_ends, b_ends)),
                                           np.cumsum(counts[:, 1]) - 1), counts, links)

    def _remember(self, words: list[str], groups: list[bytes | None], counts: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.groups += groups
        self.counts.frombytes(counts.tobytes())
        self.link_ends.frombytes((self.link_ends[-1] + np.cumsum(counts[:, 3])).tobytes())
        self.links.frombytes(links.tobytes())
        self.chars += sum(map(len, words))

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, word_last: np.ndarray) -> list[bytes]:
        """The groups of each word, each as ``a1,a2|b1``, with ``;`` between them. ``a_last`` and ``b_last``
        count the tokens up to the end of each group; ``word_last`` has the words' last ones."""
        a_codes, b_codes = a_ids.copy(), b_ids + 2 * len(self.a_bytes)
        a_codes[a_last - 1] += len(self.a_bytes)
        b_codes[b_last - 1] += len(self.b_bytes)
        b_codes[word_last] += len(self.b_bytes)
        codes = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_sizes, b_sizes = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        codes[np.arange(len(a_ids)) + np.repeat(b_last - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b_ids)) + np.repeat(a_last, b_sizes)] = b_codes
        return b"".join(map(self.written.__getitem__, codes.tolist())).split(b"\n")[:-1]


def _ends(spans: list[tuple[int, int]], shift: int, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where tokens end in bytes. ``at`` has the byte at which each character begins."""
    flat = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)) + shift
    first, ends = at[flat[::2]], at[flat[1::2]]
    partial = ends - first != sizes
    return np.where(partial, np.cumsum(sizes), ends) if partial.any() else ends


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of both tokenizers in each text, and rate the links by the corpus.

    ``docs`` has ``doc_id`` and ``text``. The files are read here and sent to the executors.
    Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` (tokens of each, groups, and pairs of tokens
    that overlap), ``groups`` (a digest of all groups' ids), ``n_best`` (links whose pair of ids is
    the one most often linked in all texts for its second id, ties included) and ``count_sum`` (how
    often the pairs are linked in all texts, summed over the links), all 0 or '' for a text that is
    null, empty or not restored by the tokens. Repeated rows and rows without an id each give a row
    and count each time. Columns other than the id are left out.
    """
    sc = docs.sparkSession.sparkContext
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(sc.broadcast(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*(f.value for f in files))
        ids, texts, found, waiting, size = [], [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                waiting += len(texts[-1] or "") + 100
                if waiting > TOGETHER_CHARS:
                    found += aligner.align(texts)
                    texts, waiting, size = [], 0, size + waiting
                    if size > SHEET_CHARS:
                        yield _sheet(ids, found)
                        ids, found, size = [], [], 0
        if ids:
            found += aligner.align(texts)
            yield _sheet(ids, found)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in _COUNTS)
    sheets = written(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, sheet string, {columns}, groups string, links array<int>, times array<long>, pairs array<long>"))

    # The last row of each sheet lists its pairs and how often they are linked in it.
    listed = sheets.where("pairs IS NOT NULL").select("sheet", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "sheet", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))
    counts = listed.groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND((1 << _SHIFT) - 1)
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))
    rated = listed.select(F.col("sheet").alias("rated_sheet"), "pair").join(counts, "pair")

    def rate(sheet: pa.Table, rates: pa.Table) -> pa.Table:
        documents = sheet.filter(pa.compute.is_null(sheet["pairs"]))
        order = np.argsort(rates["pair"].to_numpy())
        n, best = rates["n"].to_numpy()[order], rates["best"].to_numpy()[order]
        links, times = (documents[c].combine_chunks() for c in ("links", "times"))
        ends = np.cumsum(np.concatenate([[0], links.value_lengths().to_numpy()]))
        links, times = links.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best[links], times * n[links])]
        return documents.select(["doc_id", *_COUNTS, "groups"]).append_column(
            "n_best", pa.array(np.diff(sums[0][ends]))).append_column("count_sum", pa.array(np.diff(sums[1][ends])))

    return (sheets.groupBy("sheet").cogroup(rated.groupBy("rated_sheet"))
            .applyInArrow(rate, f"doc_id {id_type}, {columns}, groups string, n_best long, count_sum long"))


def _sheet(ids: list[pa.Scalar], found: list[Alignment]) -> pa.RecordBatch:
    """A row for each document, its pairs as places in the list that the last row has."""
    kinds, places = np.unique(np.concatenate([x.pairs for x in found]), return_inverse=True)
    times = np.concatenate([x.times for x in found])
    ends = np.cumsum([0, *(len(x.pairs) for x in found)])
    totals = np.bincount(places, times, len(kinds)).astype(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([*(i.as_py() for i in ids), None], ids[0].type),
        pa.array([uuid.uuid4().hex] * (len(found) + 1)),
        *(pa.array([*x, 0], pa.int64()) for x in zip(*(x.counts for x in found), strict=True)),
        pa.array([*(x.groups for x in found), None]),
        pa.ListArray.from_arrays(pa.array([*ends, ends[-1]], pa.int32()), pa.array(places, pa.int32())),
        pa.ListArray.from_arrays(pa.array([*ends, ends[-1] + len(kinds)], pa.int32()), pa.array(np.concatenate([times, totals]))),
        pa.array([None] * len(found) + [kinds], pa.list_(pa.int64())),
    ], list(_SHEET))
