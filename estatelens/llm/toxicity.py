"""Toxicity scores that see through disguised spelling.

Writers disguise insults with look-alike signs, drawn-out letters and spacing. The text
is taken as the output of a noisy channel: each disguised word spans a lattice of
letters it may stand for, and the path that is likeliest under a character trigram
model of the corpus (Viterbi) restores it. Restored words are then scored by how much
oftener they, or their beginnings, occur in toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from estatelens.llm.chars import VOCABULARY, learn_losses, learn_vocabulary, places_of
from estatelens.operators.lineage import cut_lineage

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Longest word that is restored, a run of one letter counting once; longer ones hold keys, numbers or markup.
LONGEST = 24
#: Most words that a task remembers, and the longest of them: keys or encoded data come only once.
REMEMBERED, REMEMBERED_CHARS = 300_000, 100
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Most labelled documents that a classifier is fitted on, and most word beginnings it knows.
MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
#: Toxic documents that a word beginning must occur in.
MIN_TOXIC = 3
#: And how unlikely its share of toxic documents must be by chance (twice the log-likelihood ratio).
MIN_SURPRISE = 15.0
_FOLDS = 5

_LETTER = r"(?:[^\W_]|[@$!|+€*])"
_SPACED = re.compile(rf"(?<![^\W_])(?:{_LETTER}([ .\-_*])(?:{_LETTER}\1){{2,}}{_LETTER})(?![^\W_])")
_TOKEN = re.compile(r"\S+")
_MARKS = ".,;:?\"'()[]{}<>#%&=-_~`/\\"
#: At the edge of a word these are marks or letters.
_EITHER = "!|*"
#: What gives a disguised word away: a sign among its letters, or a letter written more than once.
_DISGUISE = re.compile(r"[01345789@$!|+€*.\-_]|(.)\1")


@dataclass
class Restorer:
    """Finds the word behind a disguised spelling. ``losses`` are the bits of each
    character trigram, ``places`` the vocabulary places of code points."""

    losses: np.ndarray
    places: np.ndarray
    known: dict[str, str] = field(default_factory=dict)
    bits: dict[str, float] = field(default_factory=dict)

    def words(self, text: str) -> list[str]:
        """The words of a text, in lower case, without marks at their edges, restored.
        A word with several readings has them all, with spaces between."""
        text = _SPACED.sub(lambda m: m[0].replace(m[1], ""), text.lower())
        found = []
        for token in _TOKEN.findall(text):
            word = self.known.get(token)
            if word is None:
                word = " ".join(dict.fromkeys(map(self.restore, _readings(token))))
                if len(token) <= REMEMBERED_CHARS:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[token] = word
            found.append(word)
        return found

    def restore(self, bare: str) -> str:
        if not _DISGUISE.search(bare) or not any(c.isalpha() for c in bare):
            return bare
        # A lattice column for each run of one character: what it may stand for.
        columns = []
        for sign, run in groupby(c for c in bare if c not in ".-_"):
            length = sum(1 for _ in run)
            columns.append([c * n for c in LOOKALIKES.get(sign, sign) for n in range(1, min(length, 2) + 1)])
        return self._likeliest(columns) if len(columns) <= LONGEST else bare

    def _likeliest(self, columns: list[list[str]]) -> str:
        paths = {"  ": (0.0, "")}  # by the last two characters: bits so far, letters so far
        for options in [*columns, [" "]]:
            ahead: dict[str, tuple[float, str]] = {}
            for last, (bits, letters) in paths.items():
                for option in options:
                    cost, end = bits, last
                    for c in option:
                        three = end + c
                        more = self.bits.get(three)
                        cost += self._bits(three) if more is None else more
                        end = three[1:]
                    if end not in ahead or cost < ahead[end][0]:
                        ahead[end] = cost, letters + option
            paths = ahead
        return min(paths.values())[1].strip()

    def _bits(self, three: str) -> float:
        if len(self.bits) >= REMEMBERED:
            self.bits.clear()
        a, b, c = (int(self.places[ord(x)]) for x in three)
        found = self.bits[three] = float(self.losses[(a * VOCABULARY + b) * VOCABULARY + c])
        return found


def _readings(token: str) -> list[str]:
    """A token without the marks at its edges, and with those that may be letters."""
    wide = token.strip(_MARKS)
    bare = wide.strip(_EITHER + _MARKS)
    if wide == bare or not any(c.isalpha() for c in bare):
        return [bare]
    at = wide.index(bare)
    fronts, backs = ({"": 0, edge.strip(_MARKS): 0} for edge in (wide[:at], wide[at + len(bare):]))
    return [front + bare + back for front in fronts for back in backs]


def beginnings(word: str) -> list[str]:
    """What a word is known by, in each of its readings: itself, and its first 4 to 8 letters."""
    return [b for one in word.split(" ") if len(one) > 2 for b in (one, *(one[:n] + "-" for n in range(4, min(len(one), 9))))]


def _evidence(words: list[str], weights: dict[str, float], cache: dict[str, float]) -> tuple[float, float, float]:
    """Of the words that speak for toxicity: their weight, the most of one, and the text's length."""
    total = most = 0.0
    for word, n in Counter(words).items():
        weight = cache.get(word)
        if weight is None:
            weight = max((weights.get(b, 0.0) for b in beginnings(word)), default=0.0)
            if len(word) <= REMEMBERED_CHARS:
                if len(cache) >= REMEMBERED:
                    cache.clear()
                cache[word] = weight
        if weight:
            total += weight * (1 + np.log(n))
            most = max(most, weight)
    return total, most, float(np.log1p(len(words)))


def _probability(rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ coefficients, -30, 30)))


class ToxicityModel:
    """A classifier made by ``fit``; ``score`` applies it to a column."""

    def __init__(self, spelling: Broadcast, weights: dict[str, float], coefficients: np.ndarray):
        self.spelling, self.weights, self.coefficients = spelling, weights, coefficients

    def score(self, text: Column) -> Column:
        """How likely a text is toxic, 0 to 1; a null text scores as an empty one."""
        spelling, weights, coefficients = self.spelling, self.weights, self.coefficients

        @F.arrow_udf(DoubleType())
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            restorer, cache = Restorer(*spelling.value), {}
            for texts in batches:
                rows = [(1.0, *_evidence(restorer.words(t.as_py() or ""), weights, cache)) for t in texts]
                yield pa.array(_probability(np.array(rows).reshape(-1, 4), coefficients))
        return score(text)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn spelling from every row of ``docs`` (``doc_id``, ``text``), and what is toxic from those
    that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names, of which the ``max_labelled`` with the
    smallest hash of their ``doc_id`` are used.

    A document with several labels is toxic if one says so; repeated rows of ``docs`` count each time.

    To weigh the evidence fairly, each fifth of the labelled documents is looked at
    with word weights learned from the others. Without documents of both kinds, every
    text gets the share of toxic ones, or 0.5 if there are none at all.
    """
    lower = docs.select(F.lower("text").alias("text"))
    vocabulary = learn_vocabulary(lower)
    spelling = docs.sparkSession.sparkContext.broadcast((learn_losses(lower, vocabulary), places_of(vocabulary)))

    @F.arrow_udf(ArrayType(StringType()))
    def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(*spelling.value)
        for column in batches:
            yield pa.array([restorer.words(t.as_py() or "") for t in column], pa.list_(pa.string()))

    @F.arrow_udf(ArrayType(StringType()))
    def known_by(columns: pa.Array) -> pa.Array:
        return pa.array([list({b for w in words.as_py() for b in beginnings(w)}) for words in columns],
                        pa.list_(pa.string()))

    # The ids are chosen before any text is read, so that texts are neither joined by shuffle nor sorted.
    chosen = (labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = cut_lineage(
        docs.select("doc_id", "text").join(F.broadcast(cut_lineage(chosen)), "doc_id")
        .select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_FOLDS)).cast("int").alias("fold"),
                F.col("toxic").cast("int").alias("toxic"), restored("text").alias("words")))
    kinds = np.zeros((_FOLDS, 2))
    for r in sample.groupBy("fold", "toxic").count().collect():
        kinds[r["fold"], r["toxic"]] = r["count"]
    if not kinds.sum(0).all():
        share = (kinds.sum(0)[1] + 0.5) / (kinds.sum() + 1)
        return ToxicityModel(spelling, {}, np.array([np.log(share / (1 - share)), 0, 0, 0]))

    def surprise(part: Column, whole: Column, share: float) -> Column:
        return F.when(part > 0, 2 * part * F.log(part / (whole * share))).otherwise(0.0)

    share = kinds.sum(0)[1] / kinds.sum()
    toxic, every = F.sum("toxic"), F.count(F.lit(1))
    counted = (
        sample.select("fold", "toxic", F.explode(known_by("words")).alias("word")).groupBy("word")
        .agg(toxic.alias("toxic"), every.alias("every"),
             *[F.count_if((F.col("fold") == k) & (F.col("toxic") == y)).alias(f"n{k}{y}") for k in range(_FOLDS) for y in (0, 1)])
        .where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") > F.col("every") * share))
        .withColumn("g", surprise(F.col("toxic"), F.col("every"), share)
                    + surprise(F.col("every") - F.col("toxic"), F.col("every"), 1 - share))
        .where(F.col("g") >= MIN_SURPRISE).orderBy(F.desc("g"), "word").limit(MAX_FEATURES).collect())
    words = [r["word"] for r in counted]
    counts = np.array([[[r[f"n{k}{y}"] for y in (0, 1)] for k in range(_FOLDS)] for r in counted]).reshape(-1, _FOLDS, 2)

    def weights(left_out: int | None = None) -> dict[str, float]:
        kept = [k for k in range(_FOLDS) if k != left_out]
        odds = (counts[:, kept].sum(1) + 0.5) / (kinds[kept].sum(0) + 1)
        return dict(zip(words, np.maximum(0, np.log(odds[:, 1] / odds[:, 0])).tolist(), strict=True))

    by_fold = [weights(k) for k in range(_FOLDS)]

    @F.arrow_udf(ArrayType(DoubleType()))
    def evidence(columns: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array([_evidence(w.as_py(), by_fold[k], {}) for w, k in zip(columns, folds.to_pylist(), strict=True)],
                        pa.list_(pa.float64()))

    seen = sample.select("toxic", evidence("words", "fold").alias("e")).collect()  # at most max_labelled short rows
    rows = np.array([[1.0, *r["e"]] for r in seen])
    return ToxicityModel(spelling, weights(), _regress(rows, np.array([r["toxic"] for r in seen])))


def _regress(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept isn't shrunk."""
    shrink = np.diag([1e-6, *[ridge] * (rows.shape[1] - 1)])
    coefficients = np.zeros(rows.shape[1])
    for _ in range(30):
        p = _probability(rows, coefficients)
        slope = rows.T @ (labels - p) - shrink @ coefficients
        coefficients = coefficients + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + shrink, slope)
    return coefficients
