"""Quality rules for documents.

Fixed rules reject what is too short or mostly repeats itself. The rest is compared
with how text in known languages looks: the mix of character classes, and how often
the commonest words of each language occur. Both are histograms, learned for each
language from all documents that pass the fixed rules, and the Jensen-Shannon
distance tells how far a document is from the nearest of them.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

#: The commonest words of each language that references are learned for.
COMMON_WORDS = {
    "de": "der die das und ist in zu den von mit für auf nicht ein eine als auch sich des dem",
    "en": "the of and to in is that it for was on are as with be by this from at not",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au ne pas",
}
SYMBOLS = "#*$%&|<>"

#: Documents with fewer words are rejected; fewer say too little about their histograms.
MIN_WORDS = 50
#: Most words, in percent, that may stand in a three-word run found before or after.
MAX_REPEATED = 50
#: Largest distance (0 to 1) from the nearest language, for a long text.
MAX_DISTANCE = 0.14
#: A text of n words may be this / sqrt(n) further off, as its histograms are noisier.
NOISE = 0.8

_CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "mark", "symbol", "other")
_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HISTOGRAMS = ("classes", "common")


@cache
def _class_table() -> np.ndarray:
    """The class of each code point up to U+024F, and of all beyond it."""
    def of(c: str) -> str:
        if c in SYMBOLS:
            return "symbol"
        if c == "\n":
            return "line"
        if c.isspace():
            return "space"
        if c in ".,;:?!":
            return "stop"
        if c.isdigit():
            return "digit"
        if c.isalpha():
            return "upper" if c.isupper() else "lower"
        return "mark" if c.isprintable() else "other"
    return np.array([_CLASSES.index(of(chr(i))) for i in range(0x250)] + [_CLASSES.index("other")])


def text_stats(text: str) -> tuple:
    """Counts of one text, in the order of ``_COUNTS`` and ``_HISTOGRAMS``."""
    words = text.encode().split()  # splits bytes at ASCII white space only
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.bincount(_class_table()[np.minimum(codes, 0x250)], minlength=len(_CLASSES))
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    seen = Counter(w.decode().lower().strip(".,;:?!") for w in words)
    common = [seen[w] for w in _WORDS]
    return (len(words), sum(len(w.decode()) for w in words), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), classes, [*common, len(words) - sum(common)])


def _repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word run found twice or more in the text."""
    if len(words) < 4:
        return 0
    runs = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    twice = np.zeros(len(words), bool)
    found = np.array([counts[r] > 1 for r in runs])
    for k in range(3):
        twice[k:len(runs) + k] |= found
    return int(twice.sum())


def _struct_udf(row, fields: dict):
    """A UDF that gives a struct of ``fields`` for a text; a null text counts as an empty one."""
    types = {LongType(): pa.int64(), DoubleType(): pa.float64(), ArrayType(LongType()): pa.list_(pa.int64())}

    @F.arrow_udf(StructType([StructField(name, kind) for name, kind in fields.items()]))
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(row(t.as_py() or "") for t in texts), strict=True)) or [()] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, types[k]) for c, k in zip(columns, fields.values(), strict=True)], list(fields))
    return run


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED * n_words)


def learn_references(docs: DataFrame) -> dict[str, list[np.ndarray]]:
    """The mean histograms of each language, over its documents that pass the fixed
    rules. ``docs`` has ``text`` and ``lang``; at most one row a language is collected."""
    measure = _struct_udf(text_stats, dict.fromkeys(_COUNTS, LongType())
                          | dict.fromkeys(_HISTOGRAMS, ArrayType(LongType())))
    sizes = {"classes": len(_CLASSES), "common": len(_WORDS) + 1}
    measured = (docs.where(F.col("lang").isin(list(COMMON_WORDS))).select("lang", measure("text").alias("m"))
                .select("lang", "m.*").where(~base_failed(F.col("n_words"), F.col("n_repeat_words"))))
    shares = [F.avg(F.col(h)[i] / F.aggregate(h, F.lit(0).cast("long"), lambda a, x: a + x)).alias(f"{h}{i}")
              for h, n in sizes.items() for i in range(n)]
    return {r["lang"]: [np.array([r[f"{h}{i}"] for i in range(n)]) for h, n in sizes.items()]
            for r in measured.groupBy("lang").agg(*shares).collect()}


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) between a histogram of counts and one of shares."""
    shares = counts / max(counts.sum(), 1)
    middle = (shares + reference) / 2

    def information(p: np.ndarray) -> float:
        some = p > 0
        return float((p[some] * np.log2(p[some] / middle[some])).sum())
    return max(0.0, (information(shares) + information(reference)) / 2) ** 0.5


def judge_quality(docs: DataFrame, references: dict[str, list[np.ndarray]]) -> DataFrame:
    """Add the counts of ``text_stats``, ``base_failed``, ``distance`` and ``kept`` to ``docs``.

    ``distance`` is the mean of the two histograms' distances from the language
    nearest to the text; null without references. A document is kept if it passes
    the fixed rules and isn't too far off, or is in a language without a reference.
    A null or empty text has no words and fails. Repeated rows are judged alike.
    """
    def judged(text: str) -> tuple:
        *counts, classes, common = text_stats(text)
        histograms = np.asarray(classes), np.asarray(common)
        return *counts, min((sum(map(divergence, histograms, known)) / 2 for known in references.values()), default=None)

    judge = _struct_udf(judged, dict.fromkeys(_COUNTS, LongType()) | {"distance": DoubleType()})
    added = (*_COUNTS, "distance", "base_failed", "kept")
    far = F.col("distance") > MAX_DISTANCE + NOISE / F.sqrt("n_words")
    known = F.col("lang").isNull() | F.col("lang").isin(list(references))
    return (docs.drop(*added).withColumn("_judged", judge("text")).select("*", "_judged.*").drop("_judged")
            .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far & known, F.lit(False))))
