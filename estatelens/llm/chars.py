"""Character trigram models, counted over whole corpora.

A model's size is bounded by its vocabulary: the commonest characters of the corpus
and one place for all others. So the finished model can be sent to every task, while
the counts behind it cover every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in a vocabulary; the last stands for all other characters.
VOCABULARY = 96
#: Trigrams are smoothed as if this many more had followed their first two characters.
SMOOTHING = 5.0
_CODES = 0x110000
#: Characters of a text that are looked at together, so that a long one needs little memory.
_STRETCH = 1 << 20


def _codes(text: str) -> Iterator[np.ndarray]:
    """Code points in stretches, each beginning with the last two of the one before."""
    for at in range(0, len(text), _STRETCH):
        yield np.frombuffer(text[max(0, at - 2):at + _STRETCH].encode("utf-32-le", "replace"), np.uint32)


def places_of(vocabulary: list[int]) -> np.ndarray:
    """The place in the vocabulary of each code point."""
    places = np.full(_CODES, VOCABULARY - 1, np.uint8)
    places[vocabulary] = np.arange(len(vocabulary))
    return places


def trigrams(text: str, places: np.ndarray) -> Iterator[np.ndarray]:
    """The number of each trigram of a text, in stretches."""
    for codes in _codes(text):
        p = places[codes].astype(np.int32)
        yield (p[:-2] * VOCABULARY + p[1:-1]) * VOCABULARY + p[2:]


def _summed(texts: DataFrame, numbers: Callable[[str], Iterator[np.ndarray]], size: int) -> DataFrame:
    """How often each of ``numbers(text)``, all below ``size``, occurs in ``texts``, a
    table of one text column: summed within each partition, then over all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in numbers(text.as_py() or ""):
                    kinds, counts = np.unique(found, return_counts=True)
                    total[kinds] += counts
        kinds = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(total[kinds])], ["number", "count"])

    return texts.mapInArrow(run, "number long, count long").groupBy("number").agg(F.sum("count").alias("count"))


def learn_vocabulary(texts: DataFrame) -> list[int]:
    """The commonest code points of the texts, most frequent first."""
    counted = _summed(texts, _codes, _CODES)
    top = counted.orderBy(F.desc("count"), "number").limit(VOCABULARY - 1).collect()
    return [r["number"] for r in top]


def learn_losses(texts: DataFrame, vocabulary: list[int]) -> np.ndarray:
    """Bits that each trigram's last character costs after the first two.

    At most VOCABULARY ** 3 counts reach the driver. Rare contexts lean on the
    character before alone, then on how common a character is; all characters can occur.
    """
    shared = texts.sparkSession.sparkContext.broadcast(places_of(vocabulary))
    counted = _summed(texts, lambda text: trigrams(text, shared.value), VOCABULARY ** 3).toArrow()
    counts = np.zeros(VOCABULARY ** 3)
    counts[counted["number"].to_numpy()] = counted["count"].to_numpy()
    counts = counts.reshape((VOCABULARY,) * 3)
    pairs = counts.sum(0)
    single = pairs.sum(0) + 1
    chance = single / single.sum()
    for level in (pairs, counts):
        chance = (level + SMOOTHING * chance) / (level.sum(-1, keepdims=True) + SMOOTHING)
    return -np.log2(chance).astype(np.float32).ravel()
