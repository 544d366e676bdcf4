"""Language-model scores for choosing documents that resemble a target corpus.

Two models, one of the target and one of the background, count every word and every pair of
neighbouring words, and share their vocabulary, order and smoothing. A document's score is
the difference between what its words and pairs cost under the two: below 0 it reads more
like the target.

The counts grow with the corpus, so they stay spread over the cluster: each text's words and
pairs meet their counts in a shuffle. Only the commonest, which would crowd single
tasks there, are counted apart and sent to every task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from estatelens.operators.lineage import cut_lineage

#: Each word or pair counts as if it had been seen this much oftener.
SMOOTHING = 1.0
#: What makes up more than one in so many of a batch is common, if it occurs LEAST times there.
COMMON_SHARE, LEAST = 1 << 18, 8
#: Most words and pairs that are sent to every task; it changes where one is counted, not the result.
MAX_COMMON = 500_000
#: Rows that are handed on together.
_ROWS = 200_000
#: Scripts that are written without spaces: a character stands for a word.
_UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
_ADDED = ("n_tokens", "target_loss", "background_loss", "score")
_OWN = {"n_tokens": LongType(), "rare": LongType(), "target": DoubleType(), "background": DoubleType()}


def ngrams(text: str | None) -> np.ndarray:
    """The words of a text in lower case, then its pairs of neighbours, as 64-bit hashes."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.encode().split()
    if not words:
        return np.array([], np.int64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    pairs = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[1:]
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate([hashed, pairs ^ (pairs >> np.uint64(29))]).view(np.int64)


def _find(common: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``common``, which is sorted, and which of ``found`` are there."""
    if not len(common):
        return np.zeros(len(found), np.int64), np.zeros(len(found), bool)
    places = np.minimum(np.searchsorted(common, found), len(common) - 1)
    return places, common[places] == found


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, counts = np.unique(np.concatenate([ngrams(None), *map(ngrams, batch.column(0).to_pylist())]), return_counts=True)
        often = counts >= max(LEAST, counts.sum() / COMMON_SHARE)
        yield pa.RecordBatch.from_arrays([pa.array(kinds[often]), pa.array(counts[often])], ["gram", "n"])


def _common(tables: list[DataFrame]) -> np.ndarray:
    """Words and pairs that are common in some batch, sorted."""
    found = None
    for table in tables:
        some = table.select("text").mapInArrow(_frequent, "gram long, n long")
        found = some if found is None else found.unionAll(some)
    top = found.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(MAX_COMMON)
    return np.sort(top.toArrow()["gram"].to_numpy())


def _count_common(table: DataFrame, common) -> np.ndarray:
    """How often each of ``common`` occurs, and at the end how many words and pairs there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = ngrams(text.as_py())
                places, there = _find(known, found)
                np.add.at(total, places[there], 1)
                total[-1] += len(found)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    counted = table.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(common.value) + 1, np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return counts


def _rare(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``text_id`` and ``text``: the words and pairs of each text but the common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, rows = [], 0
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = ngrams(text.as_py())
                kinds, counts = np.unique(found[~_find(common.value, found)[1]], return_counts=True)
                held.append((own, kinds, counts))
                rows += len(kinds)
                if rows > _ROWS:
                    yield _rows(held)
                    held, rows = [], 0
            if held:
                yield _rows(held)
    return run


def _rows(held: list[tuple[int | None, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    own, kinds, counts = zip(*held, strict=True)
    owners = pa.array(own, pa.int64()).take(pa.array(np.repeat(np.arange(len(own)), [len(k) for k in kinds])))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(kinds)), owners, pa.array(np.concatenate(counts))], ["gram", "text_id", "n"])


def score_documents(docs: DataFrame, target: DataFrame, background: DataFrame | None = None) -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` to ``docs``.

    All tables have a ``text`` column, and every word and pair of words in ``target`` and
    ``background`` is counted; without a ``background``, ``docs`` are their own. ``n_tokens``
    is the number of words and pairs in a text, losses are bits for each of them, and
    ``score`` is the target's less the background's. A text that is itself in the target
    counts there too, which lowers its score. Texts without words have no tokens, and null losses
    and score. Columns of ``docs`` named like an added one are replaced.
    """
    sc = docs.sparkSession.sparkContext
    tables = [docs, target] + ([] if background is None else [background])
    common = sc.broadcast(_common(tables))
    counts = [_count_common(t, common) for t in (target, docs if background is None else background)]
    bits = sc.broadcast(np.stack([-np.log2(c[:-1] + SMOOTHING) for c in counts]))

    # Equal texts share an id: their words and pairs are summed together.
    text_id = F.xxhash64("text")
    met = None
    for part, table in enumerate(tables):
        own = text_id if part == 0 else F.lit(None).cast("long")
        some = (table.select(own.alias("text_id"), "text").mapInArrow(_rare(common), "gram long, text_id long, n long")
                .withColumn("part", F.lit(part)))
        met = some if met is None else met.unionAll(some)
    same = Window.partitionBy("gram")

    def cost(part: int):
        return -F.log2(F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).over(same) + SMOOTHING)

    rare = cut_lineage(
        met.select("text_id", "n", cost(1).alias("t"), cost(0 if background is None else 2).alias("b"),
                   (F.row_number().over(same.orderBy("gram")) == 1).cast("long").alias("first"))
        .groupBy("text_id").agg(F.sum("n").alias("_n"), F.sum(F.col("n") * F.col("t")).alias("_t"),
                                F.sum(F.col("n") * F.col("b")).alias("_b"), F.sum("first").alias("first")))
    vocabulary = len(common.value) + (rare.agg(F.sum("first")).first()[0] or 0)
    whole = [float(np.log2(max(1.0, c[-1] + SMOOTHING * vocabulary))) for c in counts]

    @F.arrow_udf(StructType([StructField(*field) for field in _OWN.items()]))
    def own_part(texts: pa.Array) -> pa.Array:
        """What the common words and pairs cost, and how many others there are."""
        rows = []
        for text in texts:
            found = ngrams(text.as_py())
            places, there = _find(common.value, found)
            rows.append((len(found), len(found) - int(there.sum()), *bits.value[:, places[there]].sum(1).tolist()))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)], list(_OWN))

    def loss(name: str, others: str, constant: float):
        rest = F.when(F.col("_own.rare") > 0, F.col(others) / F.col("_n") * F.col("_own.rare")).otherwise(0.0)
        return F.when(F.col("n_tokens") > 0, (F.col(f"_own.{name}") + rest) / F.col("n_tokens") + constant)

    kept = docs.drop(*_ADDED)
    return (kept.withColumns({"_own": own_part("text"), "_text_id": text_id})
            .join(rare.select(F.col("text_id").alias("_text_id"), "_n", "_t", "_b"), "_text_id", "left")
            .withColumn("n_tokens", F.col("_own.n_tokens"))
            .withColumns({"target_loss": loss("target", "_t", whole[0]), "background_loss": loss("background", "_b", whole[1])})
            .withColumn("score", F.col("target_loss") - F.col("background_loss"))
            .select(*kept.columns, *_ADDED))
