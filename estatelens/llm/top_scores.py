"""Exact search for the vectors with the highest inner product.

Each block of vectors keeps one list per component, sorted by that component's value. A
query reads all lists from the top. What it has read of a vector, plus the depth that the
other lists have reached, bounds the vector's score from above. The leaders of a first look
bound the best scores from below. Reading stops once a vector that no list has shown yet
can't be among the best, and those that still can are resolved to final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.rows import numbered

#: Vectors whose lists are sorted together, and queries that read them in one task.
BLOCK = 8192
QUERIES = 4096
#: How many vectors that lead after a first look get their final scores at once.
FIRST = 128


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each query row.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (an array of whole numbers); rows where
    ``is_query`` holds are the queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go by the smaller ``vec_id``. Fewer than ``k`` other rows give
    fewer results. Rows without an id or a vector, or with a null component, take no part. A
    repeated row is a row of its own: its copies find each other. Shorter vectors count as
    if filled up with zeros. Other columns are ignored. Scores are exact below 2^53.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = numbered(vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, -(-n // BLOCK)), max(1, -(-asking // QUERIES))

    def packed(df: DataFrame, parts: int, name: str) -> DataFrame:
        """Rows dealt evenly by their number, each part in one row."""
        return (df.groupBy(F.pmod(F.xxhash64("row_id"), F.lit(parts)).cast("int").alias(name))
                .agg(F.collect_list(F.struct("row_id", "vec_id", "vector")).alias(f"{name}_rows")))

    listed = packed(rows, blocks, "block").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = (packed(rows.where("asks"), groups, "group")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    pairs = listed.join(queries.hint("merge"), ["group", "block"]).select("block_rows", "group_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _search_block(*(_unpacked(batch.column(i)[row].values) for i in (0, 1)), k)

    found = pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _unpacked(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and the vectors as a matrix."""
    row_ids, ids, vectors = (rows.field(i) for i in range(3))
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(1, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return row_ids.to_numpy(), ids.to_numpy(), matrix


def _search_block(listed: tuple, queries: tuple, k: int) -> pa.RecordBatch:
    rows, ids, vectors = listed
    query_rows, query_ids, wanted = queries
    width = min(vectors.shape[1], wanted.shape[1])  # what one side lacks adds nothing
    lists = SortedLists(vectors[:, :width])
    found = []
    for query_row, query_id, query in zip(query_rows, query_ids, wanted[:, :width].astype(float), strict=True):
        at, scores = lists.best(query, k + 1)  # one more, as the query may find itself
        other = rows[at] != query_row
        at, scores = at[other], scores[other]
        first = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(first), query_row), np.full(len(first), query_id), ids[at][first], scores[first].astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)],
                                      ["query_row", "query_id", "vec_id", "score"])


class SortedLists:
    """Each component's list by falling value, and by rising value for queries that are negative there."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(float)
        falling = np.argsort(-vectors, axis=0, kind="stable").T
        self.order = np.stack([falling[:, ::-1], falling])
        self.values = np.take_along_axis(vectors.T[None], self.order, axis=2).astype(float)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best vectors, and of all that equal the last of them."""
        n, first = self.order.shape[2], max(FIRST, k)
        used = np.flatnonzero(query)
        if n <= first or not len(used):
            return np.arange(n), self.vectors @ query
        sides, weights = (query[used] > 0).astype(int), query[used]

        # The final scores of those that lead after a first look are a bound for the k-th best.
        lead = np.argpartition(self._read(sides, used, weights, n // 32 + 1)[0], n - first)[n - first:]
        kth = np.partition(self.vectors[lead] @ query, first - k)[first - k]

        # Read on until a vector that no list has shown yet would score less.
        low, high = 1, n
        while low < high:
            depth = (low + high) // 2
            if weights @ self.values[sides, used, depth - 1] < kth:
                high = depth
            else:
                low = depth + 1
        gains, reached = self._read(sides, used, weights, low)
        able = np.flatnonzero(reached + gains >= kth)
        # Reading them all in their order is quicker than picking most of them.
        scores = (self.vectors @ query)[able] if 2 * len(able) > n else self.vectors[able] @ query
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        return able[high], scores[high]

    def _read(self, sides: np.ndarray, used: np.ndarray, weights: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
        """How much each vector has above the depth that the lists have reached, and the score of that depth:
        together the most that the vector can score."""
        gains = self.values[sides, used, :depth] * weights[:, None]
        reached = gains[:, -1].copy()
        gains -= reached[:, None]
        return np.bincount(self.order[sides, used, :depth].ravel(), gains.ravel(), self.order.shape[2]), reached.sum()
