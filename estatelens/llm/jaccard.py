"""Near duplicates: an exact Jaccard join on word shingles.

A document's set of shingles is XORed into a sketch of some cells, a shingle into one
cell. Shingles that two sets share cancel out, so the number of cells that differ is at
most the number of shingles that only one of them has, and that is bounded for sets as
alike as asked for. With more cells than this bound, some cells of two such sets must
be equal (pigeonhole): sets of similar size are joined on their cells, and all
candidates are verified on the shingles themselves.

Large families of near copies don't lead to a row for each pair. Equal sets count as one.
Sets that share cells, directly or over others, are brought together as a family, and
numpy compares all sets of a family exactly, so that only the number of links of each set
and one link to hold it in its component leave a task. Small families share a task; large
ones are cut into tiles, and two tiles meet with those sets that share cells. There are more
cells than the bound by a margin, so that linked sets share several, and each set can leave
out some of those that most sets have (from a common passage, say).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components
from estatelens.operators.lineage import cut_lineage

SHINGLE_WORDS = 5
#: Links need a similarity of NUMERATOR / DENOMINATOR or more.
NUMERATOR, DENOMINATOR = 4, 5
#: Shingles of the sets that are compared in one go; larger families are cut into tiles.
TILE_SHINGLES = 1 << 20
#: Up to this many rows of two numbers are broadcast (about 64 MB); more are shuffled.
BROADCAST_ROWS = 2_000_000
#: Words that are hashed together.
_CHUNK_WORDS = 200_000


def _size_bands(largest: int) -> list[tuple[int, int, int, int]]:
    """Bands of set sizes: first size, last size, most shingles that two linked sets of
    the band don't share, and cells.

    A band begins with the sizes that it is for and goes on to the largest set that
    those can link with, so each pair of linked sets has a band in common."""
    bands, first = [], 1
    while first <= largest:
        following = max(first + 1, first * 8 // 5)
        last = (following - 1) * DENOMINATOR // NUMERATOR
        # |A - B| + |B - A| <= (1 - J) / (1 + J) * (|A| + |B|)
        apart = (following - 1 + last) * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
        bands.append((first, last, apart, apart + 2 + apart * 3 // 10))
        first = following
    return bands


#: Enough for any text; a cell's lowest six bits name its band.
_BANDS = _size_bands(1 << 40)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted, distinct shingles of each text as 64-bit hashes: runs of
    SHINGLE_WORDS words in lower case (A-Z), or all words if they are fewer."""
    at = 0
    while at < len(texts):
        words, ends = [], []
        while at < len(texts) and len(words) < _CHUNK_WORDS:
            words += (texts[at] or "").encode().lower().split()  # bytes: ASCII only
            ends.append(len(words))
            at += 1
        hashed = pd.util.hash_array(np.array([*words, b""], dtype=object))[:-1]
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(runs)]
        runs = _mix(runs)
        for start, end in zip([0, *ends], ends, strict=False):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start:end - SHINGLE_WORDS + 1])
            else:
                few = np.full(min(1, end - start), end - start, np.uint64)
                for h in hashed[start:end]:
                    few = _mix(few * np.uint64(0x9E3779B97F4A7C15) + h)
                yield few


def set_id(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    both = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)], np.uint64)
    return int(_mix(both[:1] + _mix(both[1:]))[0].astype(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each band of a set: its cells, each as one hash of band, place and content,
    and how many it can do without (``spare``).

    Two linked sets share more cells than that, not counting the empty ones. Empty cells are
    alike in most sets, so they are given only where ``spare`` is below 0, as two
    such sets may share no others."""
    n = len(shingles)
    for number, (first, last, apart, cells) in enumerate(_BANDS):
        if first > n:
            break
        if n > last:
            continue
        place = _mix(shingles + np.uint64(number)) % np.uint64(cells)
        order = np.argsort(place, kind="stable")
        filled, starts = np.unique(place[order], return_index=True)
        content = np.zeros(cells, np.uint64)
        content[filled] = np.bitwise_xor.reduceat(shingles[order], starts)
        # What two linked sets don't share is at most a quarter of either's size.
        spare = len(filled) - min(apart, n // 4) - 1
        kept = filled if spare >= 0 else np.arange(cells, dtype=np.uint64)
        yield _mix(content[kept] + _mix(kept)) & ~np.uint64(63) | np.uint64(number), spare


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_id(s)) for s in shingle_sets(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([s[k] for s in sets], pa.int64()) for k in (0, 1))], ["doc_id", "n_shingles", "set_id"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each set, once a task however many copies it has."""
    seen, held, rows = set(), [], 0

    def flush() -> pa.RecordBatch:
        cells, ids, spares = (np.concatenate(c) if c else np.array([], np.int64) for c in (zip(*held, strict=True) if held else [[]] * 3))
        return pa.RecordBatch.from_arrays(
            [pa.array(cells.view(np.int64)), pa.array(ids, pa.int64()), pa.array(spares, pa.int32())], ["cell", "set_id", "spare"])

    for batch in batches:
        for shingles in shingle_sets(batch.column(0).to_pylist()):
            own = set_id(shingles)
            if own in seen or not len(shingles):
                continue
            seen.add(own)
            for cells, spare in sketch(shingles):
                held.append((cells, np.full(len(cells), own), np.full(len(cells), spare, np.int32)))
                rows += len(cells)
            if rows > _CHUNK_WORDS:
                yield flush()
                held, rows = [], 0
    yield flush()


def _sized(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcasting if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set of ``left``, how many shingles it shares with each one of ``right``."""
    owners = np.repeat(np.arange(len(right)), [len(s) for s in right])
    shingles = np.concatenate(right)
    order = np.argsort(shingles, kind="stable")
    owners = owners[order]
    kinds, starts, held = np.unique(shingles[order], return_index=True, return_counts=True)
    # Shingles that many sets have are compared as bits, the others by lists of their sets.
    often = held > max(8, len(right) // 16)
    bit = np.cumsum(often) - 1
    width = -(-int(often.sum()) // 64) * 64
    table = np.zeros((len(right), width), bool)
    table[owners[np.repeat(often, held)], np.repeat(bit[often], held[often])] = True
    table = np.packbits(table, axis=1).view(np.uint64)
    for own in left:
        at = np.minimum(np.searchsorted(kinds, own), len(kinds) - 1)
        at = at[kinds[at] == own]
        common, rare = at[often[at]], at[~often[at]]
        sizes = held[rare]
        lists = np.arange(sizes.sum()) + np.repeat(starts[rare] - np.cumsum(sizes) + sizes, sizes)
        shared = np.bincount(owners[lists], minlength=len(right))
        if len(common):
            asked = np.zeros(width, bool)
            asked[bit[common]] = True
            shared += np.bitwise_count(table & np.packbits(asked).view(np.uint64)).sum(1, dtype=np.int64)
        yield shared


def _compare(rows: pa.Table) -> pa.Table:
    """The links between the sets of two tiles, or within one: for each set that has any, another
    one that holds it in its component, and how many documents it is linked with."""
    ids, tiles, copies = (rows[c].to_numpy() for c in ("set_id", "tile", "copies"))
    # A row that repeats the id of the document that stands for a set may have another text.
    sets, seen, kept = [], set(), []
    for place, shingles in enumerate(shingle_sets(rows["text"].to_pylist())):
        if ids[place] not in seen and set_id(shingles) == ids[place]:
            seen.add(ids[place])
            sets.append(shingles)
            kept.append(place)
    ids, tiles, copies = ids[kept], tiles[kept], copies[kept]
    sizes, root, others = np.array([len(s) for s in sets], np.int64), np.arange(len(sets)), np.zeros(len(sets), np.int64)
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    first, second = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
    if len(first) and len(second):
        for own, common in zip(first, overlaps([sets[k] for k in first], [sets[k] for k in second]), strict=True):
            linked = second[DENOMINATOR * common >= NUMERATOR * (sizes[own] + sizes[second] - common)]
            linked = linked[linked != own]
            others[own] += copies[linked].sum()
            if low != high:
                others[linked] += copies[own]
            new = root[linked][root[linked] != root[own]]
            if len(new):
                root[np.isin(root, new)] = root[own]
    found = others > 0
    return pa.table({"a": ids[found], "b": ids[root[found]], "others": others[found]})


def _families(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells over which linked sets meet, and the family of each set that has any.

    Linked sets share more than ``spare`` cells, so they still meet when each leaves out
    that many of its cells, if all leave out those that most sets have."""
    commonest = Window.partitionBy("set_id", "band").orderBy(F.desc("crowd"), "cell")
    met = cut_lineage(shared.withColumn("place", F.row_number().over(commonest)).where("place > spare").select("cell", "set_id"))
    least = met.groupBy("cell").agg(F.min("set_id").alias("b"))
    return met, connected_components(met.join(least, "cell").select(F.col("set_id").alias("a"), "b"))


def _links(docs: DataFrame, distinct: DataFrame, shared: DataFrame) -> DataFrame:
    """For each set ``a`` with links: a set ``b`` of its component, and the number of ``others``, the
    documents that it is linked with. There may be several rows for a set, to be summed."""
    met, families = _families(shared)
    members = cut_lineage(distinct.join(families.withColumnRenamed("node", "set_id"), "set_id"))
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    tasks = 1 + 4 * (members.agg(F.sum("n_shingles")).first()[0] or 0) // TILE_SHINGLES
    parts = F.ceil(F.col("size") / TILE_SHINGLES)
    members = cut_lineage(
        members.join(sizes, "component").withColumn("parts", parts)
        .withColumn("tile", F.when(F.col("parts") > 1, F.xxhash64("component", F.pmod(F.xxhash64("set_id"), "parts")))
                    .otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))))
        .select("set_id", "doc_id", "copies", "tile", "parts"))

    meetings = members.select("set_id", "tile", F.col("tile").alias("other"))
    large = members.where("parts > 1")
    if not large.isEmpty():
        placed = met.join(large.select("set_id", "tile"), "set_id")
        tiles = placed.select("cell", F.col("tile").alias("other")).distinct()
        meetings = meetings.unionByName(
            placed.join(tiles, "cell").where("tile <> other").select("set_id", "tile", "other").distinct())
    meetings = meetings.join(members.select("set_id", "doc_id", "copies"), "set_id").select(
        "doc_id", "set_id", "copies", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    texts = docs.join(_sized(members.select("doc_id")), "doc_id", "left_semi").repartition("doc_id").distinct()
    return cut_lineage(texts.join(meetings, "doc_id").drop("doc_id").groupBy("low", "high")
                       .applyInArrow(_compare, "a long, b long, others long"))


def near_duplicates(docs: DataFrame, *, count_links: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a document is linked with over
    any number of links, or its own. Documents without words link with nothing, nor
    does a row without a ``doc_id``. Repeated rows and copies share a component.

    With ``count_links``, ``n_links`` is the number of other documents that a document is
    linked with itself, copies included.
    """
    docs = docs.select("doc_id", "text")
    sets = cut_lineage(docs.mapInArrow(_identify, "doc_id long, n_shingles long, set_id long"))
    distinct = sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
        (F.count_distinct("doc_id") if count_links else F.lit(1).cast("long")).alias("copies"))

    per_cell, per_set = Window.partitionBy("cell"), Window.partitionBy("set_id", "band")
    shared = F.min("set_id").over(per_cell) != F.max("set_id").over(per_cell)
    # A set that shares too few cells with all others together has no link.
    shared = cut_lineage(
        docs.where("doc_id is not null").select("text").mapInArrow(_cells, "cell long, set_id long, spare int")
        .withColumn("shared", shared).where("shared").withColumn("band", F.pmod("cell", F.lit(64)))
        .repartition("set_id", "band").distinct()
        .withColumn("cells", F.count(F.lit(1)).over(per_set)).where("cells > spare")
        .withColumns({"shared": shared, "crowd": F.count(F.lit(1)).over(per_cell)})
        .where("shared").drop("shared", "cells"))

    links = _links(docs, distinct, shared)
    named = (distinct.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "component").select("set_id", "component_id", *(["copies"] if count_links else []))
    counted = []
    if count_links:
        others = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("others").alias("others"))
        found = found.join(others, "set_id", "left")
        counted = [F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                          F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0).alias("n_links")]
    return (sets.join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"), *counted))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Drop all but one document of each component: the one with the smallest ``doc_id``.
    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` all stay."""
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), F.count(F.lit(1)).alias("rows"))
    groups = cut_lineage(groups.where("doc_id <> kept or rows > 1"))
    left = docs.join(_sized(groups.where("doc_id <> kept").select("doc_id")), "doc_id", "left_anti")
    repeated = groups.where("doc_id = kept").select("doc_id")
    if not repeated.isEmpty():
        left = left.join(repeated, "doc_id", "left_anti").unionByName(
            left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return left.select(*docs.columns)
