"""Shards of near-equal size through fixed virtual slots.

Records are hashed into a fixed number of virtual slots, the bytes of each slot are
summed, and a slot-to-shard map, stored in versions, says where each slot lives.
Rebalancing edits the map: it moves whole slots from the fullest shard to the
emptiest and leaves all other records where they are.

Equal texts share a slot. Many copies of one text have a slot of their own; only where they
don't fit into any shard beside the others are they dealt over the slots one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.rows import numbered
from estatelens.operators.lineage import cut_lineage

#: Virtual slots for most records. The map has one row for each, whatever the number of records.
SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Copies of one text have a slot of their own if they hold over 1 / (shards x this) of all bytes or rows.
COPY_SHARE = 16
#: Parts that the rows of such a slot are numbered in.
_PARTS = 64


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def fitting_groups(sizes: Mapping[int, int], shards: int, total: int) -> set[int]:
    """Which groups of copies fit whole into shards of equal size, the largest placed first."""
    loads, whole = [0] * shards, set()
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        if (loads[0] + sizes[group]) * shards <= total:
            heapq.heapreplace(loads, loads[0] + sizes[group])
            whole.add(group)
    return whole


def rebalance(sizes: Mapping[int, int], shards: int, slots: Iterable[int] = range(SLOTS),
              placed: Mapping[int, int] | None = None, tolerance: float = 0.001) -> dict[int, int]:
    """A shard for each slot, given the bytes in each slot.

    Without an earlier map, the largest slot goes first, each to the emptiest shard.
    With one (``placed``), slots stay but for those moved to bring the fullest
    shard within ``tolerance`` of the mean or as near as moving slots can. Slots of
    shards that no longer exist are placed anew.
    """
    load = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot in slots:
        shard = None if placed is None else placed.get(slot)
        if shard is None or shard >= shards:
            homeless.append(slot)
        else:
            held[shard].add(slot)
            load[shard] += sizes.get(slot, 0)
    emptiest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(emptiest)
        held[shard].add(slot)
        load[shard] = size + sizes.get(slot, 0)
        heapq.heappush(emptiest, (load[shard], shard))
    limit = sum(load) / shards * (1 + tolerance)
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        # Moving a slot smaller than the gap always evens the two shards out.
        fitting = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if load[full] <= limit or not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
    return {slot: shard for shard, own in enumerate(held) for slot in own}


def store_map(spark: SparkSession, placed: Mapping[int, int], folder: str, version: int) -> None:
    """Write a map as ``version`` under ``folder``; fails if that version exists."""
    (spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int").coalesce(1)
     .write.mode("error").parquet(f"{folder.rstrip('/')}/version={version}"))


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``virtual_slot`` and ``shard`` of one version."""
    return spark.read.parquet(f"{folder.rstrip('/')}/version={version}")


def shard_documents(docs: DataFrame, folder: str, *, shards: int = 40, version: int = 1,
                    previous: int | None = None) -> DataFrame:
    """Deal documents out to shards of near-equal bytes and store the map used.

    Returns for each row ``doc_id``, ``size`` (UTF-8 bytes of the text, none if it is
    null, plus 16), ``text_crc32`` (0 without a text), ``virtual_slot``, ``shard`` and
    ``position``, which counts from 0 without gaps within the shard. Equal texts
    share a shard unless it can't hold them all. With
    ``previous``, that version of the map is edited rather than made anew. Repeated
    rows each get a position; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    records = numbered(docs.select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("_copy")))
    total = records.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    share = shards * COPY_SHARE
    # At most 2 x share groups can each hold more than that part of the bytes or rows.
    large = {r["_copy"]: r["bytes"] for r in (
        records.groupBy("_copy").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) & ((F.col("bytes") * share > (total["bytes"] or 0))
                                      | (F.col("rows") * share > total["rows"]))).collect())}
    whole = fitting_groups(large, shards, total["bytes"] or 0)
    groups = spark.createDataFrame([(copy, copy in whole) for copy in large], "_copy long, _whole boolean")
    row = F.xxhash64("_copy", "doc_id", "row_id")
    slotted = (records.join(F.broadcast(groups), "_copy", "left")
               .withColumn("virtual_slot", F.when(F.col("_whole"), SLOTS + F.pmod(F.xxhash64("_copy"), F.lit(1 << 30)))
                           .otherwise(F.pmod(F.when(~F.col("_whole"), row).otherwise(F.xxhash64("_copy")), F.lit(SLOTS))).cast("int"))
               .withColumn("_part", F.when(F.col("_whole"), F.pmod(row, F.lit(_PARTS))).otherwise(0).cast("int"))
               .drop("_whole", "_copy"))
    parts = cut_lineage(slotted.groupBy("virtual_slot", "_part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("_rows")))
    loads = {r["virtual_slot"]: r["bytes"] for r in
             parts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")).collect()}  # a row for each slot
    before = None if previous is None else {
        r["virtual_slot"]: r["shard"] for r in read_map(spark, folder, previous).collect()}
    store_map(spark, rebalance(loads, shards, sorted(loads.keys() | range(SLOTS)), before), folder, version)
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot", "_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (parts.join(F.broadcast(read_map(spark, folder, version)), "virtual_slot")
             .select("virtual_slot", "_part", "shard", F.coalesce(F.sum("_rows").over(in_shard), F.lit(0)).alias("_first")))
    within = Window.partitionBy("virtual_slot", "_part").orderBy("doc_id", "row_id")
    return (slotted.withColumn("_within", F.row_number().over(within) - 1)
            .join(F.broadcast(first), ["virtual_slot", "_part"])
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("_first") + F.col("_within")).alias("position")))
