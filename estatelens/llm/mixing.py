"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of equal length. Each
source has as many slots in the mix as its target asks for; slots are drawn into
output shards at random, so that a shard's counts by source are multinomial while
the totals are exact. A slot takes the block with its index in the source's
pseudorandom permutation, and starts over at the end, so no block is used a second
time before all others were used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.rows import numbered, running_start
from estatelens.llm.text import WORD, count_words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is used at most this many times over.
MAX_PASSES = 3
#: Words in a block. Those of a small source are shorter, so that its target has BLOCKS of them.
BLOCK_WORDS = 128
BLOCKS = 32
#: Slots in an output shard, on average.
SHARD_SLOTS = 4096
_CHUNK = 10_000
_SEED = 20_240_501


def mix_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The words that each source should give.

    ``sizes`` has one row a source: ``source`` and ``source_size``. Sources share the
    sum of all sizes by weight. A target stops at ``max_passes`` times its source's
    size and what is over goes to the others by weight, until none is above: the
    sources with the least size for their weight are full first, so one pass in that
    order finds them all.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("_room", "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("source_no", (F.row_number().over(by_name) - 1).cast("long"))
              .withColumn("_weight", weight.cast("double"))
              .withColumn("_cap", F.col("source_size").cast("double") * max_passes)
              .withColumn("_room", F.col("_cap") / F.col("_weight"))
              .withColumn("_left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("_cap").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.sum("_weight").over(
                  fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    # The level at which the first source isn't full holds for all sources after it.
    level = F.min(F.when(F.col("_room") >= F.col("_level"), F.struct("_room", "source_no", "_level"))).over(everything)
    return (ranked.withColumn("_water", level["_level"])
            .select("source", "source_no", "source_size",
                    F.least("_cap", F.col("_water") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, *, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents by source; returns the documents' part in it, and the mix.

    The first result has a row for each row of ``docs``: ``row_id``, ``doc_id``,
    ``source``, ``size`` (words in the text), ``text_hash``, ``source_size`` and ``target``. The
    second has a row for each piece of a document in the mix: ``shard``, ``source_no``
    and ``slot``, ``used`` (times its block came before), ``row_id``, and
    ``first_word`` and ``end_word``, counted in the document from 0. Documents without words aren't in
    the mix. A null source is a source of its own. Every run gives the same mix.
    """
    sized = numbered(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                 F.xxhash64("text").alias("text_hash")))
    targets = mix_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    length = F.least(F.lit(block_words), F.greatest(F.lit(1), F.floor(F.least("source_size", "target") / BLOCKS))).cast("long")
    sources = (targets.withColumn("block_words", length)
               .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
               .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
                   F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long")))
    documents = sized.alias("d").join(
        sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
            "d.*", "source_no", "source_size", "target", "block_words")

    # Rows without a doc_id are spread by their text.
    order = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_hash")), F.lit(_SEED))
    placed = running_start(documents.where("size > 0").select("row_id", "doc_id", "source_no", "size", "text_hash", "block_words"),
                           "source_no", "size", order, "start")
    block_start = F.col("block") * F.col("block_words")
    pieces = (placed.withColumn("block", F.explode(F.expr("sequence(start div block_words, (start + size - 1) div block_words)")))
              .select("row_id", "source_no", "block",
                      F.greatest(block_start - F.col("start"), F.lit(0)).alias("first_word"),
                      F.least(block_start + F.col("block_words") - F.col("start"), "size").alias("end_word"),
                      (F.col("start") <= block_start).alias("_opens")))
    blocks = running_start(
        pieces.where("_opens").select("row_id", "source_no", "block", F.lit(1).alias("_one")),
        "source_no", "_one", F.xxhash64("source_no", "block", F.lit(_SEED)), "index").select("source_no", "block", "index")
    # A source's slots are made in chunks, so that no task makes them all.
    slots = (sources.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS))
             .where("slots > 0")
             .withColumn("_chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {_CHUNK})")))
             .repartition("source_no", "_chunk")
             .withColumn("slot", F.explode(F.expr(
                 f"sequence(_chunk * {_CHUNK}, least((_chunk + 1) * {_CHUNK}, slots) - 1)")))
             .select("source_no", "slot", (F.col("slot") % F.col("blocks")).alias("index"),
                     F.expr("slot div blocks").alias("used"),
                     F.pmod(F.xxhash64("source_no", "slot", F.lit(_SEED)), "shards").alias("shard")))
    # Spark takes the slots for as few rows as the sources they come from, and would broadcast them.
    mix = (slots.hint("merge").join(blocks, ["source_no", "index"]).hint("merge")
           .join(pieces.drop("_opens"), ["source_no", "block"])
           .select("shard", "source_no", "slot", "used", "row_id", "first_word", "end_word"))
    return documents.drop("block_words"), mix


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``taken`` to the first result of ``mix_sources``: the words that the mix
    takes from a document, counting repeats."""
    taken = mix.groupBy("row_id").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return (documents.join(taken, "row_id", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def mixed_documents(docs: DataFrame, *, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with a row for each document and
    each time over that the mix uses it.

    ``text`` has the parts of the document that were drawn, in their order, with the white space
    behind each word as it was; ``n_chars`` is its length. Rows that share ``doc_id``,
    ``source`` and text are taken for copies of one document.
    """
    documents, mix = mix_sources(docs, block_words=block_words)
    piece = F.struct(F.col("first_word").cast("int").alias("first"), F.col("end_word").cast("int").alias("end"))
    drawn = (mix.groupBy("row_id", "used").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
             .join(documents.select("row_id", "doc_id", "source", "size", "text_hash"), "row_id"))
    whole = (docs.withColumns({"_size": count_words(F.col("text")), "_hash": F.xxhash64("text")}).where("_size > 0")
             .dropDuplicates(["doc_id", "source", "_size", "_hash"]))
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    text = F.transform(F.array(words), lambda all_words: F.array_join(F.transform(
        "_pieces", lambda p: F.array_join(F.slice(all_words, p["first"] + 1, p["end"] - p["first"]), "")), ""))[0]
    same = [whole["doc_id"].eqNullSafe(drawn["doc_id"]), whole["source"].eqNullSafe(drawn["source"]),
            whole["_size"] == drawn["size"], whole["_hash"] == drawn["text_hash"]]
    return (whole.join(drawn.select("doc_id", "source", "size", "text_hash", "_pieces"), same)
            .select(*[whole[c] for c in docs.columns], "_pieces")
            .withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))
