"""Document fingerprints that tell what changed between versions.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs: the digest of
each is XORed into three cells. Subtracting the sketches of two versions leaves
the digests that only one of them has. Peeling recovers those: a cell that holds just one
digest gives it away, and taking that out of its other cells uncovers more. If digests
are left at the end, a larger sketch is tried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage
from estatelens.operators.sequences import with_previous

#: A paragraph is a line. Its beginning and its rest have digests of their own, so that a
#: text of few lines isn't wholly new after an edit.
PARAGRAPH = r"(?<![^\n])[^\n]{1,32}|[^\n]+"
#: Cells in each of the three parts of a stored fingerprint.
CELLS = 8
#: Peeling ends sooner in all but rare cases; a larger sketch follows those.
_PEELINGS = 16
#: Larger sketches follow until nothing is left to take apart, long before this many.
_TRIES = 24
#: Up to this many rows of three numbers are broadcast; more are shuffled.
BROADCAST_ROWS = 1_000_000


def _none() -> Column:
    return F.array().cast("array<bigint>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its places in ``use``."""
    return F.transform(F.array(value), use)[0]


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs; none for null."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _dealt(digests: Column) -> Column:
    """Each digest with its check and its cell in each part of a sketch."""
    return F.transform(digests, lambda d: F.struct(
        d.alias("digest"), F.xxhash64(d).alias("check"),
        *[F.pmod(F.xxhash64(d, F.lit(k)), F.lit(CELLS)).cast("int").alias(f"p{k}") for k in range(3)]))


def _xor(cell: Column, other: Column) -> Column:
    return F.struct(cell["digest"].bitwiseXOR(other["digest"]).alias("digest"),
                    cell["check"].bitwiseXOR(other["check"]).alias("check"))


def _sketch(dealt: Column) -> Column:
    """Three parts of CELLS cells, one after another."""
    empty = F.struct(F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"))

    def part(k: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: F.aggregate(
            F.filter(dealt, lambda d: d[f"p{k}"] == i), empty, _xor))
    return F.concat(*[part(k) for k in range(3)])


def _peel(sketch: Column) -> Column:
    """The digests that a sketch holds; null if it can't be taken apart."""
    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["sketch"], lambda c: (c["digest"] != 0) & (c["check"] == F.xxhash64(c["digest"])))

        def without(found: Column) -> Column:
            def left(cell: Column, at: Column) -> Column:
                here = F.filter(found, lambda d: (d["p0"] == at) | (d["p1"] + CELLS == at) | (d["p2"] + 2 * CELLS == at))
                return F.aggregate(here, cell, _xor)
            return F.struct(F.transform(state["sketch"], left).alias("sketch"),
                            F.concat(state["found"], F.transform(found, lambda d: d["digest"])).alias("found"), F.lit(False).alias("stuck"))
        stuck = F.struct(state["sketch"].alias("sketch"), state["found"].alias("found"), F.lit(True).alias("stuck"))
        return F.when(state["stuck"], state).otherwise(
            _let(_dealt(F.array_distinct(F.transform(alone, lambda c: c["digest"]))),
                 lambda found: F.when(F.size(found) == 0, stuck).otherwise(without(found))))

    start = F.struct(sketch.alias("sketch"), _none().alias("found"), F.lit(False).alias("stuck"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELINGS)), start, step,
        lambda end: F.when(~F.exists(end["sketch"], lambda c: (c["digest"] != 0) | (c["check"] != 0)), end["found"]))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """The paragraph digests that only one of two texts has, recovered from the difference of
    their sketches. Takes what ``paragraphs`` gives.

    Where a sketch can't be taken apart, the next try has four times as many cells: the
    digests are dealt over four sketches. So a try costs no more for a
    long text than its number of paragraphs, and only what failed is tried again."""
    def attempt(state: Column, number: Column) -> Column:
        tried = F.transform(state["left"], lambda pair: F.struct(
            _peel(F.zip_with(_sketch(pair["one"]), _sketch(pair["other"]), _xor)).alias("apart"), pair.alias("pair")))

        def quarter(digests: Column, k: Column) -> Column:
            return F.filter(digests, lambda d: F.pmod(F.xxhash64(d["digest"], number), F.lit(4)) == k)

        def split(failed: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.struct(
                quarter(failed["pair"]["one"], k).alias("one"), quarter(failed["pair"]["other"], k).alias("other")))

        return _let(tried, lambda tried: F.struct(
            F.concat(state["apart"], F.flatten(F.filter(tried["apart"], lambda found: found.isNotNull()))).alias("apart"),
            F.flatten(F.transform(F.filter(tried, lambda t: t["apart"].isNull()), split)).alias("left")))

    start = F.struct(_none().alias("apart"), F.array(F.struct(_dealt(one).alias("one"), _dealt(other).alias("other"))).alias("left"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TRIES)), start, attempt, lambda end: end["apart"])


def likeness(one: Column, other: Column) -> Column:
    """1 less the share of paragraph digests that only one of two texts has; 1 for two
    texts without any. Takes what ``paragraphs`` gives."""
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(changed_paragraphs(one, other)) / total)


def fingerprint(digests: Column) -> Column:
    """The stored form of a sketch: its cells in hexadecimal. Equal texts have equal ones."""
    def digits(n: Column) -> Column:
        return F.lpad(F.lower(F.hex(n)), 16, "0")
    return F.array_join(_let(_dealt(digests), lambda dealt: F.transform(
        _sketch(dealt), lambda c: F.concat(digits(c["digest"]), digits(c["check"])))), "")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it, and the next document.

    In the edited version the last half of the text (rounded down) gives way to as much
    of the beginning of the document with the next ``doc_id``, or all of it; after
    the last comes the first. Returns ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text is empty. Where
    rows share a ``doc_id``, the document before is followed by the one with the
    least text. Rows without a ``doc_id`` have no place in that order: they get a fingerprint of
    their own, and null for what needs an edited or next text.
    """
    unplaced = docs.where("doc_id is null").select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        fingerprint(paragraphs(F.col("text"))).alias("fingerprint"))
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2)
    ids = cut_lineage(texts.groupBy("doc_id").agg(F.max(half).alias("half")).withColumn("all", F.lit(0)))
    last = ids.agg(F.max("doc_id").alias("doc_id"), F.max_by("half", "doc_id").alias("half")).first()
    order = cut_lineage(
        with_previous(ids, ["all"], [F.col("doc_id")], ["doc_id", "half"])
        .select("doc_id", F.coalesce("prev_doc_id", F.lit(last["doc_id"]).cast("long")).alias("before"),
                F.coalesce("prev_half", F.lit(last["half"]).cast("long")).alias("wanted")))
    if order.count() <= BROADCAST_ROWS:
        order = F.broadcast(order)
    # Of each text, only what the edited versions take from it is shuffled.
    kept = (texts.join(order.select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id")), "doc_id")
            .select("doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), half.alias("half"),
                    F.left("text", F.char_length("text") - half).alias("head"), paragraphs(F.col("text")).alias("own")))
    following = (texts.join(order.select("doc_id", "wanted"), "doc_id")
                 .select(F.col("doc_id").alias("next_id"), F.struct(
                     F.left("text", F.col("wanted")).alias("text"), paragraphs(F.col("text")).alias("digests")).alias("next"))
                 .groupBy("next_id").agg(F.min("next").alias("next")))
    placed = (kept.join(following, "next_id")
            .withColumn("edited", F.concat("head", F.left("next.text", F.col("half"))))
            .withColumn("new", paragraphs(F.col("edited")))
            .select("doc_id", "n_chars", "edited", fingerprint(F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("new")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("new")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next.digests")).alias("near_next")))
    return placed.unionByName(unplaced, allowMissingColumns=True)
