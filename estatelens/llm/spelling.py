"""Spelling variants: words of a corpus that differ by one letter.

A sorted list of words is a tree: neighbours that share a beginning share the rows of the
edit matrix up to there. The search goes down this tree with three cells of each row, which
is all that one edit can reach, keeps one row for each range of words with the same
beginning, and leaves a range out once all its cells are over one edit.

One edit leaves the first or the second half of a word as it was. So words are listed by
each half, and a list holds only those that can be near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text import lower_ascii
from estatelens.operators.lineage import cut_lineage

#: A word: a run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Words of one list that a task holds at once; larger lists are split.
LIST_SIZE = 50_000
#: Words that are gathered before the lists among them are searched.
_GATHERED = 100_000
_FAR = 2


def count_words(docs: DataFrame, least_length: int = 7, least_times: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the ``text`` of ``docs``. Only A-Z are lower-cased."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Each spelling is lower-cased once, not each occurrence.
    spelt = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (spelt.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_times))


def near_words(words: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct, non-null ``word`` of two letters or more, and ``n``. Returns each pair in
    both directions: ``word``, ``near`` and ``near_n``."""
    # The shorter word of a pair has as many letters as one of the two, so each word is
    # listed for its own length and for the length below.
    length = F.length("word")
    listed = (words.withColumn("m", F.explode(F.array(length, length - 1))).where("m > 1")
              .withColumn("half", (F.col("m") / 2).cast("int"))
              .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))))
    # The half that stays as it was comes first: words listed by their end are read backwards.
    listed = listed.select("m", "side", F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word")).alias("read"), "n",
                           F.when(F.col("side") == 0, F.col("half")).otherwise(F.col("m") - F.col("half")).alias("kept"))
    listed = listed.withColumn("start", F.expr("left(read, kept)"))
    key = ["m", "side", "start"]
    sizes = listed.groupBy(*key).count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / list_size).cast("int"))
    # Each part of a list is searched for the words of each part.
    own, parts = F.col("own"), F.col("parts")
    both = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.array(
        F.struct((own * parts + other).alias("part"), F.lit(True).alias("asks"), (own == other).alias("listed")),
        F.struct((other * parts + own).alias("part"), (own == other).alias("asks"), F.lit(True).alias("listed"))))
    dealt = (listed.join(sizes.drop("count"), key)
             .withColumn("own", F.pmod(F.xxhash64("read"), parts).cast("int"))
             .withColumn("role", F.explode(F.array_distinct(F.flatten(both))))
             .select(*key, "role.*", "read", "n"))
    return (dealt.repartition(*key, "part").sortWithinPartitions("m", "side", "part", "read")
            .select("m", "side", "part", "read", "n", "asks", "listed")
            .mapInArrow(_search_lists, "word string, near string, near_n long"))


def group_spellings(words: DataFrame, list_size: int = LIST_SIZE, times_more: int = 10) -> DataFrame:
    """Trace each word to the spelling that it most likely stands for.

    ``words`` has ``word`` and ``n``, each word once. Adds ``n_near`` (how many words are one letter
    away), ``form`` (the commonest of them, the first in code-point order among equals, if it is at
    least ``times_more`` times as common as the word; else null), ``form_n``, and ``root``: where the
    forms of forms lead to, or the word itself. Null words are left out. Other columns are left out.
    """
    words = cut_lineage(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, list_size).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("more", -F.col("best.less") >= times_more * F.col("n"))
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("more"), F.col("best.near")).alias("form"),
                                     F.when(F.col("more"), -F.col("best.less")).alias("form_n")))
    roots = _follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _follow(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root is a word with a root of its own. Each round doubles the
    length of the way; forms grow by a factor, so the longest way grows with the logarithm of ``n``."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = cut_lineage(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole lists: rows come sorted by list and word."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if len(held) >= _GATHERED:
            last = _last_list(held)
            yield from _near(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield from _near(held)


def _start(m: int, side: int) -> int:
    """How many letters the words of a list have in common."""
    return m - m // 2 if side else m // 2


def _last_list(rows: pa.Table) -> int:
    """Where the last list begins, which may go on in the next batch."""
    last = rows.slice(len(rows) - 1).to_pylist()[0]
    same = last["read"][:_start(last["m"], last["side"])]
    here = pa.compute.starts_with(rows["read"], same)
    for name in ("m", "side", "part"):
        here = pa.compute.and_(here, pa.compute.equal(rows[name], last[name]))
    return int(np.argmax(here.to_numpy()))


def _near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    kinds = np.stack([rows[c].to_numpy() for c in ("m", "side", "part")])
    cuts = [0, *(np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1).tolist(), len(rows)] if len(rows) else [0]
    for first, end in zip(cuts, cuts[1:], strict=False):
        m, side = int(kinds[0, first]), int(kinds[1, first])
        some = rows.slice(first, end - first)
        read, n = some["read"].to_pylist(), some["n"].to_numpy()
        asked, near = search_sorted(read, some["asks"].to_numpy(), some["listed"].to_numpy(), m, side)
        words = pa.array([w[::-1] for w in read] if side else read)
        if len(asked):
            yield pa.RecordBatch.from_arrays([words.take(pa.array(asked)), words.take(pa.array(near)), pa.array(n[near])],
                                             ["word", "near", "near_n"])


def search_sorted(words: list[str], asking: np.ndarray, listed: np.ndarray, m: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` whose words are one edit apart, an ``asking`` and a ``listed`` one.

    ``words`` are sorted and have ``m`` or ``m + 1`` letters. Pairs count only if the shorter one has ``m``
    letters, both begin alike for as long as their list does, and, with ``side`` 1, the list by the other
    half doesn't have them too."""
    letters = np.zeros((len(words), m + 3), np.uint32)  # no letter is 0
    sizes = np.array([*map(len, words)])
    letters[np.arange(m + 3) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    start = _start(m, side)
    other = letters[:, :m + 1] != np.roll(letters[:, :m + 1], 1, axis=0)
    other[0] = True
    fresh = np.where(other.any(1), other.argmax(1), m + 1)  # letters in common with the word before

    # One state for each asking word and range of words that share ``depth`` letters.
    asks = np.flatnonzero(asking)
    first = np.flatnonzero(fresh < start)
    low = first[np.searchsorted(first, asks, "right") - 1]
    high = np.append(first, len(words))[np.searchsorted(first, asks, "right")]
    # Cells for depth - 1, depth and depth + 1 letters of the asking word, after its own first letters.
    row = np.tile(np.array([1, 0, 1], np.int8), (len(asks), 1))
    found = []
    for depth in range(start, m + 2):
        ended = sizes[low] == depth  # a word that ends here comes first in its range
        cell = sizes[asks] - depth + 1
        hit = ended & (cell >= 0) & (cell < 3)
        hit[hit] = row[hit, cell[hit]] == 1
        found.append((asks[hit], low[hit]))
        low = low + ended
        open_ = low < high
        asks, low, high, row = asks[open_], low[open_], high[open_], row[open_]
        if not len(asks) or depth > m:
            break
        # Ranges of the words that share one more letter.
        begins = np.flatnonzero(fresh <= depth)
        one, end = np.searchsorted(begins, low), np.searchsorted(begins, high)
        count = end - one
        state = np.repeat(np.arange(len(asks)), count)
        at = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count) + one[state]
        limits = np.append(begins, len(words))
        asks, row, high = asks[state], row[state], np.minimum(limits[at + 1], high[state])
        low = begins[at]
        letter = letters[low, depth]
        new = np.full_like(row, _FAR)
        for k in range(3):
            place = depth + k - 1  # the letter of the asking word before this cell
            if place >= 0:
                new[:, k] = row[:, k] + (letters[asks, place] != letter)
            if k < 2:
                new[:, k] = np.minimum(new[:, k], row[:, k + 1] + 1)
            if k:
                new[:, k] = np.minimum(new[:, k], new[:, k - 1] + 1)
        new = np.minimum(new, _FAR)
        near = new.min(1) < _FAR
        asks, low, high, row = asks[near], low[near], high[near], new[near]
    asks, near = (np.concatenate(x) for x in zip(*found, strict=True))
    right = listed[near] & (np.minimum(sizes[asks], sizes[near]) == m)
    if side:  # read backwards: compare the ends, which are the words' beginnings
        half = m // 2
        at = np.arange(1, half + 1)
        right &= (letters[asks[:, None], sizes[asks, None] - at] != letters[near[:, None], sizes[near, None] - at]).any(1)
    return asks[right], near[right]
