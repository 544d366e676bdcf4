"""Byte-level BPE encoding and decoding.

Token sequences under concatenation are a monoid, so a text can be encoded as a tree:
its two halves are encoded apart and joined. At the join only tokens near the seam
can change. A window of tokens around it is encoded anew and grows until its outer
tokens come out as they were: a sequence is the encoding of its bytes exactly if each
pair of neighbours is the encoding of its own bytes, and then every pair inside the
window, across its edges and outside it is. Decoding needs no repair at the seams: bytes are
concatenated.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: Matches of this pattern are encoded apart: contractions, and runs of letters, of
#: digits, of other signs and of white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encodings that a codec remembers, of matches and of their parts.
_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 64


class _Known(dict):
    """Ids of the matches met so far; others are encoded when they are looked up."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode

    def __missing__(self, match: str) -> tuple[int, ...]:
        ids = self.encode(match)
        if len(match) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[match] = ids
        return ids


class Codec:
    """Encodes and decodes by ranks: the lines of a ``.tiktoken`` file, each a token in
    base64 and its rank, which is also its id."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.known = _Known(lambda match: self._match(match.encode()))
        self.parts: dict[bytes, tuple[int, ...]] = {}

    def encode(self, text: str) -> array:
        """The ids of a text, without special tokens."""
        return array("i", [*chain.from_iterable(map(self.known.__getitem__, self.split.findall(text)))])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _remember(self, data: bytes, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(data) <= _LONGEST_REMEMBERED:
            if len(self.parts) >= _REMEMBERED:
                self.parts.clear()
            self.parts[data] = ids
        return ids

    def _match(self, data: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(data)
        return self._tree(data) if whole is None else (whole,)

    def _tree(self, data: bytes) -> tuple[int, ...]:
        """Encode the halves, then join them."""
        if len(data) == 1:
            return (self.ranks[data],)
        ids = self.parts.get(data)
        if ids is None:
            half = len(data) // 2
            ids = self._remember(data, self._join(self._tree(data[:half]), self._tree(data[half:])))
        return ids

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        before = after = 1
        while True:
            data = self.decode(left[-before:] + right[:after])
            window = self.parts.get(data) or self._remember(data, self._merge(data))
            left_holds = before >= len(left) or window[0] == left[-before]
            right_holds = after >= len(right) or window[-1] == right[after - 1]
            if left_holds and right_holds:
                return left[:max(0, len(left) - before)] + window + right[after:]
            before *= 1 if left_holds else 2
            after *= 1 if right_holds else 2

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, the first of equals, until none is left."""
        never = 1 << 40
        rank_of = self.ranks.get
        cuts = list(range(len(data) + 1))
        ranks = [rank_of(data[a:a + 2], never) for a in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            del cuts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(data[cuts[at]:cuts[at + 2]], never)
            if at:
                ranks[at - 1] = rank_of(data[cuts[at - 1]:cuts[at + 1]], never)
        return tuple([self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)])


def _texts(texts: pa.Array) -> Iterator[str]:
    """One text at a time; an empty one for null."""
    return (text.as_py() or "" for text in texts)


def _id_lists(encoded: Iterable[array]) -> pa.Array:
    values, offsets = array("i"), array("i", [0])
    for ids in encoded:
        values.extend(ids)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


class TextCodec:
    """Encodes and decodes columns. ``ranks_path`` is read here and sent to the executors."""

    def __init__(self, spark: SparkSession, ranks_path: str, split: str = SPLIT):
        with open(ranks_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        # Each task has a codec of its own, so that nothing stays in memory after it.
        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(ranks.value, split)
            for texts in batches:
                yield _id_lists(map(codec.encode, _texts(texts)))

        def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(ranks.value, split)
            for lists in batches:
                yield pa.array([ids if ids is None else codec.decode(ids) for ids in lists.to_pylist()], pa.binary())

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(ranks.value, split)
            for texts in batches:
                decoded: list[bytes] = []

                def encoded(texts: pa.Array = texts, decoded: list[bytes] = decoded) -> Iterator[array]:
                    for text in _texts(texts):
                        ids = codec.encode(text)
                        decoded.append(codec.decode(ids))
                        yield ids

                ids = _id_lists(encoded())
                yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], ["ids", "decoded"])

        ids_type = ArrayType(IntegerType())
        self._encode, self._decode = F.arrow_udf(ids_of, ids_type), F.arrow_udf(bytes_of, BinaryType())
        self._round_trip = F.arrow_udf(round_trip, StructType(
            [StructField("ids", ids_type), StructField("decoded", BinaryType())]))

    def encode(self, text: Column) -> Column:
        """Ids of a text as an array; an empty one for a null or empty text."""
        return self._encode(text)

    def encode_and_decode(self, text: Column) -> Column:
        """``ids`` of a text and what they decode to, for callers that check or store both."""
        return self._round_trip(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for; null for null. Bytes, as a cut sequence may end inside a character."""
        return self._decode(ids)
