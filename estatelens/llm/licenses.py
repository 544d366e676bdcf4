"""Licence notices in texts.

An exact set-similarity join: a text is cut into overlapping blocks of words, and a
block meets a licence template when it holds enough of the template's distinct
words. Words are ordered from rare to frequent over all documents. A block that
meets the threshold must hold one of the template's rarest words (its prefix), so
only those are joined; the number of words in the block and the place of the shared
word in the order rule out most pairs before the words themselves are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.rows import numbered
from estatelens.llm.text import lower_ascii

#: Lower-case letters and digits, and anything outside ASCII.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words must stand one after another, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that count when a block holds most of their words, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution license": "cc-by",
    "released into the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}

#: The part of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9
#: Blocks start this many words apart.
STRIDE = 32


def scan_licenses(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> tuple[DataFrame, DataFrame]:
    """Find every block that meets a template; returns the documents and the matches.

    The first result has ``row_id``, ``doc_id`` and ``n_words`` for each row of
    ``docs``. The second has a row for each document, block and template met:
    ``row_id``, ``block``, ``label``, ``exact`` (a phrase rather than a notice),
    ``score`` (the part of the template's words found) and ``starts``, the places
    where a phrase begins, counted in words from 0; each place is in one row only.
    A null text has no words. Repeated rows are scanned one by one.
    """
    spark = docs.sparkSession
    templates = [(text.split(), label, exact) for table, exact in ((phrases, True), (notices, False))
                 for text, label in table.items()]
    reach = STRIDE + max(len(words) for words, _, _ in templates) - 1
    if reach > 2 * STRIDE:
        raise ValueError(f"a template may have {STRIDE + 1} words at most")
    vocabulary = sorted({w for words, _, _ in templates for w in words})

    words = docs.select("doc_id", F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(TOKEN), F.lit(0)).alias("words"))
    counts = {r["word"]: r["count"] for r in (
        words.select(F.explode(F.filter("words", lambda w: w.isin(vocabulary))).alias("word"))
        .groupBy("word").count().collect())}  # at most a row for each word of the templates

    def rank(word: str) -> tuple[int, str]:
        return counts.get(word, 0), word

    rows = []
    for parts, label, exact in templates:
        ordered = sorted(set(parts), key=rank)
        needed = len(ordered) if exact else math.ceil(containment * len(ordered))
        rows += [(word, place, ordered, needed, parts, label, exact)
                 for place, word in enumerate(ordered[:len(ordered) - needed + 1])]
    index = spark.createDataFrame(
        rows, "word string, place int, ordered array<string>, needed int, parts array<string>, label string, exact boolean")
    prefix = sorted({r[0] for r in rows})

    scanned = numbered(words.select("doc_id", F.size("words").cast("long").alias("n_words"),
                                    _blocks(F.col("words"), prefix, reach).alias("blocks")))
    met = (scanned.select("row_id", F.explode("blocks").alias("b"))
           .select("row_id", "b.block", "b.words")
           .withColumn("distinct", F.array_distinct("words"))
           .withColumn("word", F.explode(F.array_intersect("distinct", F.array(*map(F.lit, prefix)))))
           .join(F.broadcast(index), "word")
           .where(F.size("distinct") >= F.col("needed"))
           # Words before the shared one are rarer; those missed so far can't be more than the template may lack.
           .where(F.size(F.array_intersect("distinct", F.slice("ordered", F.lit(1), F.col("place")))) == 0)
           .withColumn("found", F.size(F.array_intersect("distinct", "ordered")))
           .where("found >= needed")
           .withColumn("starts", F.when(F.col("exact"), _places(F.col("words"), F.col("parts"), F.col("block")))
                       .otherwise(F.array().cast("array<long>")))
           .where(~F.col("exact") | (F.size("starts") > 0))
           .select("row_id", "block", "label", "exact", (F.col("found") / F.size("ordered")).alias("score"), "starts"))
    return scanned.drop("blocks"), met


def label_documents(scanned: DataFrame, met: DataFrame) -> DataFrame:
    """One row a document: how often phrases occur, where the first and last one
    start, the labels of phrases and of all templates (sorted, comma-joined), and
    the best score, 0 without a match."""
    base = F.when(F.col("exact"), F.col("label"))
    found = met.groupBy("row_id").agg(
        F.sum(F.size("starts")).alias("n_base"), F.min(F.array_min("starts")).alias("first_word"),
        F.max(F.array_max("starts")).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("score").alias("score"))
    return scanned.join(found, "row_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _blocks(words: Column, prefix: list[str], reach: int) -> Column:
    """The blocks that hold a word of ``prefix``, each with its words. Block k starts at
    word k x STRIDE and reaches into the next one, so that no template is cut."""
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(prefix), i)), lambda i: i.isNotNull())
    numbers = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.array(
        F.greatest(F.floor((i - reach) / STRIDE) + 1, F.lit(0)), F.floor(i / STRIDE)))))
    return F.transform(numbers, lambda k: F.struct(
        k.alias("block"), F.slice(words, (k * STRIDE + 1).cast("int"), reach).alias("words")))


def _places(words: Column, parts: Column, block: Column) -> Column:
    """Where ``parts`` begins in a block, as word numbers of the text. A beginning past
    STRIDE is left to the next block."""
    begins = F.filter(F.sequence(F.lit(0), F.lit(STRIDE - 1)),
                      lambda i: F.slice(words, i + 1, F.size(parts)) == parts)
    return F.transform(begins, lambda i: block * STRIDE + i)
