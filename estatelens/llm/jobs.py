"""Runnable jobs over the tables of a text corpus.

Each job takes the session and the folder that holds ``<table>.parquet``, applies
one operator to a whole table and returns its result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    alignment,
    bpe,
    fingerprints,
    jaccard,
    licenses,
    lm_score,
    mixing,
    quality,
    sharding,
    top_scores,
    toxicity,
    url_filter,
)

#: The rules that ``judge_urls`` applies: host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranks_file(folder: str | None = None) -> str:
    """The token ranks for many languages."""
    return tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both tell if anything changed."""
    codec = bpe.TextCodec(spark, ranks_file())
    encoded = (_table(spark, tables_dir, "documents")
               .select("doc_id", codec.encode_and_decode(F.col("text")).alias("both")).select("doc_id", "both.*"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def score_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those that were labelled as good."""
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return lm_score.score_documents(docs.select("doc_id", "text"), docs.join(good, "doc_id", "left_semi")).drop("text")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit to train on, by the quality rules."""
    docs = _table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.learn_references(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic. A third of the documents, by a checksum of
    their id, gives no labels to the classifier and can tell how well it does."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = _table(spark, tables_dir, "labels").where(third != 1).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return (docs.select("doc_id", (third == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many it is linked with."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"), count_links=True)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    documents, mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixing.words_taken(documents, mix).select("doc_id", "size", "source_size", "target", "taken")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.label_documents(*licenses.scan_licenses(_table(spark, tables_dir, "documents"))).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, each with its rows numbered."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shard_maps/{uuid.uuid4().hex}"
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), folder).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one, in steps of 1/256."""
    def step(x):
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(256 * x))

    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", step).alias("vector"))
    return top_scores.top_scores(vectors, F.col("vec_id") % 50 == 0)


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer fit together in each document."""
    return alignment.align_tokenizers(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    ).withColumnRenamed("groups", "groups_sha256")
