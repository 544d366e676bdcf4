"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before kept and the folder of
the corpus tables. All but the last return documents with the same columns. A
document has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import bpe, jaccard, mixing, quality, toxicity
from estatelens.llm.jobs import ranks_file


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    judged = quality.judge_quality(docs, quality.learn_references(docs))
    return judged.where("kept").select(*docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, by a classifier fitted on the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return docs.where(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use the sources in proportion to their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    codec = bpe.TextCodec(spark, ranks_file())
    return (docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each result is written under the warehouse folder, in a new folder for each run,
    and read again for the next stage."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/{number}_{stage.__name__}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
