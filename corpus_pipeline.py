"""Prepare a corpus for training: filter, remove near duplicates, mask, mix, encode.

Each stage takes (spark, docs, root) and returns the documents for the next
one; root is the folder of the corpus tables. Stages are written as Parquet and
read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import mixing, pii, quality, simhash, unigram
from gridlens.llm.common import read, staged


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality.train_unheld(docs, read(spark, root, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHashes differ in at most two bits."""
    return simhash.keep_one(docs, shingle=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data masked, and their length brought up to date."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One and a half times the corpus, sources weighted 5, 2, 1 in turn."""
    return mixing.mix(docs, (5, 2, 1), share=1.5, max_repeats=2.0)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as ids of vocabulary pieces."""
    return unigram.encode_documents(docs, unigram.read_model())


STAGES = [
    ("quality", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
