"""From raw documents to training tokens, in four stages.

Each stage takes the documents that the one before it kept and is stored before
the next begins, so a failed run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm import jaccard, mixture, pieces, quality
from barrelhouse.llm.storage import read_table, ship_package, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    ship_package(spark)
    labels = read_table(spark, sf_dir, "labels").where(~quality.is_held_out())
    return quality.good_documents(docs, quality.fit_quality_model(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return jaccard.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    ship_package(spark)
    return mixture.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    ship_package(spark)
    return pieces.encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
