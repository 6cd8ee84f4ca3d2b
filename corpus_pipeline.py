"""From raw documents to token ids: every stage is written to shared storage and
works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import bpe, decontaminate, neardup, secrets, toxicity
from touchline.llm.jobs import tokenizer_path
from touchline.session import scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return neardup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.redact_secrets(docs, secrets.fit(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents of `folder`."""
    scratch = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    return docs
