"""Jobs over a folder with the tables documents, labels, pages, benchmark and embeddings.

Each takes (spark, folder) and returns a DataFrame over every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontaminate, fingerprint, language, licenses, mixing, neardup, phrases, secrets, toxicity, urls, whitening

TOKENIZER_FILE = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A fixed share of documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return neardup.near_duplicates(_read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth is held out from learning."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels").filter(_fold(5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint.compare_with_edit(_read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_report(_read(spark, folder, "documents"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    pages = _read(spark, folder, "pages")
    return urls.judge(pages, urls.labelled_pages(pages, _read(spark, folder, "labels")))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.token_digests(_read(spark, folder, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    docs = _read(spark, folder, "documents")
    return secrets.scan_secrets(docs, secrets.fit(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs = _read(spark, folder, "documents")
    return language.identify(docs, docs.filter(_fold(4) != 2).select("text", "lang")).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector and component, for the 16 components of largest variance."""
    found = whitening.whiten(_read(spark, folder, "embeddings").select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source; in code point order, NULL last, sources weigh 1, 2, 3, 1, ..."""
    weigh = lambda sources: {s: i % 3 + 1 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    return mixing.mix(_read(spark, folder, "documents"), weigh)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.collocations(_read(spark, folder, "documents"))
