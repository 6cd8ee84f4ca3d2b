"""The whole chain over rows whose ids are missing or repeated, and over an empty table."""

import corpus_pipeline
from pyspark.sql import functions as F
from touchline.llm import neardup, toxicity


def test_rows_are_dropped_by_their_own_text(spark):
    # Texts and labels made up for the test; "vile" stands for a toxic word.
    rows = [(i, f"a {'vile' if i % 2 else 'calm'} day number {i}", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    more = spark.createDataFrame([(None, "a vile day", 0), (None, "a calm day", 0), (0, "such vile words", 0), (None, None, 0)], "doc_id long, text string, toxic int")
    kept = toxicity.drop_toxic(labelled.unionByName(more), labelled.select("doc_id", "toxic")).collect()
    assert len(kept) == 102 and not any("vile" in (r.text or "") for r in kept)


def test_one_row_of_each_group_stays(spark):
    # Texts made up for the test.
    copy = " ".join(f"w{i}" for i in range(50))
    rows = [(1, copy), (1, copy), (None, copy), (2, copy + " more"), (1, "another text"), (None, "a third text"), (None, None), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("kept"))
    kept = neardup.drop_near_duplicates(docs)
    texts = sorted((r.text or "") for r in kept.collect())
    assert kept.columns == docs.columns and len(texts) == 6 and texts[:5] == ["", "", "", "a third text", "another text"] and texts[5].startswith(copy)


def test_whole_pipeline(spark, sf001, sample, odd_docs, tmp_path):
    docs = sample(spark, "documents")
    odd = odd_docs.select(*[F.col(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]).withColumn("doc_id", F.lit(None).cast("long"))
    for name, table in (("full", docs.limit(200).unionByName(odd)), ("empty", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        for other in ("labels", "benchmark"):
            sample(spark, other).write.parquet(f"{tmp_path}/{name}/{other}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    encoded = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert encoded.columns == ["doc_id", "n_tokens", "ids"] and encoded.filter("doc_id is null").count() >= 10
    assert 100 < encoded.count() < 214 and encoded.filter("n_tokens != size(ids)").count() == 0
