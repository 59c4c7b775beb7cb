"""Every stage on the odd tables: columns, repeats and empty input."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from stockpilot.llm.stored import stored


def test_stages_pass_documents_on(spark, odd, tokenizers):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name in ("toxicity", "score", "_row", "component_id", "mix_tokens", "mix_place", "others", "none"):
        docs = docs.withColumn(name, F.col("doc_id"))  # names that stages use themselves
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, odd), "stage-test")
        if stage is not corpus_pipeline.write_tokens:
            assert result.columns == docs.columns
            assert result.select("doc_id").subtract(docs.select("doc_id")).count() == 0, name
            assert result.where("doc_id <> score or doc_id <> _row or doc_id <> mix_tokens or doc_id <> others").count() == 0
            assert result.count() > 0.5 * docs.count(), name
            docs = result
    assert result.count() == docs.count()


def test_stages_take_an_empty_table(spark, odd, tokenizers):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (3, text), (3, text), (3, f"{text} more"), (None, text), (None, "a b c d e f g"), (None, "a b c d e f g"), (8, "p q r s t u"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 3, 8, 9, 9]
    twice = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs).where("text <> ''"), str(tmp_path))
    assert twice.count() == 3
