"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_only_drop_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        docs = kept
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_every_stage(spark, tmp_path):
    """Null and repeated ids, and columns with names that the stages use themselves."""
    prose = lambda k: " ".join(f"Word{(k * 37 + i * i) % 997} of the text number {k}." for i in range(80))
    rows = [(k, prose(k), "kept", "found", 7) for k in range(30)] + [(30, "Write to ann.example@mail.example today.", "", "", 0)] * 2
    rows += [(None, "Or to bob.example@mail.example.", None, None, None), (None, None, None, None, None), (40, prose(3), "", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string, found_text string, key long")
    spark.createDataFrame([(k, k % 2, 0) for k in range(20)], "doc_id long, quality int, toxic int").where("quality = 1").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-odd")
        assert out.dtypes == docs.dtypes and out.where("doc_id is null").count() == 2 and out.where("doc_id = 30").count() == 2, name
        assert out.count() == len(rows) - (name in ("exact dedup", "near dedup")), name
    assert out.where(F.col("text").contains("@")).count() == 0 and out.where("text is null").count() == 1


def test_empty_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    none.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
