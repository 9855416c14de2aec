"""All stages over the small corpus, and over the one with nulls and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_take_effect(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data).checkpoint()
        if name != "packing":
            assert out.columns == docs.columns
            assert out.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
            sizes.append(out.count())
            docs = out
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    assert docs.filter(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.")).count() == 0
    assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
