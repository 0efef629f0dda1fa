"""The corpus pipeline from the smallest tables to token ids."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    final = corpus_pipeline.run(spark, folder)
    assert final.where("round_trip").count() == final.count() == docs.count()


def test_own_columns_stay_as_they_are(spark, data_root):
    """Columns named like those that the stages work with come back unchanged."""
    folder = os.path.join(data_root, "sf0.001")
    own = ["score", "predicted", "leaks", "leak_items", "leak_cosine", "spans", "a.b", "own_1"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert left.where(" or ".join(f"`{name}` != concat('{name}', doc_id)" for name in own)).isEmpty()
