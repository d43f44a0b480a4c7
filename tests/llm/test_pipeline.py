import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_run_in_turn_and_keep_the_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert docs.count() == docs.select("text").distinct().count()
    done = corpus_pipeline.run(spark, base)
    assert done.count() > 0 and done.filter(~F.col("round_trip")).count() == 0


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, data_dir):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, docs, f"{data_dir}/sf0.001")
            assert got.columns[: len(docs.columns)] == docs.columns, name
            got.collect()
