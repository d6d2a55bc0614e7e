"""The stages one after another on a small corpus, with rows made up for odd cases."""

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "en", None, 0), (10**6 + 2, "12 34", "en", "src1", 5)],
                                docs.schema)
    docs, sizes = docs.unionByName(odd), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        sizes.append(out.count())
        docs = out
    identified, cleaned, distinct, mixed = sizes
    assert identified == 1000 == cleaned and 800 < distinct < 1000 and mixed > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_empty_tables(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
