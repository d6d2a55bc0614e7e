"""Staged tables leave nothing behind but their own files."""

import gc
import time

import pyarrow as pa
from pyspark.sql import functions as F

from starforge.llm.packing import WordTokenizer, token_pieces, tokenizer_path
from starforge.llm.staging import BATCH_BYTES, slices, staged


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_shuffle_files_go_when_a_table_is_staged(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = _shuffle_files(spark), spark.conf.get(key)
    table = staged(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "test-staged")
    end = time.time() + 10
    while (left := _shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(key) == setting
    assert sorted(map(tuple, table.collect())) == [(k, 100) for k in range(100)]


def test_workers_give_up_the_tokenizer_when_another_operator_runs(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(64)], "doc_id long, text string").repartition(8)
    token_pieces(docs, tokenizer_path()).collect()

    def held(batches):
        for batch in slices(batches):
            count = sum(isinstance(x, WordTokenizer) for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([count] * batch.num_rows)], ["held"])

    assert {r.held for r in docs.mapInArrow(held, "held long").collect()} == {0}


def test_staged_tables_send_long_texts_in_small_batches(spark):
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    found = [r.bytes for r in staged(texts.mapInArrow(sizes, "bytes long"), "test-batches").collect()]
    assert sum(found) >= 400 * 100_000 and max(found) < 2 * BATCH_BYTES
