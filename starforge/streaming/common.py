"""Building blocks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``source`` (a folder or a glob), oldest
    first, optionally at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    return query


def batch_log(output: str):
    """``foreachBatch`` function storing every micro-batch under ``output/batch_id=N``.

    A replayed batch overwrites its own folder, so a restart never duplicates rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return write


def read_log(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``batch_log`` (empty when nothing was written)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a completed copy exists; read it back.

    Streaming jobs stage their static inputs so that every micro-batch reads files
    instead of recomputing the inputs, and a restart reuses the same copy.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
