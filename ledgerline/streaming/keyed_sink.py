"""Restartable keyed stream sinks.

Each micro-batch is transformed with the batch job's own rules and written to its own
``batch_id=<n>`` partition of the sink with partition overwrite.  Spark logs a batch's
offsets before running it, so after a stop the same batch id is replayed with the
same input and simply rewrites its own partition: no row is lost or written twice.
The maintained table is the latest row per key over all batch partitions, computed
with a partial (map-side) aggregate when it is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.tables import latest_per_key
from ..session import ship_package
from ..sources.tables import path_exists

BatchFn = Callable[[DataFrame], dict[str, DataFrame]]


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table (a folder of files, or one file) as a stream of arriving files."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def start_keyed_stream(stream: DataFrame, batch_fn: BatchFn, sink_dir: str, checkpoint_dir: str,
                       available_now: bool = True, once: bool = False) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch; each named output goes to ``sink_dir/<name>``."""
    ship_package(stream.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for name, out in batch_fn(batch).items():
            (
                out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(os.path.join(sink_dir, name))
            )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, batch_fn: BatchFn, sink_dir: str, checkpoint_dir: str) -> None:
    """Consume everything available now, then stop."""
    q = start_keyed_stream(stream, batch_fn, sink_dir, checkpoint_dir, available_now=True)
    q.awaitTermination()


def sink_schema(spark: SparkSession, batch_fn: BatchFn, source_schema: T.StructType, name: str) -> T.StructType:
    """The schema ``batch_fn`` writes for output ``name`` (plus ``batch_id``), from an empty input."""
    out = batch_fn(spark.createDataFrame([], source_schema))[name]
    return T.StructType(out.schema.fields + [T.StructField("batch_id", T.LongType())])


def _read_sink(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        if not path_exists(spark, path):
            raise FileNotFoundError(path)
        return spark.read.parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_keyed(spark: SparkSession, sink_dir: str, name: str, keys: Sequence[str],
               order_by: Sequence[Column | str], columns: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The maintained table: one row per key, greatest by ``order_by`` over all batches.

    Pass the sink ``schema`` (see :func:`sink_schema`) so a sink that has received no
    rows yet reads as an empty table.
    """
    rows = _read_sink(spark, os.path.join(sink_dir, name), schema)
    return latest_per_key(rows, keys, order_by).select(*columns)


def read_all(spark: SparkSession, sink_dir: str, name: str, columns: Sequence[str],
             schema: T.StructType | None = None) -> DataFrame:
    return _read_sink(spark, os.path.join(sink_dir, name), schema).select(*columns)
