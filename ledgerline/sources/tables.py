"""Table access.

Tables are parquet datasets named ``<root>/<name>.parquet``.  Reading goes through
``spark.read.parquet`` so filters and column selections reach the scan.  Writes are
versioned: a job never overwrites the table it reads; it writes the next state to a
new location and the caller promotes it.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_query(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a parameterised SELECT over named DataFrames (bound, never spliced into text)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Scan a database table or query through Spark's JDBC source, optionally in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    key = "query" if table_or_query.lstrip().lower().startswith("select") else "dbtable"
    reader = reader.option(key, table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a full table state to ``path`` (a new location) and return it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_run(df: DataFrame, path: str, run_label: str, run_col: str = "load_run") -> str:
    """Append one run's rows to a table partitioned by run.

    The run's own partition is overwritten, not added to, so repeating a run (after a
    failure or by mistake) leaves a single copy of its rows, and none if it has none.
    """
    df.write.mode("overwrite").parquet(f"{path}/{run_col}={quote(run_label, safe='')}")
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def side_output(df: DataFrame, path: str, run_label: str, run_col: str = "run") -> int:
    """Append rejected, matched or updated rows to an audit table and return how many
    were written; the count is observed during the write, not by collecting rows."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    append_run(observed, path, run_label, run_col)
    return int(obs.get.get("rows", 0))


def read_run_table(spark: SparkSession, path: str, schema, run_col: str = "run") -> DataFrame:
    """Read a run-keyed table written by :func:`append_run` with its known schema.

    A run with no rows writes no partition, so the table may hold no files yet; the
    explicit schema makes that an empty table instead of a failed read.
    """
    from pyspark.sql import types as T

    fields = [f for f in schema.fields if f.name != run_col] + [T.StructField(run_col, T.StringType())]
    full = T.StructType(fields)
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


class StepTables:
    """Tables that one job writes between its steps, below the shared checkpoint folder.

    A written step cuts the plan, so the next one starts from a scan and a lost executor
    repeats one step.  ``keep`` bounds how many of the latest steps stay on disk; older ones,
    all written by this object, are removed.  None keeps every step.
    """

    def __init__(self, spark: SparkSession, label: str, keep: int | None = None):
        self.spark, self.folder, self.keep = spark, work_dir(spark, label), keep
        self.observed: dict = {}
        self._paths: list[str] = []
        self._count = 0

    def write(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Write ``df`` and read it back; aggregates over it, taken on the way, are then in ``observed``."""
        path = f"{self.folder}/step-{self._count}"
        if metrics:
            seen = Observation()
            df.observe(seen, *[m.alias(name) for name, m in metrics.items()]).write.parquet(path)
            self.observed = seen.get
        else:
            df.write.parquet(path)
        self._count += 1
        self._paths.append(path)
        while self.keep is not None and len(self._paths) > self.keep:
            _remove(self.spark, self._paths.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
