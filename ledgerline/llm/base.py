"""Shared steps of the corpus operators: tables written between steps, and text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import ensure_checkpoint_dir, ship_package, work_dir


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor repeats one step, not all.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that a Python worker gets at once: documents are long, and Spark's own default is made for short rows.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_workers(df: DataFrame) -> DataFrame:
    """Make this package importable in the Python workers that will read ``df``.

    Batches get ``BATCH_ROWS`` rows at most, unless the session has a limit of its own.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_ROWS)
    ensure_checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    return df
