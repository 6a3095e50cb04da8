"""Dense surrogate keys without a single-partition window.

Rows are range-partitioned and sorted on the order columns, then written to the
reliable checkpoint so the partitioning is fixed even when executors are lost.  Each
row's key is its partition's offset (a cumulative count over one small row per
partition) plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def surrogate_keys(df: DataFrame, order_by: Sequence[str], key_col: str, start: int = 1) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... in ascending order of ``order_by``.

    ``order_by`` must identify rows (ties would be numbered in an arbitrary order).
    """
    ensure_checkpoint_dir(df.sparkSession)
    order_by = list(order_by)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    pos = ordered.withColumn("__mid", F.monotonically_increasing_id())
    pos = pos.withColumn("__pid", F.shiftright("__mid", _ROW_BITS)).withColumn(
        "__idx", F.col("__mid").bitwiseAND((1 << _ROW_BITS) - 1)
    )
    counts = pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the window runs over partition counts, not over data rows.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    keyed = pos.join(F.broadcast(offsets), "__pid")
    return keyed.withColumn(key_col, (F.col("__off") + F.col("__idx") + F.lit(start)).cast("bigint")).drop(
        "__mid", "__pid", "__idx", "__off"
    )
