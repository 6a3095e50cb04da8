"""Running totals that no single task has to compute for a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import StepTables


def running_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's rows up to and including this one.

    Rows are cut into ranges of about equal size by key and order, so the rows of a busy key
    lie in many ranges.  Each range sums its own rows, and a key's range starts from the sums of
    the ranges before it, one row each.  ``keys`` and ``order_by`` together must identify rows.
    """
    keys, order_by = list(keys), list(order_by)
    ranged = df.repartitionByRange(*keys, *order_by).withColumn("__range", F.spark_partition_id())
    # Written once: cut points are sampled, so a second run of this step could place rows elsewhere.
    ranged = StepTables(df.sparkSession, "running-total").write(ranged)
    part = [*keys, "__range"]
    sums = ranged.groupBy(*part).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*part, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("__inside", F.sum(value).over(inside)).join(starts, part)
    return summed.withColumn(total, F.col("__start") + F.col("__inside")).drop("__range", "__start", "__inside")
