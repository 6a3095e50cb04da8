"""Set-based table maintenance: latest row per key, upsert, keyed update, delete, rule splits.

Row-by-row DML becomes one join per operation.  Every function
returns the next state of a table as a DataFrame; writing it is left to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (all other columns break ties).

    Uses ``max`` over a struct, so it runs as a partial (map-side) aggregate and a hot
    key never gathers its rows into one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("_v"),
    )
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(*keys, "_m._v.*")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Insert-or-update: every change replaces the target row with its key or is added.

    Repeated keys among the changes are reduced to the greatest by ``order_by``.
    """
    keys = list(keys)
    if order_by:
        changes = latest_per_key(changes, keys, order_by)
    changes = changes.select(*target.columns)
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes)


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str], assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE target SET col = expr WHERE key = change.key`` for every change at once.

    ``changes`` must hold at most one row per key; ``assignments`` are expressions over
    the change columns.  Unmatched changes do nothing; a matched row may be set to null.
    """
    keys = list(keys)
    staged = changes.select(
        *keys,
        *[expr.alias(f"__set_{name}") for name, expr in assignments.items()],
        F.lit(True).alias("__matched"),
    )
    joined = target.join(staged, keys, "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("__matched"), F.col(f"__set_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows for which the predicate is true; null keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def rule_errors(rules: Sequence[tuple[str, Column]]) -> Column:
    """Concatenate the code of each failed rule, in rule order; empty when all pass."""
    return F.concat(*[F.when(ok, F.lit("")).otherwise(F.lit(code)) for code, ok in rules])


def missing_columns(df: DataFrame, required: Sequence[str], sep: str = ",") -> Column:
    """Names of the null required columns, joined; null when none is missing."""
    names = F.concat_ws(sep, *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.when(names != "", names)


def map_columns(df: DataFrame, variables: Sequence[tuple[str, Column]], outputs: Sequence[Column | str]) -> DataFrame:
    """Derive variables in order (later ones may read earlier ones), then project the outputs."""
    for name, expr in variables:
        df = df.withColumn(name, expr)
    return df.select(*outputs)


def fan_out(df: DataFrame, projections: dict[str, Sequence[Column | str]]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Send every row to several outputs from one scan: the input is persisted once and
    each output is a projection of it.  Returns the persisted input (to unpersist after
    the writes) and the outputs by name."""
    shared = df.persist()
    return shared, {name: shared.select(*cols) for name, cols in projections.items()}


def lookup(main: DataFrame, ref: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
           columns: Sequence[str]) -> DataFrame:
    """Left lookup with at most one match per row: the reference row per key that is
    greatest by ``order_by``.  The main side keeps its row count."""
    keys = list(keys)
    order_names = [o for o in order_by if isinstance(o, str)]
    slim = ref.select(*keys, *dict.fromkeys([*order_names, *columns]))
    one = latest_per_key(slim, keys, order_by).select(*keys, *columns)
    return main.join(one, keys, "left")


#: Rows that one task sorts or joins at a time.
TASK_ROWS = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` over as many tasks as keep each at ``TASK_ROWS``.

    So a task's memory doesn't grow with the table.  Few rows are left to Spark's own choice.
    """
    parts = -(-rows // TASK_ROWS)
    return df if parts <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(parts, *keys)
