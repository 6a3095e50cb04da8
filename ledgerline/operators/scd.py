"""Versioned (type 2) dimension maintenance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import StepTables
from .keys import surrogate_keys
from .tables import latest_per_key


def current_versions(dim: DataFrame, keys: Sequence[str], start_col: str, sk_col: str, current_col: str) -> DataFrame:
    """Each key's reference version: its current row with the latest start date, then highest key."""
    cur = dim.filter(F.col(current_col) == 1)
    return latest_per_key(cur, keys, [start_col, sk_col])


def detect_changes(staged: DataFrame, reference: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Staged rows that are NEW (no reference) or CHANGED (a tracked value differs null-safely).

    Adds ``change_type`` and ``changed_columns`` (differing names in ``tracked`` order,
    comma-joined; null for NEW).  Unchanged rows are dropped.
    """
    keys = list(keys)
    ref = reference.select(*keys, *[F.col(c).alias(f"__ref_{c}") for c in tracked], F.lit(True).alias("__has_ref"))
    j = staged.join(ref, keys, "left")
    diffs = F.concat_ws(
        ",", *[F.when(~F.col(c).eqNullSafe(F.col(f"__ref_{c}")), F.lit(c)) for c in tracked]
    )
    j = j.withColumn("__diffs", diffs)
    j = j.withColumn(
        "change_type",
        F.when(F.col("__has_ref").isNull(), F.lit("NEW")).when(F.col("__diffs") != "", F.lit("CHANGED")),
    ).withColumn("changed_columns", F.when(F.col("change_type") == "CHANGED", F.col("__diffs")))
    return j.filter(F.col("change_type").isNotNull()).drop(
        "__has_ref", "__diffs", *[f"__ref_{c}" for c in tracked]
    )


def scd2_apply(
    dim: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    effective_date: dt.date,
    sk_col: str = "sk",
    start_col: str = "eff_start_date",
    end_col: str = "eff_end_date",
    current_col: str = "is_current",
) -> DataFrame:
    """The next dimension state.

    Existing rows are kept; every current row of a changed key is closed at
    ``effective_date``; each new or changed key gets one current version whose
    surrogate key continues from the highest existing key.  Applying the same staged
    rows twice changes nothing.
    """
    keys = list(keys)
    ensure_checkpoint_dir(dim.sparkSession)
    ref = current_versions(dim, keys, start_col, sk_col, current_col)
    # Both the closing of old versions and the new versions read the change set:
    # materialize it once in the reliable checkpoint instead of joining twice.
    changes = detect_changes(staged, ref, keys, tracked).checkpoint(eager=True)
    changed_keys = changes.filter(F.col("change_type") == "CHANGED").select(*keys, F.lit(True).alias("__close"))
    eff = F.lit(effective_date).cast("date")
    closing = F.coalesce(F.col("__close"), F.lit(False)) & (F.col(current_col) == 1)
    kept = dim.join(changed_keys, keys, "left").select(
        *[
            (F.when(closing, eff).otherwise(F.col(c)).alias(c) if c == end_col
             else F.when(closing, F.lit(0)).otherwise(F.col(c)).alias(c) if c == current_col
             else F.col(c))
            for c in dim.columns
        ]
    )
    max_sk = dim.agg(F.max(sk_col)).first()[0] or 0
    value_cols = [c for c in dim.columns if c not in (sk_col, start_col, end_col, current_col)]
    new_rows = changes.select(*[F.col(c) for c in value_cols])
    new_rows = surrogate_keys(new_rows, keys, sk_col, start=max_sk + 1)
    new_rows = new_rows.withColumn(start_col, eff).withColumn(end_col, F.lit(None).cast("date")).withColumn(
        current_col, F.lit(1)
    )
    typed = [F.col(c).cast(dim.schema[c].dataType).alias(c) for c in dim.columns]
    return kept.unionByName(new_rows.select(*typed))


def history_apply(
    dim: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    sk_col: str = "sk",
    start_col: str = "eff_start_date",
    end_col: str = "eff_end_date",
    current_col: str = "is_current",
) -> DataFrame:
    """The next dimension state when each change takes effect on its own ``start_col`` date.

    A change is compared with the version of its key that was valid on that date.  If a tracked value
    differs, or there is none, a new version starts there; a version that started that very day
    takes the change's values instead.  A back-dated change thus splits the version then valid.  End
    dates and current flags follow from the start dates, whatever was stored, so versions have no
    gaps or overlaps.  Applying the same changes again changes nothing.  ``changes`` need at
    most one row for each key and date.  A change that only confirms the version then valid leaves
    no trace, so an older change that arrives in a later run also covers the time after it.
    """
    keys = list(keys)
    place = [*keys, start_col]
    values = [c for c in dim.columns if c not in (*place, sk_col, end_col, current_col)]
    versions = latest_per_key(dim.select(*place, sk_col, *values), place, [sk_col])
    old = versions.select(*place, F.col(sk_col), F.struct(*values).alias("__old"))
    new = changes.select(*place, F.struct(*[F.col(c).cast(dim.schema[c].dataType).alias(c) for c in values]).alias("__new"))
    both = old.join(new, place, "full")
    # What holds from each date on.  A change that repeats the version before it has that version's tracked values.
    by_date = Window.partitionBy(*keys).orderBy(start_col)
    latest = F.coalesce("__new", "__old")
    before = F.coalesce("__old", F.lag(latest).over(by_date))
    tracked_of = lambda s: F.struct(*[s[c] for c in tracked])
    both = both.withColumn("__before", before)
    changed = F.col("__new").isNotNull() & (
        F.col("__before").isNull() | ~tracked_of(F.col("__new")).eqNullSafe(tracked_of(F.col("__before"))))
    both = both.withColumn("__changed", changed).where(F.col(sk_col).isNotNull() | F.col("__changed"))
    following = F.lead(start_col).over(by_date)
    state = both.select(
        *place, sk_col, F.when(F.col("__changed"), F.col("__new")).otherwise(F.col("__old")).alias("__v"), following.alias(end_col))
    state = state.select(*place, sk_col, "__v.*", end_col, F.col(end_col).isNull().cast("int").alias(current_col))
    state = StepTables(dim.sparkSession, "history").write(state)
    highest = state.agg(F.max(sk_col)).first()[0] or 0
    added = surrogate_keys(state.where(F.col(sk_col).isNull()).drop(sk_col), place, sk_col, start=highest + 1)
    typed = [F.col(c).cast(dim.schema[c].dataType).alias(c) for c in dim.columns]
    return state.where(F.col(sk_col).isNotNull()).select(*typed).unionByName(added.select(*typed))
