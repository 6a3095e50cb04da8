"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 (space, tabs, line breaks and other control characters),
# the set removed from both ends by Java's String.trim.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020; null stays null."""
    return F.btrim(col(c), F.lit(CONTROL_AND_SPACE))


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits of a value."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text."""
    c = col(c)
    return F.when(c != "", c)


def join_present(sep: str, *parts: Column) -> Column:
    """Join the non-null parts with ``sep``; null when every part is null."""
    any_present = None
    for p in parts:
        any_present = p.isNotNull() if any_present is None else (any_present | p.isNotNull())
    return F.when(any_present, F.concat_ws(sep, *parts))


def bool_text(c: Column) -> Column:
    """Render a boolean as ``true`` / ``false``."""
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))
