"""Run parameters shared by the jobs and literal helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run parameters of the nightly and daily jobs.
RUN_TS = dt.datetime(2024, 4, 1, 12, 0, 0)
AS_OF = dt.date(2024, 4, 1)
BATCH_DATE = dt.date(2024, 1, 15)
EFFECTIVE_DATE = dt.date(2024, 4, 1)
RECON_DATE = dt.date(2024, 3, 31)
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 3, 31)


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp without time zone literal (independent of the session zone)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
