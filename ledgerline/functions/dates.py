"""Date rules: strict year-month-day parsing, text rendering, fiscal quarters, windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, trim_control

_YMD = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_ymd(text: Column | str) -> Column:
    """A real date written year-month-day (1-2 digit month and day), after trimming; else null."""
    t = trim_control(text)
    canonical = F.concat_ws(
        "-",
        F.regexp_extract(t, _YMD, 1),
        F.lpad(F.regexp_extract(t, _YMD, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, _YMD, 3), 2, "0"),
    )
    return F.when(t.rlike(_YMD), F.try_to_date(canonical, "yyyy-MM-dd"))


def is_blank(text: Column | str) -> Column:
    t = trim_control(text)
    return t.isNull() | (t == "")


def date_text(d: Column | str, pattern: str = "MM/dd/yyyy") -> Column:
    """Render a date; a null date gives the empty string."""
    return F.coalesce(F.date_format(col(d), pattern), F.lit(""))


def fiscal_quarter(d: Column | str) -> Column:
    """Fiscal quarter label with years starting in October: Oct-Dec is Q1 of the next year."""
    d = col(d)
    m = F.month(d)
    q = (F.pmod(m + 2, F.lit(12)) / 3).cast("int") + 1
    fy = F.year(d) + F.when(m >= 10, 1).otherwise(0)
    return F.when(d.isNotNull(), F.concat(F.lit("Q"), q.cast("string"), F.lit("-FY"), fy.cast("string")))


def midnight_days_before(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    d = as_of - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def months_before(as_of: dt.date, months: int) -> dt.datetime:
    """Midnight of ``as_of`` minus a number of months (day clamped to the month's end)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    y, m = divmod(total, 12)
    m += 1
    last = (dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.datetime(y, m, min(as_of.day, last))
