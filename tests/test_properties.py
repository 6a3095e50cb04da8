"""Property tests: column rules agree with plain-Python versions on generated values.

Each example is a list of values evaluated in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import dates, identity, money

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def evaluate(spark, values, fn, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=200))
def test_currency_and_rounding(spark, thousandths):
    values = [n / 1000 for n in thousandths]
    text = evaluate(spark, values, money.currency_text, "double")
    assert text == [("-" if v < 0 else "") + f"${abs(v):,.2f}" for v in values]
    rounded = evaluate(spark, values, lambda c: money.round_half_up(c, 2), "double")
    assert rounded == [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]


def _ymd(y, m, d, pad_m, pad_d, junk):
    return f"{junk[0]}{y}-{m:0{pad_m}d}-{d:0{pad_d}d}{junk[1]}"


def _python_parse(s):
    t = s.strip("".join(chr(i) for i in range(33)))
    mt = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if not mt:
        return None
    try:
        return dt.date(int(mt.group(1)), int(mt.group(2)), int(mt.group(3)))
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.tuples(st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.sampled_from([1, 2]),
                          st.sampled_from([1, 2]), st.sampled_from([("", ""), (" ", "\t"), ("x", ""), ("", " 10:00"), ("\n", "")])),
                min_size=1, max_size=200))
def test_parse_ymd(spark, parts):
    texts = [_ymd(*p) for p in parts]
    assert evaluate(spark, texts, dates.parse_ymd, "string") == [_python_parse(t) for t in texts]


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=200))
def test_fiscal_quarter(spark, days):
    def python(d):
        fy = d.year + (1 if d.month >= 10 else 0)
        q = {10: 1, 11: 1, 12: 1, 1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3, 7: 4, 8: 4, 9: 4}[d.month]
        return f"Q{q}-FY{fy}"

    assert evaluate(spark, days, dates.fiscal_quarter, "date") == [python(d) for d in days]


def _luhn(s):
    digits = [int(c) for c in s if c in "0123456789"] if s is not None else []
    if not digits:
        return False
    total = 0
    for i, dgt in enumerate(reversed(digits)):
        if i % 2 == 1:
            dgt *= 2
            if dgt > 9:
                dgt -= 9
        total += dgt
    return total % 10 == 0


def _ssn_valid(s):
    if s is None:
        return False
    t = s.replace("-", "")
    return (re.fullmatch(r"[0-9]{9}", t) is not None and t[:3] not in ("000", "666") and t[0] != "9"
            and t[3:5] != "00" and t[5:] != "0000")


def _mask(s, n=4):
    if s is None or len(s) <= n:
        return s
    return re.sub(r"[0-9]", "*", s[:-n]) + s[-n:]


IDENT = st.one_of(st.none(), st.text(alphabet="0123456789- ab", min_size=0, max_size=20))


@SETTINGS
@given(st.lists(IDENT, min_size=1, max_size=200))
def test_identity_rules(spark, values):
    assert evaluate(spark, values, identity.luhn_valid, "string") == [_luhn(v) for v in values]
    assert evaluate(spark, values, identity.ssn_valid, "string") == [_ssn_valid(v) for v in values]
    assert evaluate(spark, values, lambda c: identity.mask_keep_last(c, 4), "string") == [_mask(v) for v in values]
