"""Identity rules: SSN, account number, mod-10, email, phone, ZIP and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, digits_only, trim_control

SSN_FORBIDDEN_AREAS = ("000", "666")  # plus every area starting with 9


def ssn_valid(ssn: Column | str) -> Column:
    """Nine digits once every '-' is removed; area not 000/666/9xx, group not 00, serial not 0000."""
    s = F.regexp_replace(col(ssn), "-", "")
    ok = (
        s.rlike(r"\A[0-9]{9}\z")
        & ~F.substring(s, 1, 3).isin(*SSN_FORBIDDEN_AREAS)
        & (F.substring(s, 1, 1) != "9")
        & (F.substring(s, 4, 2) != "00")
        & (F.substring(s, 6, 4) != "0000")
    )
    return F.coalesce(ok, F.lit(False))


def ssn_digits9(ssn: Column | str) -> Column:
    """The ASCII digits of an SSN when exactly nine remain, else null."""
    d = digits_only(ssn)
    return F.when(F.length(d) == 9, d)


def ssn_masked(ssn: Column | str) -> Column:
    """``***-**-`` plus the last four digits when the SSN has nine digits, else null."""
    d = digits_only(ssn)
    return F.when(F.length(d) == 9, F.concat(F.lit("***-**-"), F.substring(d, 6, 4)))


def ssn_formatted(ssn: Column | str) -> Column:
    """``ddd-dd-dddd`` when nine digits remain, otherwise the value unchanged."""
    c = col(ssn)
    d = digits_only(c)
    return F.when(
        F.length(d) == 9,
        F.concat_ws("-", F.substring(d, 1, 3), F.substring(d, 4, 2), F.substring(d, 6, 4)),
    ).otherwise(c)


def email_valid(email: Column | str) -> Column:
    return F.coalesce(col(email).contains("@"), F.lit(False))


def phone_valid(phone: Column | str) -> Column:
    """Exactly ten digits once every non-digit is removed."""
    return F.coalesce(F.length(digits_only(phone)) == 10, F.lit(False))


def zip_valid(zip_code: Column | str) -> Column:
    """The whole value is five digits, optionally '-' and four digits."""
    return F.coalesce(col(zip_code).rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"), F.lit(False))


def account_number_valid(value: Column | str) -> Column:
    """Trimmed, upper-cased value is two letters A-Z followed by ten digits."""
    return F.coalesce(F.upper(trim_control(value)).rlike(r"\A[A-Z]{2}[0-9]{10}\z"), F.lit(False))


def luhn_valid(value: Column | str) -> Column:
    """Mod-10 check over the ASCII digits of a value; false when there are none."""
    d = digits_only(value)
    return F.coalesce(F.when(F.length(d) > 0, F.call_function("luhn_check", d)), F.lit(False))


def mask_keep_last(value: Column | str, show_last: int = 4) -> Column:
    """Digits before the last ``show_last`` characters become '*'; short or null values unchanged."""
    c = col(value)
    n = F.lit(show_last)
    head = F.left(c, F.length(c) - n)
    return F.when(c.isNull() | (F.length(c) <= show_last), c).otherwise(
        F.concat(F.regexp_replace(head, "[0-9]", "*"), F.right(c, n))
    )
