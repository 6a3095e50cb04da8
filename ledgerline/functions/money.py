"""Money rules: rounding, exact cents, currency text, loan payment, amount checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

CENTS = "decimal(20,2)"


def round_half_up(c: Column | str, places: int) -> Column:
    """Half-up rounding on the shortest decimal text of a double (1.005 -> 1.01)."""
    return F.round(col(c), places)


def to_cents(c: Column | str) -> Column:
    """Exact decimal value rounded half up to cents."""
    return F.round(col(c), 2).cast(CENTS)


def currency_text(c: Column | str) -> Column:
    """``$45,000.50``; ``-$1,234.50`` for negatives; half-even on the binary value; null stays null."""
    c = col(c)
    return F.when(
        c.isNotNull(),
        F.concat(F.when(c < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(c), 2)),
    )


def monthly_payment(amount: Column | str, rate_pct: Column | str, months: Column | str) -> Column:
    """Level payment of an amortising loan; rate in percent per year.

    0 when amount or term is not positive, the unrounded ``amount / months`` when the rate
    is not positive, otherwise ``L*r*f/(f-1)`` rounded half up to cents with
    ``r = rate/100/12`` and ``f = (1+r)^n``.  A null rate gives null.
    """
    L, rate, n = col(amount), col(rate_pct), col(months)
    r = rate / 100.0 / 12.0
    f = F.pow(1.0 + r, n)
    return (
        F.when(rate.isNull(), F.lit(None).cast("double"))
        .when((L <= 0) | (n <= 0), F.lit(0.0))
        .when(rate <= 0, L / n)
        .otherwise(F.round(F.try_divide(L * r * f, f - 1.0), 2))
    )


def amount_valid(c: Column | str, max_allowed: float) -> Column:
    """``0 < x <= max_allowed`` and finite."""
    c = col(c)
    finite = ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(finite & (c > 0) & (c <= F.lit(max_allowed)), F.lit(False))


def cents_to_dollars(c: Column | str) -> Column:
    return F.round(col(c) / 100.0, 2)
