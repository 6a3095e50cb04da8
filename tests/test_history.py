"""Customer history by effective date: back-dated changes, any order of arrival, repeated runs."""

from __future__ import annotations

import datetime as dt
import itertools

from ledgerline.operators.scd import history_apply
from ledgerline.plans import customers
from ledgerline.sources.tables import read_table

DIM = "sk long, k string, v string, w string, eff_start_date date, eff_end_date date, is_current int"


def day(n):
    return dt.date(2024, 1, n)


def applied(spark, dim, changes):
    df = spark.createDataFrame(changes, "k string, v string, w string, eff_start_date date")
    return [tuple(r) for r in history_apply(spark.createDataFrame(dim, DIM), df, ["k"], ["v"]).collect()]


def valid_on(dim):
    """The tracked value of each key on each day, read from start and end dates."""
    out = {}
    for _, k, v, _, start, end, current in dim:
        assert (current == 1) == (end is None)
        for n in range(1, 31):
            if start <= day(n) and (end is None or day(n) < end):
                assert (k, n) not in out  # no overlap
                out[k, n] = v
    return out


def test_back_dated_change_splits_a_version(spark):
    dim = [(7, "a", "x", "1", day(5), None, 0), (3, "a", "old", "1", day(5), None, 1), (9, "a", "y", "2", day(20), None, 1)]
    got = sorted(applied(spark, dim, [("a", "z", "3", day(10)), ("a", "y", "9", day(25)), ("b", None, None, day(4)), ("a", "q", "4", day(20))]))
    assert [r[1:] for r in got if r[0] > 9] == [("a", "z", "3", day(10), day(20), 0), ("a", "y", "9", day(25), None, 1), ("b", None, None, day(4), None, 1)]
    # The stored row of day 5 with the higher key stays; the version of day 20 takes the values of that day's change.
    assert [r for r in got if r[0] <= 9] == [(7, "a", "x", "1", day(5), day(10), 0), (9, "a", "q", "4", day(20), day(25), 0)]
    assert sorted(r[0] for r in got) == [7, 9, 10, 11, 12]


def test_changes_in_any_order_give_the_same_history(spark):
    dim = [(1, "a", "x", None, day(3), None, 1)]
    changes = [("a", "y", None, day(8)), ("a", "z", None, day(12)), ("a", "y", None, day(5))]
    results = []
    for order in itertools.permutations(changes):
        state = dim
        for change in order:
            state = applied(spark, state, [change])
        results.append(valid_on(state))
        assert sorted(applied(spark, state, list(changes))) == sorted(state)
    assert all(r == results[0] for r in results)
    assert results[0] == {("a", n): "x" if n < 5 else "y" if n < 12 else "z" for n in range(3, 31)}


def test_customer_history(spark, sf001):
    master, dim = read_table(spark, sf001, "customer_master"), read_table(spark, sf001, "dim_customer")
    first = customers.customer_history_load(master, dim)
    rows = [tuple(r) for r in first.collect()]
    assert first.columns == dim.columns and len({r[0] for r in rows}) == len(rows)
    changed = {c.customer_id: c for c in master.collect() if c.last_updated}
    for c in changed.values():
        valid = [r for r in rows if r[1] == c.customer_id and r[7] <= c.last_updated.date() and (r[8] is None or c.last_updated.date() < r[8])]
        assert [(r[2], r[4], r[5], r[6]) for r in valid] == [
            (f"{c.first_name} {c.last_name}", c.email.lower() if c.email else None, c.account_status, c.credit_score)]
    again = customers.customer_history_load(master, spark.createDataFrame(rows, first.schema))
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
