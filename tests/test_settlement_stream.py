"""Settlement as payments arrive: stopped at any point, each matched payment is settled once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline.operators import tables
from ledgerline.plans import payments
from ledgerline.session import work_dir
from ledgerline.streaming import settlement
from ledgerline.streaming.keyed_sink import stream_table

SCHEMA = ("payment_id string, loan_id string, customer_id string, payment_amount double, payment_date date, "
          "payment_method string, reference_num string, reconciled string, reconciled_date timestamp_ntz")
BALANCES = "loan_id string, customer_id string, outstanding_balance double, monthly_payment_due double, due_date date, days_past_due int"


def paid(pid, amount, loan="L1", reconciled="N"):
    return (pid, loan, "C1", amount, dt.date(2024, 3, 31), "ach", None, reconciled, None)


@pytest.fixture()
def place(spark):
    base = work_dir(spark, "test-settlement")
    return {n: os.path.join(base, n) for n in ("landing", "sink", "checkpoint")}


@pytest.fixture(scope="module")
def balances(spark):
    # Made-up statements of two loans.
    return spark.createDataFrame([("L1", "C1", 9e4, 100.0, dt.date(2024, 3, 1), 0), ("L2", "C1", 9e4, 6000.0, dt.date(2024, 3, 1), 0)], BALANCES)


def land(spark, place, arrival, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(place["landing"], f"arrival={arrival}"))


def run(spark, place, balances):
    arriving = stream_table(spark, place["landing"], spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
    settlement.run_payment_settlement_stream(arriving, balances, place["sink"], place["checkpoint"])


def settled(spark, place):
    rows = settlement.settlements(spark, place["sink"]).collect()
    assert len({r.payment_id for r in rows}) == len(rows)
    return {r.payment_id: (r.settlement_amount, r.settlement_type, r.settled_at) for r in rows}


ARRIVALS = [[paid("P1", 100.0), paid("P1", 100.0), paid("P2", 50.0)], [paid("P1", 100.0), paid("P3", 6000.01, "L2")], [paid("P4", 99.99), paid("P5", 100.0, reconciled="Y")]]


def test_each_payment_is_settled_once(spark, place, balances):
    for n, rows in enumerate(ARRIVALS):
        land(spark, place, n, rows)
    run(spark, place, balances)
    first = settled(spark, place)
    assert {p: s[:2] for p, s in first.items()} == {"P1": (100.0, "AUTO"), "P3": (6000.01, "MANUAL_REVIEW"), "P4": (99.99, "AUTO")}
    land(spark, place, 9, ARRIVALS[0])
    run(spark, place, balances)
    assert settled(spark, place) == first
    table = settlement.payments_table(spark, place["sink"], spark.createDataFrame([], SCHEMA).schema).collect()
    assert len(table) == sum(map(len, ARRIVALS)) + len(ARRIVALS[0])
    for r in table:
        done = first.get(r.payment_id)
        assert (r.reconciled, r.reconciled_date) == (("Y", done[2]) if done else ("Y" if r.payment_id == "P5" else "N", None))


@pytest.mark.parametrize("stop", ["between the writes", "in the first write"])
def test_a_stop_settles_nothing_twice(spark, place, balances, monkeypatch, stop):
    for n, rows in enumerate(ARRIVALS):
        land(spark, place, n, rows)
    name = "mark_reconciled" if stop == "between the writes" else "payment_settlement"
    original, calls = getattr(settlement, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    monkeypatch.setattr(settlement, name, stopping)
    with pytest.raises(Exception, match="simulated stop"):
        run(spark, place, balances)
    before = settled(spark, place)
    assert set(before) == ({"P1", "P3"} if stop == "between the writes" else {"P1"})
    run(spark, place, balances)
    after = settled(spark, place)
    assert set(after) == {"P1", "P3", "P4"} and {p: after[p] for p in before} == before
    table = settlement.payments_table(spark, place["sink"], spark.createDataFrame([], SCHEMA).schema)
    assert {r.payment_id for r in table.where("reconciled_date is not null").collect()} == set(after)


def test_matches_the_batch_jobs(spark, sf001):
    expected = payments.match_as_of_payment_date(
        spark.read.parquet(os.path.join(sf001, "incoming_payments.parquet")), spark.read.parquet(os.path.join(sf001, "loan_balance.parquet")))
    expected = payments.payment_settlement(expected).drop("settled_at")
    got = settlement.payment_settlement_stream_query(spark, sf001).drop("settled_at")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_statements_are_not_joined_to_every_payment(spark, monkeypatch):
    monkeypatch.setattr(payments, "LOAN_PAYMENTS", 25)
    # Made-up: one loan with many payments and statements, some on the same day, and a statement without a date.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(f"P{n}", "L1", "C1", 100.0 + n // 2, day(n), "ach", None, "N", None) for n in range(60)] + [("P99", None, "C1", 5.0, day(9), "ach", None, "N", None)]
    stated = [("L1", "C1", 9e4 + k, 100.0 + n + k, day(2 * n), 0) for n in range(1, 30) for k in (0, 1)] + [("L1", "C1", 1.0, 7.0, None, 0), (None, "C1", 1.0, 8.0, day(1), 0)]
    matched = payments.match_as_of_payment_date(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(stated, BALANCES))
    due = {r.payment_id: r.amount_due for r in matched.collect()}
    assert due == {"P0": None, "P1": None, "P99": None} | {f"P{n}": 101.0 + n // 2 for n in range(2, 60)} | {f"P{n}": 130.0 for n in (58, 59)}
    assert "Window" in matched._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_deliveries_need_no_sort_of_their_own(spark, balances, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 5)
    rows = [paid(f"P{n}", 100.0) for n in range(30)] * 2 + [paid("P99", 50.0, loan="L9")]
    matched = payments.match_as_of_payment_date(spark.createDataFrame(rows, SCHEMA), balances)
    assert sorted((r.payment_id, r.match_status) for r in matched.collect()) == sorted([(f"P{n}", "MATCHED") for n in range(30)] + [("P99", "UNMATCHED")])
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "REPARTITION_BY_NUM" in plan
