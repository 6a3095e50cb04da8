"""Business rules at their boundaries, on rows the tests build, plus rerun safety."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import jobs, loans, payments, regulatory
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table

APP_SCHEMA = ("application_id string, customer_id string, loan_type string, requested_amount double, term_months int, "
              "interest_rate double, annual_income double, credit_score int, employment_years int, existing_debt double, "
              "collateral_value double, application_date date, status string, risk_score int, last_updated timestamp_ntz")


def app(i, credit, years, debt, income=10000.0, amount=0.0, rate=0.0, collateral=None):
    return (f"A{i}", "C1", "AUTO", amount, 12, rate, income, credit, years, debt, collateral, dt.date(2024, 3, 1),
            "PENDING_REVIEW", None, None)


def test_risk_score_vectors(spark):
    apps = spark.createDataFrame([
        app(1, 750, 5, 3500.0), app(2, 700, None, 3600.0), app(3, 650, 1, 4300.0), app(4, 649, 0, 5000.0),
        app(5, 800, 10, 0.0, income=0.0),
    ], APP_SCHEMA)
    got = {r.application_id: r for r in loans.score_applications(apps).collect()}
    assert (got["A1"].risk_score, got["A1"].risk_tier, got["A1"].decision) == (100, "LOW", "AUTO_APPROVE")
    assert (got["A2"].risk_score, got["A2"].risk_tier, got["A2"].decision) == (70, "MEDIUM", "AUTO_APPROVE")
    assert (got["A3"].risk_score, got["A3"].risk_tier, got["A3"].decision) == (50, "HIGH", "MANUAL_REVIEW")
    assert (got["A4"].risk_score, got["A4"].risk_tier, got["A4"].decision) == (30, "HIGH", "AUTO_DECLINE")
    assert got["A5"].dti_ratio == 999.0 and got["A1"].decision_factors == "credit=100;employment=100;dti=100;model=v3.2"


def test_null_rate_is_quarantined_not_scored(spark):
    apps = spark.createDataFrame([app(1, 700, 3, 0.0, rate=None), app(2, 700, 3, 0.0)], APP_SCHEMA)
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    scores = spark.createDataFrame([], "application_id string, customer_id string, risk_score int, risk_tier string, "
                                       "dti_ratio double, ltv_ratio double, decision string, decision_factors string, "
                                       "scored_at timestamp_ntz")
    out = loans.loan_risk_scoring(apps, customers, scores)
    assert [r.application_id for r in out.collect()] == ["A2"]
    assert [r.application_id for r in loans.scoring_quarantine(apps).collect()] == ["A1"]
    again = loans.loan_risk_scoring(apps, customers, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_payment_match_vectors(spark):
    pays = spark.createDataFrame(
        [(f"P{i}", "L1" if i < 5 else "L9", "C1", amt, dt.date(2024, 3, 31), "ach", None, "N", None)
         for i, amt in enumerate([100.01, 99.99, 100.02, 99.98, 500.01, 10.0])]
        + [("P0", "L1", "C1", 100.01, dt.date(2024, 3, 31), "ach", None, "N", None)],
        "payment_id string, loan_id string, customer_id string, payment_amount double, payment_date date, "
        "payment_method string, reference_num string, reconciled string, reconciled_date timestamp_ntz",
    )
    bal = spark.createDataFrame(
        [("L1", "C1", 1000.0, 100.0, dt.date(2024, 3, 1), 0), ("L1", "C1", 900.0, 500.0, dt.date(2024, 4, 5), 0),
         ("L1", "C1", 1000.0, 90.0, dt.date(2024, 2, 1), 0)],
        "loan_id string, customer_id string, outstanding_balance double, monthly_payment_due double, due_date date, days_past_due int",
    )
    got = {r.payment_id: (r.match_status, r.variance) for r in payments.payment_match(pays, bal).collect()}
    assert got == {"P0": ("MATCHED", 0.01), "P1": ("MATCHED", 0.01), "P2": ("OVERPAYMENT", 0.02),
                   "P3": ("UNDERPAYMENT", 0.02), "P4": ("OVERPAYMENT", 400.01), "P5": ("UNMATCHED", None)}


def test_settlement_threshold(spark):
    recon = spark.createDataFrame([("P1", "L", 5000.00, "MATCHED"), ("P2", "L", 5000.01, "MATCHED"), ("P3", "L", 1.0, "OVERPAYMENT")],
                                  "payment_id string, loan_id string, payment_amount double, match_status string")
    got = {r.payment_id: r.settlement_type for r in payments.payment_settlement(recon).collect()}
    assert got == {"P1": "AUTO", "P2": "MANUAL_REVIEW"}


def test_income_bracket_and_delinquency(spark):
    apps = spark.createDataFrame([(f"A{i}", f"C{i}", "AUTO", 1000.0, dt.date(2024, 2, 1), "SUBMITTED") for i in range(5)],
                                 "application_id string, customer_id string, loan_type string, requested_amount double, application_date date, status string")
    cust = spark.createDataFrame([(f"C{i}", "NY", z, inc) for i, (z, inc) in enumerate(
        [("12345", 49999.99), ("12", 50000.0), (None, 100000.0), ("999", None)])],
        "customer_id string, state_code string, zip_code string, annual_income double")
    scores = spark.createDataFrame([("A0", "AUTO_APPROVE")], "application_id string, decision string")
    actions = spark.createDataFrame([("A1", "X", dt.date(2024, 4, 2), "Y"), ("A2", "X", dt.date(2024, 3, 1), "Y")],
                                    "application_id string, adverse_action_code string, adverse_action_date date, notice_sent string")
    got = {r.application_id: r for r in regulatory.cfpb_extract(apps, scores, cust, actions).collect()}
    assert [got[f"A{i}"].income_bracket for i in range(5)] == ["LOW", "MEDIUM", "HIGH", "NOT_REPORTED", "NOT_REPORTED"]
    assert [got[f"A{i}"].action_taken for i in range(3)] == ["AUTO_APPROVE", "SUBMITTED", "DENIED"]
    assert [got[f"A{i}"].census_tract for i in range(5)] == ["123", None, None, "999", None]
    view = spark.createDataFrame([("AUTO", 10.0, None, "AUTO_DECLINE", d) for d in (30, 31, 61, 91, None)],
                                 "loan_type string, requested_amount double, risk_score int, decision string, days_past_due int")
    r = regulatory.occ_compliance_report(view).collect()[0]
    assert (r.total_loans, r.decline_rate, r.delinquency_rate_30, r.delinquency_rate_60, r.delinquency_rate_90) == (5, 1.0, 0.6, 0.4, 0.2)


def test_expression_point_vectors(spark):
    df = spark.createDataFrame([("row1.A",), ("Math.abs(a - b)",), ("row1.EMAIL != null ? row1.EMAIL.toLowerCase() : null",)], "e string")
    assert [r[0] for r in df.select(jobs.expression_points("e")).collect()] == [0, 7, 12]


def test_payment_cycle_rerun_settles_nothing_new(spark, sf001):
    out = work_dir(spark, "test-payment-cycle")
    pays = read_table(spark, sf001, "incoming_payments")
    bal = read_table(spark, sf001, "loan_balance")
    first = payments.run_payment_daily_cycle(spark, pays, bal, out)
    settled = spark.read.parquet(first["settlements"])
    n1 = settled.count()
    assert n1 > 0
    assert os.path.isdir(first["report"])
    again = payments.run_payment_daily_cycle(spark, pays, bal, out)
    assert spark.read.parquet(again["settlements"]).count() == n1
    next_payments = spark.read.parquet(first["payments"])
    later = payments.run_payment_daily_cycle(spark, next_payments, bal, out, run_ts=dt.datetime(2024, 4, 2, 12))
    assert spark.read.parquet(later["settlements"]).filter(F.col("run") == later["run"]).count() == 0


def test_retention_purge_law(spark, sf001):
    out = work_dir(spark, "test-retention")
    paths = regulatory.run_regulatory_retention(spark, sf001, out)
    assert os.path.isdir(paths["archive"])
    remaining = spark.read.parquet(paths["compliance_reports"])
    reports = read_table(spark, sf001, "compliance_reports")
    expected = regulatory.regulatory_archive(reports).unionByName(reports.filter(F.col("generated_at").isNull()))
    assert sorted(map(tuple, remaining.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_nightly_batch_rerun_gives_same_tables(spark, sf001):
    from ledgerline.plans import customers

    out = work_dir(spark, "test-nightly")
    first = customers.run_customer_nightly_batch(spark, sf001, out)
    snap = {name: sorted(map(tuple, spark.read.parquet(os.path.join(out, name)).collect()), key=str)
            for name in ("stg_customer", "customer_validation_results", "customer_validation_rejects")}
    dim1 = sorted(map(tuple, spark.read.parquet(first).collect()), key=str)
    second = customers.run_customer_nightly_batch(spark, sf001, out)
    for name, rows in snap.items():
        assert sorted(map(tuple, spark.read.parquet(os.path.join(out, name)).collect()), key=str) == rows
    assert sorted(map(tuple, spark.read.parquet(second).collect()), key=str) == dim1
    validated = customers.customer_validation_query(spark, sf001).count()
    assert len(snap["customer_validation_results"]) + len(snap["customer_validation_rejects"]) == validated


def test_loan_daily_cycle_rerun(spark, sf001):
    out = work_dir(spark, "test-loan-cycle")
    first = loans.run_loan_daily_cycle(spark, sf001, out)
    rows1 = sorted(map(tuple, spark.read.parquet(first).collect()), key=str)
    second = loans.run_loan_daily_cycle(spark, sf001, out)
    assert sorted(map(tuple, spark.read.parquet(second).collect()), key=str) == rows1
    staged = spark.read.parquet(os.path.join(out, "stg_loan_application"))
    assert staged.count() == staged.select("application_id").distinct().count()
