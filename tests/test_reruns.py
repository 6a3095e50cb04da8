"""What repeated and later runs leave in the tables, and name pairs in tiles of many characters."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from ledgerline.plans.payments import run_payment_daily_cycle
from ledgerline.sources.tables import append_run, read_run_table, read_table
from ledgerline.streaming.jobs import customer_change_batch


def test_second_payment_cycle_keeps_matched_rows(spark, sf001, tmp_path):
    balances = read_table(spark, sf001, "loan_balance")
    first = run_payment_daily_cycle(spark, read_table(spark, sf001, "incoming_payments"), balances, str(tmp_path))
    before = spark.read.parquet(first["reconciliation"]).select("payment_id", "match_status").collect()
    run_payment_daily_cycle(spark, spark.read.parquet(first["payments"]), balances, str(tmp_path), run_ts=dt.datetime(2024, 4, 1, 18))
    after = spark.read.parquet(first["reconciliation"]).select("payment_id", "match_status").collect()
    assert any(r.match_status == "MATCHED" for r in before) and sorted(before) == sorted(after)


def test_empty_rerun_clears_its_rows_only(spark, tmp_path):
    df, path = spark.createDataFrame([(1,), (2,)], "a int"), str(tmp_path / "t")
    append_run(df, path, "2024-01-01T00:00:00", "run")
    append_run(df, path, "other", "run")
    append_run(df.limit(0), path, "2024-01-01T00:00:00", "run")
    assert {r.run for r in read_run_table(spark, path, df.schema).collect()} == {"other"}


def test_newest_change_of_a_batch_wins(spark, sf001):
    row = read_table(spark, sf001, "customer_master").limit(1).withColumn("last_updated", F.lit(dt.datetime(2024, 3, 1)))
    newer = row.withColumn("last_updated", F.lit(dt.datetime(2024, 3, 2))).withColumn("account_status", F.lit("CLOSED"))
    staged = customer_change_batch()(newer.unionByName(row))["stg_customer"].collect()
    assert [(r.account_status, r.last_updated.day) for r in staged] == [("CLOSED", 2)]
