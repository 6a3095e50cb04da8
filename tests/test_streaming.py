"""Stream jobs: stop, land more files, restart from the checkpoint; the final tables
equal the batch jobs over everything that arrived, with nothing counted twice."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.plans import loans, payments
from ledgerline.session import work_dir
from ledgerline.streaming import jobs as sj
from ledgerline.streaming.keyed_sink import start_keyed_stream, stream_table

from .compare import rows_of

CORRECTION_SCHEMA = ("customer_id string, address_line1 string, address_line2 string, city string, state_code string, "
                     "zip_code string, file_name string, line_no int, received_at timestamp_ntz")


def land(spark, rows, schema, landing, arrival):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"arrival={arrival}"))


def run(spark, landing, batch_fn, sink, ckpt, once=False):
    src = stream_table(spark, landing, max_files_per_trigger=1)
    q = start_keyed_stream(src, batch_fn, sink, ckpt, available_now=not once, once=once)
    q.awaitTermination()


def table(df, drop):
    return rows_of([tuple(r) for r in df.drop(drop).collect()])


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_feed_stream_quarantines_once(spark):
    base = work_dir(spark, "test-feed-stream")
    landing, sink, ckpt = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in loans.FEED_FIELDS)

    # Made-up feed lines: a resent application, a bad amount, a blank line, an impossible date.
    def line(f, n, app_id, amount, date):
        return (f, n, app_id, "C1", " auto ", amount, "36", "5.5", "car", "", "50000", "700", date, "NEW")

    a = [line("d1.csv", 2, "A1", "1000.00", "2024-3-1"), line("d1.csv", 3, "A2", "n/a", "2024-03-01"),
         ("d1.csv", 4) + (None,) * 12]
    b = [line("d2.csv", 2, "A1", "2000.00", "2024-03-02"), line("d2.csv", 3, "A3", "10", "2024-02-30")]
    land(spark, a, schema, landing, 1)
    run(spark, landing, sj.loan_feed_batch, sink, ckpt, once=True)
    land(spark, b, schema, landing, 2)
    run(spark, landing, sj.loan_feed_batch, sink, ckpt)
    streamed = sj.loan_feed_table(spark, sink)
    everything = spark.createDataFrame(a + b, schema)
    assert table(streamed, "ingested_at") == table(loans.loan_application_ingest(everything), "ingested_at")
    q = sorted((r.file_name, r.line_no, r.reason) for r in sj.loan_feed_quarantine(spark, sink).collect())
    assert q == [("d1.csv", 3, "requested_amount"), ("d2.csv", 3, "application_date")]


def test_payment_stream_drops_repeated_deliveries(spark):
    base = work_dir(spark, "test-payment-stream")
    landing, sink, ckpt = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    schema = ("payment_id string, loan_id string, customer_id string, payment_amount double, payment_date date, "
              "payment_method string, reference_num string, reconciled string, reconciled_date timestamp_ntz")
    # Made-up payments: P1 is delivered twice, P3 is already reconciled.
    p1 = ("P1", "L1", "C1", 100.0, dt.date(2024, 3, 31), "ach", None, "N", None)
    p2 = ("P2", "L1", "C1", 50.0, dt.date(2024, 2, 15), "ach", None, "N", None)
    p3 = ("P3", "L2", "C2", 10.0, dt.date(2024, 3, 31), "ach", None, "Y", None)
    balances = spark.createDataFrame(
        [("L1", "C1", 1000.0, 100.0, dt.date(2024, 3, 1), 0), ("L1", "C1", 1000.0, 60.0, dt.date(2024, 2, 1), 0)],
        "loan_id string, customer_id string, outstanding_balance double, monthly_payment_due double, due_date date, days_past_due int",
    )
    fn = sj.payment_match_batch(balances)
    land(spark, [p1, p3], schema, landing, 1)
    run(spark, landing, fn, sink, ckpt, once=True)
    land(spark, [p1, p2], schema, landing, 2)
    run(spark, landing, fn, sink, ckpt)
    got = {r.payment_id: (r.match_status, r.amount_due) for r in sj.payment_match_table(spark, sink).collect()}
    assert got == {"P1": ("MATCHED", 100.0), "P2": ("UNDERPAYMENT", 60.0)}
    everything = spark.createDataFrame([p1, p3, p1, p2], schema)
    assert table(sj.payment_match_table(spark, sink), "reconciled_at") == table(
        payments.match_as_of_payment_date(everything, balances), "reconciled_at")


def test_feed_stream_survives_failure_between_writes(spark):
    from pyspark.sql import functions as F

    base = work_dir(spark, "test-feed-crash")
    landing, sink, ckpt = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    marker = os.path.join(base, "failed-once")
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in loans.FEED_FIELDS)

    def line(f, n, app_id, amount):
        return (f, n, app_id, "C1", "AUTO", amount, "12", "6", "", "", "60000", "720", "2024-03-01", "NEW")

    def failing_once(batch):
        outs = sj.loan_feed_batch(batch)
        if not os.path.exists(marker):
            # Simulated crash: the staging write succeeds, the quarantine write fails.
            open(marker, "w").close()
            outs["loan_feed_quarantine"] = outs["loan_feed_quarantine"].withColumn(
                "reason", F.raise_error(F.lit("simulated failure")))
        return outs

    a = [line("d1.csv", 2, "A1", "100"), line("d1.csv", 3, "A2", "bad")]
    b = [line("d2.csv", 2, "A2", "300"), line("d2.csv", 3, "A3", "x1")]
    land(spark, a, schema, landing, 1)
    land(spark, b, schema, landing, 2)
    try:
        run(spark, landing, failing_once, sink, ckpt)
    except Exception:
        pass
    assert os.path.exists(marker)
    run(spark, landing, failing_once, sink, ckpt)
    everything = spark.createDataFrame(a + b, schema)
    assert table(sj.loan_feed_table(spark, sink), "ingested_at") == table(loans.loan_application_ingest(everything), "ingested_at")
    q = sorted((r.file_name, r.line_no) for r in sj.loan_feed_quarantine(spark, sink).collect())
    assert q == [("d1.csv", 3), ("d2.csv", 3)]
    staged = spark.read.parquet(os.path.join(sink, "stg_loan_application"))
    assert staged.count() == staged.select("file_name", "line_no").distinct().count()


def test_customer_stream_restart(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.plans import customers

    base = work_dir(spark, "test-customer-stream")
    landing, sink, ckpt = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    cm = spark.read.parquet(os.path.join(sf001, "customer_master.parquet"))
    first = cm.filter(F.col("customer_id") < "CUS0000000130")
    rest = cm.filter(~(F.col("customer_id") < "CUS0000000130"))
    first.coalesce(1).write.parquet(os.path.join(landing, "arrival=1"))
    run(spark, landing, sj.customer_change_batch(), sink, ckpt, once=True)
    rest.coalesce(1).write.parquet(os.path.join(landing, "arrival=2"))
    run(spark, landing, sj.customer_change_batch(), sink, ckpt)
    run(spark, landing, sj.customer_change_batch(), sink, ckpt)
    got = sj.customer_change_table(spark, sink)
    expected = customers.customer_extract(cm).select(*sj.CUSTOMER_STREAM_COLUMNS)
    assert table(got, "etl_load_ts") == table(expected, "etl_load_ts")
