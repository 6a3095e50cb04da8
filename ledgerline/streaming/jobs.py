"""Streaming jobs: customer changes, address corrections, the application feed and
payment reconciliation, each restartable from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import latest_per_key
from ..plans.addresses import CORRECTION_ORDER, STANDARDIZED_COLUMNS, standardize_corrections
from ..plans.common import BATCH_DATE
from ..plans.customers import customer_extract
from ..plans.loans import _priced_feed, validate_feed
from ..plans.payments import match_as_of_payment_date
from ..session import work_dir
from ..sources.tables import table_path
from .keyed_sink import read_all, read_keyed, run_to_end, sink_schema, stream_table

CUSTOMER_STREAM_COLUMNS = ["customer_id", "full_name", "ssn_masked", "email", "phone_primary", "full_address",
                           "account_status", "credit_score", "etl_load_ts"]
INGEST_COLUMNS = ["application_id", "customer_id", "loan_type", "requested_amount", "formatted_amount", "term_months",
                  "interest_rate", "dti_ratio", "ltv_ratio", "application_date", "ingested_at"]
MATCH_COLUMNS = ["payment_id", "loan_id", "customer_id", "payment_amount", "amount_due", "variance", "match_status",
                 "reconciled_at"]


def _now():
    return F.localtimestamp()


# ---------------------------------------------------------------- customers
def customer_change_batch(batch_date: dt.date = BATCH_DATE):
    def fn(batch: DataFrame) -> dict[str, DataFrame]:
        # A batch may hold several changes of one customer; only the newest is staged.
        newest = latest_per_key(batch, ["customer_id"], ["last_updated"])
        staged = customer_extract(newest, batch_date).withColumn("etl_load_ts", _now())
        keep = newest.select("customer_id", "last_updated")
        return {"stg_customer": staged.join(keep, "customer_id")}

    return fn


def run_customer_change_stream(spark: SparkSession, source: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    run_to_end(source, customer_change_batch(), sink_dir, checkpoint_dir)


def customer_change_table(spark: SparkSession, sink_dir: str, schema=None) -> DataFrame:
    """Latest staged row per customer (greatest last_updated, then latest batch)."""
    return read_keyed(spark, sink_dir, "stg_customer", ["customer_id"], ["last_updated", "batch_id"], CUSTOMER_STREAM_COLUMNS,
                      schema)


def customer_change_stream_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "customer_change_stream")
    src = stream_table(spark, table_path(root, "customer_master"))
    run_customer_change_stream(spark, src, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    schema = sink_schema(spark, customer_change_batch(), src.schema, "stg_customer")
    return customer_change_table(spark, os.path.join(base, "sink"), schema)


# ---------------------------------------------------------------- address corrections
def address_batch(batch: DataFrame) -> dict[str, DataFrame]:
    return {"stg_address_standardized": standardize_corrections(batch, _now())}


def address_standardization_table(spark: SparkSession, sink_dir: str, schema=None) -> DataFrame:
    """Per customer the line with the greatest received_at, file name, line number; late
    lines with older timestamps never replace newer ones."""
    return read_keyed(spark, sink_dir, "stg_address_standardized", ["customer_id"], CORRECTION_ORDER + ["batch_id"],
                      STANDARDIZED_COLUMNS, schema)


def address_standardization_stream_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "address_standardization_stream")
    src = stream_table(spark, table_path(root, "address_corrections"))
    run_to_end(src, address_batch, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    schema = sink_schema(spark, address_batch, src.schema, "stg_address_standardized")
    return address_standardization_table(spark, os.path.join(base, "sink"), schema)


# ---------------------------------------------------------------- application feed
def loan_feed_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Validate and price every line of the batch; invalid lines go to quarantine."""
    checked = validate_feed(batch)
    valid = checked.filter(F.col("is_valid"))
    priced = _priced_feed(valid, dt.datetime(1970, 1, 1), keep=("file_name", "line_no")).withColumn("ingested_at", _now())
    quarantine = checked.filter(~F.col("is_valid")).select("file_name", "line_no", F.col("failed_fields").alias("reason"))
    return {"stg_loan_application": priced, "loan_feed_quarantine": quarantine}


def loan_feed_table(spark: SparkSession, sink_dir: str, schema=None) -> DataFrame:
    return read_keyed(spark, sink_dir, "stg_loan_application", ["application_id"], ["file_name", "line_no"], INGEST_COLUMNS,
                      schema)


def loan_feed_quarantine(spark: SparkSession, sink_dir: str, schema=None) -> DataFrame:
    return read_all(spark, sink_dir, "loan_feed_quarantine", ["file_name", "line_no", "reason"], schema)


def loan_feed_stream_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "loan_feed_stream")
    src = stream_table(spark, table_path(root, "loan_application_feed"))
    run_to_end(src, loan_feed_batch, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    schema = sink_schema(spark, loan_feed_batch, src.schema, "stg_loan_application")
    return loan_feed_table(spark, os.path.join(base, "sink"), schema)


# ---------------------------------------------------------------- payments
def payment_match_batch(balances: DataFrame):
    def fn(batch: DataFrame) -> dict[str, DataFrame]:
        return {"payment_reconciliation": match_as_of_payment_date(batch, balances, reconciled_at=_now())}

    return fn


def payment_match_table(spark: SparkSession, sink_dir: str, schema=None) -> DataFrame:
    """One row per payment: its first reconciliation (repeated deliveries are dropped)."""
    return read_keyed(spark, sink_dir, "payment_reconciliation", ["payment_id"], [-F.col("batch_id")], MATCH_COLUMNS, schema)


def payment_match_stream_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "payment_match_stream")
    balances = spark.read.parquet(table_path(root, "loan_balance"))
    src = stream_table(spark, table_path(root, "incoming_payments"))
    run_to_end(src, payment_match_batch(balances), os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    schema = sink_schema(spark, payment_match_batch(balances), src.schema, "payment_reconciliation")
    return payment_match_table(spark, os.path.join(base, "sink"), schema)
