"""Settlement of matched payments as they arrive, each exactly once across stops and restarts.

A batch makes two writes: its settlements, then its payments with the settled ones marked.  The
first is the decision.  Once it is complete it is never repeated: a batch that runs again after
a stop reads it back and only repeats the second, so no payment gets another settlement or time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import spread
from ..plans.payments import mark_reconciled, match_as_of_payment_date, payment_settlement
from ..session import ship_package, work_dir
from ..sources.tables import path_exists, read_run_table, read_table, table_path
from .keyed_sink import stream_table

SETTLEMENT_SCHEMA = "payment_id string, loan_id string, settlement_amount double, settlement_type string, settled_at timestamp_ntz"


def settlements(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every settlement on record, with the batch that made it."""
    schema = spark.createDataFrame([], SETTLEMENT_SCHEMA).schema
    return read_run_table(spark, os.path.join(sink_dir, "payment_settlement"), schema, "batch_id")


def payments_table(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """The payments received so far; those settled are marked reconciled."""
    return read_run_table(spark, os.path.join(sink_dir, "incoming_payments"), schema, "batch_id").drop("batch_id")


def settle_batch(batch: DataFrame, batch_id: int, balances: DataFrame, sink_dir: str) -> None:
    """Settle the batch's matched payments that no earlier batch has settled, then write its payments."""
    spark = batch.sparkSession
    decided = os.path.join(sink_dir, "payment_settlement", f"batch_id={batch_id}")
    if not path_exists(spark, os.path.join(decided, "_SUCCESS")):
        earlier = settlements(spark, sink_dir).where(F.col("batch_id").cast("bigint") < batch_id)
        matched = match_as_of_payment_date(batch, balances)
        payment_settlement(matched, run_ts=dt.datetime.now(), existing_settlements=earlier).write.mode("overwrite").parquet(decided)
    # Deliveries of one payment are copies, so this batch or an earlier one has settled it if any will.
    rows = batch.count()
    marked = mark_reconciled(spread(batch, rows, "payment_id"), spread(settlements(spark, sink_dir), rows, "payment_id"))
    marked.write.mode("overwrite").parquet(os.path.join(sink_dir, "incoming_payments", f"batch_id={batch_id}"))


def run_payment_settlement_stream(payments: DataFrame, balances: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Settle all payments that have arrived, then stop; the next run goes on from the checkpoint."""
    ship_package(payments.sparkSession)
    query = payments.writeStream.foreachBatch(lambda batch, n: settle_batch(batch, n, balances, sink_dir))
    query.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def payment_settlement_stream_query(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "payment_settlement_stream")
    arriving = stream_table(spark, table_path(root, "incoming_payments"))
    run_payment_settlement_stream(arriving, read_table(spark, root, "loan_balance"), os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    return settlements(spark, os.path.join(base, "sink")).drop("batch_id")
