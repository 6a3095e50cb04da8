"""What loans owe: payments applied to statements, arrears, and moves between delinquency buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import to_cents
from ..operators.running import running_total
from ..operators.tables import latest_per_key
from ..sources.tables import read_table
from .common import AS_OF, date_lit

#: Upper days past due of each bucket but the last.
BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90")]
LAST_BUCKET = "91+"
#: Above any sum of cents: where the part of a payment ends that no statement takes.
_NO_LIMIT = 2**62


def _cents(column: str) -> Column:
    return (to_cents(column) * 100).cast("bigint")


def _dollars(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast("double")


def statements_due(balances: DataFrame) -> DataFrame:
    """Each loan's statements with an amount due, as cents of the loan's total: ``(due_from, due_to]``.

    Of several amounts stated for one due date the greatest counts.  A loan has at most one row for
    each date, so its rows can be summed in one task.
    """
    stated = balances.groupBy("loan_id", "due_date").agg(F.max(_cents("monthly_payment_due")).alias("due")).where("due > 0")
    upto = Window.partitionBy("loan_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = stated.withColumn("due_to", F.sum("due").over(upto))
    return summed.select("loan_id", "due_date", (F.col("due_to") - F.col("due")).alias("due_from"), "due_to")


def payments_received(payments: DataFrame) -> DataFrame:
    """Payments above 0, once each, in cents."""
    # Repeated deliveries are exact copies, so grouping by all three columns leaves one row per payment.
    once = payments.groupBy("loan_id", "payment_date", "payment_id").agg(F.max(_cents("payment_amount")).alias("paid"))
    return once.where("paid > 0")


def payment_allocation(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Which payment paid which statement: a loan's payments, oldest first, fill its statements, oldest due first.

    Payments and statements of a loan are laid end to end as amounts; where a payment's stretch
    overlaps a statement's, the overlap is what it pays.  What lies beyond the last statement is
    one more row with a null due date.
    """
    paid = running_total(payments_received(payments), ["loan_id"], ["payment_date", "payment_id"], "paid", "paid_to")
    paid = paid.withColumn("paid_from", F.col("paid_to") - F.col("paid"))
    due = statements_due(balances)
    beyond = due.groupBy("loan_id").agg(F.max("due_to").alias("due_from")).select(
        "loan_id", F.lit(None).cast("date").alias("due_date"), "due_from", F.lit(_NO_LIMIT).alias("due_to"))
    due = due.unionByName(beyond).withColumnRenamed("loan_id", "due_loan")
    overlap = (F.col("loan_id") == F.col("due_loan")) & (F.col("paid_from") < F.col("due_to")) & (F.col("due_from") < F.col("paid_to"))
    applied = F.when(F.col("due_loan").isNull(), F.col("paid")).otherwise(
        F.least("paid_to", "due_to") - F.greatest("paid_from", "due_from"))
    return paid.join(due, overlap, "left").select(
        "payment_id", "loan_id", "due_date", _dollars(F.col("paid")).alias("payment_amount"), _dollars(applied).alias("amount_applied"))


def payment_allocation_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_allocation(read_table(spark, root, "incoming_payments"), read_table(spark, root, "loan_balance"))


_PAID_SQL = """SELECT DISTINCT loan_id, payment_date, payment_id,
       (round(payment_amount::VARCHAR::DECIMAL(38,18), 2) * 100)::BIGINT AS paid FROM incoming_payments"""
_DUE_SQL = """SELECT loan_id, due_date, max((round(monthly_payment_due::VARCHAR::DECIMAL(38,18), 2) * 100)::BIGINT) AS due
       FROM loan_balance GROUP BY 1, 2"""
PAYMENT_ALLOCATION_SQL = f"""
WITH p AS (SELECT *, sum(paid) OVER (PARTITION BY loan_id ORDER BY payment_date, payment_id)::BIGINT AS pe
           FROM ({_PAID_SQL}) WHERE paid > 0),
s AS (SELECT *, sum(due) OVER (PARTITION BY loan_id ORDER BY due_date)::BIGINT AS se FROM ({_DUE_SQL}) WHERE due > 0),
t AS (SELECT loan_id, max(se) AS total FROM s GROUP BY 1)
SELECT payment_id, p.loan_id, due_date, paid / 100.0 AS payment_amount,
       (least(pe, se) - greatest(pe - paid, se - due)) / 100.0 AS amount_applied
FROM p JOIN s ON p.loan_id = s.loan_id AND pe - paid < se AND se - due < pe
UNION ALL
SELECT payment_id, p.loan_id, NULL, paid / 100.0, (pe - greatest(pe - paid, coalesce(total, 0))) / 100.0
FROM p LEFT JOIN t ON p.loan_id = t.loan_id WHERE pe > coalesce(total, 0)
"""


def _latest_statement(balances: DataFrame) -> DataFrame:
    """One statement per loan and due date: the greatest amount due, then balance, then days past due."""
    slim = balances.select("loan_id", "due_date", "monthly_payment_due", "outstanding_balance", "days_past_due")
    return latest_per_key(slim, ["loan_id", "due_date"], ["monthly_payment_due", "outstanding_balance", "days_past_due"])


def loan_arrears(payments: DataFrame, balances: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans that still owe on statements due before ``as_of``, with the days past due that they last stated.

    Only the sum of a loan's payments matters here: it fills the statements from the oldest on.
    """
    before = balances.where(F.col("due_date") < date_lit(as_of))
    total = payments_received(payments.where(F.col("payment_date") <= date_lit(as_of))).groupBy("loan_id").agg(F.sum("paid").alias("paid"))
    owed = statements_due(before).join(total, "loan_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0)))
    unpaid = owed.where("due_to > paid").groupBy("loan_id").agg(
        F.sum(F.col("due_to") - F.greatest("due_from", "paid")).alias("owing"), F.min("due_date").alias("oldest_due_date"))
    stated = _latest_statement(before).groupBy("loan_id").agg(F.max_by("days_past_due", "due_date").alias("stated_days_past_due"))
    return unpaid.join(stated, "loan_id").select(
        "loan_id", _dollars(F.col("owing")).alias("amount_overdue"), "oldest_due_date",
        F.date_diff(date_lit(as_of), "oldest_due_date").alias("days_overdue"), "stated_days_past_due")


def loan_arrears_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_arrears(read_table(spark, root, "incoming_payments"), read_table(spark, root, "loan_balance"))


LOAN_ARREARS_SQL = f"""
WITH s AS (SELECT *, sum(due) OVER (PARTITION BY loan_id ORDER BY due_date)::BIGINT AS se
           FROM ({_DUE_SQL}) WHERE due > 0 AND due_date < DATE '2024-04-01'),
p AS (SELECT loan_id, sum(paid)::BIGINT AS paid FROM ({_PAID_SQL}) WHERE paid > 0 AND payment_date <= DATE '2024-04-01' GROUP BY 1),
l AS (SELECT loan_id, days_past_due FROM loan_balance WHERE due_date < DATE '2024-04-01'
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC, monthly_payment_due DESC,
                                 outstanding_balance DESC, days_past_due DESC) = 1)
SELECT loan_id, sum(se - greatest(se - due, coalesce(paid, 0)))::BIGINT / 100.0 AS amount_overdue, min(due_date) AS oldest_due_date,
       date_diff('day', min(due_date), DATE '2024-04-01')::INTEGER AS days_overdue, any_value(days_past_due) AS stated_days_past_due
FROM s LEFT JOIN p USING (loan_id) JOIN l USING (loan_id) WHERE se > coalesce(paid, 0) GROUP BY loan_id
"""


def _bucket(days: Column) -> Column:
    return F.coalesce(*[F.when(days <= last, F.lit(name)) for last, name in BUCKETS], F.lit(LAST_BUCKET))


def delinquency_roll_rates(balances: DataFrame) -> DataFrame:
    """Moves between delinquency buckets from each statement to the loan's next one, with balances and rates."""
    following = Window.partitionBy("loan_id").orderBy("due_date")
    steps = _latest_statement(balances).select(
        _bucket(F.col("days_past_due")).alias("from_bucket"),
        _bucket(F.lead("days_past_due").over(following)).alias("to_bucket"),
        F.lead("due_date").over(following).isNotNull().alias("moved"),
        to_cents("outstanding_balance").alias("balance"))
    moves = steps.where("moved").groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("balance").cast("double").alias("balance"))
    rate = F.col("moves").cast("decimal(20,0)") / F.sum("moves").over(Window.partitionBy("from_bucket"))
    return moves.withColumn("roll_rate", F.round(rate, 4).cast("double"))


def delinquency_roll_rates_query(spark: SparkSession, root: str) -> DataFrame:
    return delinquency_roll_rates(read_table(spark, root, "loan_balance"))


_BUCKET_SQL = "CASE WHEN {0} <= 30 THEN '0-30' WHEN {0} <= 60 THEN '31-60' WHEN {0} <= 90 THEN '61-90' ELSE '91+' END"
DELINQUENCY_ROLL_RATES_SQL = f"""
WITH s AS (SELECT * FROM loan_balance
           QUALIFY row_number() OVER (PARTITION BY loan_id, due_date ORDER BY monthly_payment_due DESC, outstanding_balance DESC,
                                      days_past_due DESC) = 1),
m AS (SELECT days_past_due AS a, lead(days_past_due) OVER (PARTITION BY loan_id ORDER BY due_date) AS b,
             (round(outstanding_balance::VARCHAR::DECIMAL(38,18), 2) * 100)::BIGINT AS cents FROM s),
g AS (SELECT {_BUCKET_SQL.format('a')} AS from_bucket, {_BUCKET_SQL.format('b')} AS to_bucket, count(*)::BIGINT AS moves,
             sum(cents)::BIGINT / 100.0 AS balance FROM m WHERE b IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(moves) OVER (PARTITION BY from_bucket)::BIGINT AS n FROM g)
SELECT from_bucket, to_bucket, moves, balance, ((20000 * moves + n) // (2 * n)) / 10000.0 AS roll_rate FROM t
"""
