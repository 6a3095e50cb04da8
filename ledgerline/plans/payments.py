"""Payment jobs: balance lookup, reconciliation, discrepancy report, settlement,
amount normalization, reference audit and fiscal-quarter reporting."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import fiscal_quarter, midnight_days_before
from ..functions.identity import account_number_valid, luhn_valid
from ..functions.money import CENTS, amount_valid, currency_text, to_cents
from ..operators.tables import spread, update_by_key
from ..session import work_dir
from ..sources.files import write_csv_report
from ..sources.tables import append_run, read_run_table, read_table, write_table
from .common import AS_OF, RECON_DATE, RUN_TS, date_lit, ts_lit

TOLERANCE = 0.01
SETTLEMENT_THRESHOLD = 5000.00
MAX_ALLOWED = 100000.00
REPORT_DATE = "2024-04-01"
BALANCE_ORDER = ["due_date", "monthly_payment_due", "outstanding_balance", "days_past_due", "customer_id"]


def unique_payments(payments: DataFrame) -> DataFrame:
    """Payments once per payment_id (repeated deliveries are exact copies)."""
    return payments.dropDuplicates(["payment_id"])


# ---------------------------------------------------------------- balance lookup
def reference_balances(balances: DataFrame, as_of: dt.date = RECON_DATE) -> DataFrame:
    """One statement per loan among those due on or before ``as_of``: latest due date, then
    greatest amount due, balance, days past due and customer id; plus the statement count."""
    eligible = balances.filter(F.col("due_date") <= date_lit(as_of))
    best = F.max(F.struct(*[F.col(c) for c in BALANCE_ORDER])).alias("__b")
    agg = eligible.groupBy("loan_id").agg(best, F.count(F.lit(1)).alias("statements"))
    return agg.select(
        "loan_id", "__b.customer_id", "__b.outstanding_balance", "__b.monthly_payment_due", "__b.due_date",
        "__b.days_past_due", "statements",
    )


def loan_balance_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return reference_balances(read_table(spark, root, "loan_balance"))


LOAN_BALANCE_LOOKUP_SQL = """
SELECT loan_id, customer_id, outstanding_balance, monthly_payment_due, due_date, days_past_due, statements
FROM (SELECT *, count(*) OVER (PARTITION BY loan_id)::BIGINT AS statements,
             row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC, monthly_payment_due DESC,
                                outstanding_balance DESC, days_past_due DESC, customer_id DESC) AS rn
      FROM loan_balance WHERE due_date <= DATE '2024-03-31')
WHERE rn = 1
"""


# ---------------------------------------------------------------- restatements
def loan_balance_restatements(balances: DataFrame) -> DataFrame:
    """Each loan and due date that is stated with different amounts due, compared in cents."""
    due = to_cents("monthly_payment_due")
    stated = balances.groupBy("loan_id", "due_date").agg(F.min(due).alias("low"), F.max(due).alias("high"), F.count_distinct(due).alias("amounts"))
    return stated.filter("amounts > 1").select(
        "loan_id", "due_date", F.col("low").cast("double").alias("lowest_due"), F.col("high").cast("double").alias("highest_due"),
        (F.col("high") - F.col("low")).cast("double").alias("difference"), "amounts")


def loan_balance_restatements_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_balance_restatements(read_table(spark, root, "loan_balance"))


LOAN_BALANCE_RESTATEMENTS_SQL = """
SELECT loan_id, due_date, min(due)::DOUBLE AS lowest_due, max(due)::DOUBLE AS highest_due,
       (max(due) - min(due))::DOUBLE AS difference, count(DISTINCT due)::BIGINT AS amounts
FROM (SELECT loan_id, due_date, round(monthly_payment_due::VARCHAR::DECIMAL(38,18), 2)::DECIMAL(18,2) AS due FROM loan_balance)
GROUP BY loan_id, due_date HAVING count(DISTINCT due) > 1
"""


# ---------------------------------------------------------------- reconciliation
def classify(paid_cents, due_cents, tolerance: float):
    tol = F.lit(tolerance).cast(CENTS)
    return (
        F.when(due_cents.isNull(), F.lit("UNMATCHED"))
        .when(F.abs(paid_cents - due_cents) <= tol, F.lit("MATCHED"))
        .when(paid_cents > due_cents + tol, F.lit("OVERPAYMENT"))
        .otherwise(F.lit("UNDERPAYMENT"))
    )


def _reconciled(joined: DataFrame, tolerance: float, reconciled_at) -> DataFrame:
    paid = to_cents("payment_amount")
    due = to_cents("monthly_payment_due")
    return joined.select(
        "payment_id", "loan_id", "customer_id",
        paid.cast("double").alias("payment_amount"),
        due.cast("double").alias("amount_due"),
        F.abs(paid - due).cast("double").alias("variance"),
        classify(paid, due, tolerance).alias("match_status"),
        reconciled_at.alias("reconciled_at"),
    )


def payment_match(payments: DataFrame, balances: DataFrame, recon_date: dt.date = RECON_DATE,
                  tolerance: float = TOLERANCE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Reconcile the day's unreconciled payments against each loan's reference balance."""
    todays = unique_payments(
        payments.filter((F.col("payment_date") == date_lit(recon_date)) & (F.col("reconciled") == "N"))
    ).select("payment_id", "loan_id", "customer_id", "payment_amount")
    ref = reference_balances(balances, recon_date).select("loan_id", "monthly_payment_due")
    return _reconciled(todays.join(ref, "loan_id", "left"), tolerance, ts_lit(run_ts))


def payment_match_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_match(read_table(spark, root, "incoming_payments"), read_table(spark, root, "loan_balance"))


#: Payments of one loan that one task reads together.
LOAN_PAYMENTS = 20_000


def match_as_of_payment_date(payments: DataFrame, balances: DataFrame, tolerance: float = TOLERANCE,
                             reconciled_at=None) -> DataFrame:
    """Reconcile each unreconciled payment against its loan's balance as of its own payment date.

    Payments and statements of a loan are read once in date order, so a loan with many of both
    makes no row for each pair of them.  Repeated deliveries of a payment follow each other there.
    """
    columns = ["payment_id", "loan_id", "customer_id", "payment_amount"]
    pays = payments.filter(F.col("reconciled") == "N").select(
        *columns, F.col("payment_date").alias("__on"), F.lit(True).alias("__paid"))
    stated = balances.filter(F.col("loan_id").isNotNull() & F.col("due_date").isNotNull()).select(
        "loan_id", F.col("due_date").alias("__on"), F.lit(False).alias("__paid"),
        F.struct("due_date", "monthly_payment_due", "outstanding_balance", "days_past_due").alias("__b"),
    )
    # A loan with very many payments is cut into parts, each with all its statements.
    busy = payments.groupBy("loan_id").agg(F.ceil(F.count(F.lit(1)) / LOAN_PAYMENTS).cast("int").alias("__parts")).filter("__parts > 1")
    parts = F.coalesce("__parts", F.lit(1))
    pays = pays.join(F.broadcast(busy), "loan_id", "left").withColumn("__part", F.pmod(F.xxhash64("payment_id"), parts).cast("int")).drop("__parts")
    stated = stated.join(F.broadcast(busy), "loan_id", "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    # A statement due on the day of a payment counts for it.
    in_order = Window.partitionBy("loan_id", "__part").orderBy("__on", "__paid", "payment_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = spread(pays.unionByName(stated, allowMissingColumns=True), payments.count(), "loan_id", "__part")
    again = F.col("__paid") & F.lag("__paid", 1, False).over(in_order) & F.col("payment_id").eqNullSafe(F.lag("payment_id").over(in_order))
    best = rows.select("*", F.max("__b").over(so_far).alias("__best"), again.alias("__again")).filter("__paid and not __again")
    best = best.select(*columns, F.col("__best.monthly_payment_due").alias("monthly_payment_due"))
    return _reconciled(best, tolerance, reconciled_at if reconciled_at is not None else F.localtimestamp())


PAYMENT_MATCH_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM incoming_payments
           WHERE payment_date = DATE '2024-03-31' AND reconciled = 'N'),
b AS (SELECT loan_id, monthly_payment_due FROM loan_balance WHERE due_date <= DATE '2024-03-31'
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC, monthly_payment_due DESC,
                                 outstanding_balance DESC, days_past_due DESC) = 1),
c AS (SELECT p.payment_id, p.loan_id, p.customer_id,
             round(p.payment_amount::VARCHAR::DECIMAL(38,18), 2)::DECIMAL(18,2) AS paid,
             round(b.monthly_payment_due::VARCHAR::DECIMAL(38,18), 2)::DECIMAL(18,2) AS due
      FROM p LEFT JOIN b ON p.loan_id = b.loan_id)
SELECT payment_id, loan_id, customer_id, paid::DOUBLE AS payment_amount, due::DOUBLE AS amount_due,
       abs(paid - due)::DOUBLE AS variance,
       CASE WHEN due IS NULL THEN 'UNMATCHED' WHEN abs(paid - due) <= 0.01 THEN 'MATCHED'
            WHEN paid > due + 0.01 THEN 'OVERPAYMENT' ELSE 'UNDERPAYMENT' END AS match_status,
       TIMESTAMP '2024-04-01 12:00:00' AS reconciled_at
FROM c
"""


def run_payment_match(spark: SparkSession, root: str, reconciliation_path: str,
                      recon_date: dt.date = RECON_DATE, run_ts: dt.datetime = RUN_TS) -> str:
    """Append the reconciliation rows; a rerun for the same date replaces its own rows."""
    matched = payment_match(read_table(spark, root, "incoming_payments"), read_table(spark, root, "loan_balance"),
                            recon_date, TOLERANCE, run_ts)
    _append_reconciliation(matched, reconciliation_path, recon_date, run_ts.strftime("%Y%m%dT%H%M%S"))
    return reconciliation_path


def _append_reconciliation(matched: DataFrame, path: str, recon_date: dt.date, run: str) -> DataFrame:
    """Add the payments that no earlier run of this date has reconciled; returns all rows of the date.

    A rerun replaces only its own rows, so what earlier runs matched stays on record.
    """
    day = f"{path}/recon_date={recon_date.isoformat()}"
    earlier = read_run_table(matched.sparkSession, day, matched.schema, "run").filter(F.col("run") != run)
    append_run(matched.join(earlier.select("payment_id"), "payment_id", "left_anti").select(*matched.columns), day, run, "run")
    return read_run_table(matched.sparkSession, day, matched.schema, "run").drop("run")


# ---------------------------------------------------------------- discrepancy report
def payment_discrepancy(reconciliation: DataFrame, as_of: dt.date = AS_OF, report_date: str = REPORT_DATE) -> DataFrame:
    """Non-matched payments reconciled since midnight yesterday, amounts as currency text."""
    recent = reconciliation.filter(
        (F.col("match_status") != "MATCHED") & (F.col("reconciled_at") >= ts_lit(midnight_days_before(as_of, 1)))
    )
    return recent.select(
        "payment_id", "loan_id", "customer_id",
        currency_text("payment_amount").alias("payment_amount"),
        currency_text("amount_due").alias("amount_due"),
        currency_text("variance").alias("variance"),
        F.col("match_status").alias("discrepancy_type"),
        F.lit(report_date).alias("report_date"),
    )


def payment_discrepancy_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_discrepancy(payment_match_query(spark, root))


def write_discrepancy_report(report: DataFrame, out_dir: str, report_date: str = REPORT_DATE) -> str:
    return write_csv_report(report, os.path.join(out_dir, f"discrepancy_report_{report_date}.csv"))


def _money_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || format('{{:,.2f}}', abs({x})) END"


PAYMENT_DISCREPANCY_SQL = f"""
WITH m AS ({PAYMENT_MATCH_SQL})
SELECT payment_id, loan_id, customer_id, {_money_sql('payment_amount')} AS payment_amount,
       {_money_sql('amount_due')} AS amount_due, {_money_sql('variance')} AS variance,
       match_status AS discrepancy_type, '2024-04-01' AS report_date
FROM m WHERE match_status <> 'MATCHED' AND reconciled_at >= TIMESTAMP '2024-03-31 00:00:00'
"""


# ---------------------------------------------------------------- settlement
def payment_settlement(reconciliation: DataFrame, threshold: float = SETTLEMENT_THRESHOLD,
                       run_ts: dt.datetime = RUN_TS, existing_settlements: DataFrame | None = None) -> DataFrame:
    """Settlements for MATCHED payments not yet settled: AUTO up to the threshold, else MANUAL_REVIEW."""
    matched = reconciliation.filter(F.col("match_status") == "MATCHED")
    if "settlement_status" in reconciliation.columns:
        matched = matched.filter(F.col("settlement_status").isNull())
    if existing_settlements is not None:
        matched = matched.join(existing_settlements.select("payment_id"), "payment_id", "left_anti")
    return matched.select(
        "payment_id", "loan_id",
        F.col("payment_amount").alias("settlement_amount"),
        F.when(F.col("payment_amount") <= F.lit(threshold), F.lit("AUTO")).otherwise(F.lit("MANUAL_REVIEW")).alias("settlement_type"),
        ts_lit(run_ts).alias("settled_at"),
    )


def mark_reconciled(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Next incoming payments: every row of a settled payment becomes reconciled 'Y',
    dated when it was settled."""
    settled = settlements.groupBy("payment_id").agg(F.min("settled_at").alias("settled_at"))
    return update_by_key(payments, settled, ["payment_id"],
                         {"reconciled": F.lit("Y"), "reconciled_date": F.col("settled_at")})


def payment_settlement_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_settlement(payment_match_query(spark, root))


PAYMENT_SETTLEMENT_SQL = f"""
WITH m AS ({PAYMENT_MATCH_SQL})
SELECT payment_id, loan_id, payment_amount AS settlement_amount,
       CASE WHEN payment_amount <= 5000.00 THEN 'AUTO' ELSE 'MANUAL_REVIEW' END AS settlement_type,
       TIMESTAMP '2024-04-01 12:00:00' AS settled_at
FROM m WHERE match_status = 'MATCHED'
"""


def run_payment_daily_cycle(spark: SparkSession, payments: DataFrame, balances: DataFrame, out_dir: str,
                            recon_date: dt.date = RECON_DATE, as_of: dt.date = AS_OF,
                            report_date: str = REPORT_DATE, run_ts: dt.datetime = RUN_TS) -> dict[str, str]:
    """Reconcile, report, settle and mark payments reconciled; returns the written paths.

    Each write is keyed by run and settlements are anti-joined with those of earlier
    runs, so repeating the cycle (also after a stop between writes) settles nothing twice.
    """
    label = run_ts.strftime("%Y%m%dT%H%M%S")
    recon_path = os.path.join(out_dir, "payment_reconciliation")
    matched = payment_match(payments, balances, recon_date, TOLERANCE, run_ts)
    recon = _append_reconciliation(matched, recon_path, recon_date, label)
    report_path = write_discrepancy_report(payment_discrepancy(recon, as_of, report_date), out_dir, report_date)
    settle_path = os.path.join(out_dir, "payment_settlement")
    settlement_schema = payment_settlement(recon).schema
    earlier = read_run_table(spark, settle_path, settlement_schema).filter(F.col("run") != label)
    settlements = payment_settlement(recon, SETTLEMENT_THRESHOLD, run_ts, earlier)
    append_run(settlements, settle_path, label, run_col="run")
    # Every settlement on record is applied, so payments settled by a run that stopped
    # before this write are marked too; re-marking gives the same values.
    all_settled = read_run_table(spark, settle_path, settlement_schema)
    payments_path = os.path.join(out_dir, "incoming_payments", f"run={label}")
    write_table(mark_reconciled(payments, all_settled), payments_path)
    return {"reconciliation": recon_path, "report": report_path, "settlements": settle_path, "payments": payments_path,
            "run": label, "settlement_schema": settlement_schema}


def payment_daily_cycle_query(spark: SparkSession, root: str) -> DataFrame:
    paths = run_payment_daily_cycle(spark, read_table(spark, root, "incoming_payments"),
                                    read_table(spark, root, "loan_balance"), work_dir(spark, "payment_daily_cycle"))
    settled = read_run_table(spark, paths["settlements"], paths["settlement_schema"])
    return settled.filter(F.col("run") == paths["run"]).drop("run")


PAYMENT_DAILY_CYCLE_SQL = PAYMENT_SETTLEMENT_SQL


# ---------------------------------------------------------------- amounts, references, fiscal calendar
def payment_amount_normalization(payments: DataFrame, max_allowed: float = MAX_ALLOWED) -> DataFrame:
    p = unique_payments(payments)
    return p.select(
        "payment_id",
        F.round("payment_amount", 2).alias("amount_rounded"),
        currency_text("payment_amount").alias("amount_text"),
        amount_valid("payment_amount", max_allowed).alias("amount_valid"),
    )


def payment_amount_normalization_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_amount_normalization(read_table(spark, root, "incoming_payments"))


PAYMENT_AMOUNT_NORMALIZATION_SQL = f"""
SELECT payment_id, round(payment_amount::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS amount_rounded,
       {_money_sql('payment_amount')} AS amount_text,
       coalesce(NOT isnan(payment_amount) AND NOT isinf(payment_amount) AND payment_amount > 0
                AND payment_amount <= 100000.00, false) AS amount_valid
FROM (SELECT DISTINCT ON (payment_id) * FROM incoming_payments)
"""


def payment_reference_audit(payments: DataFrame) -> DataFrame:
    p = unique_payments(payments)
    return p.select(
        "payment_id", "reference_num",
        account_number_valid("reference_num").alias("is_account_number"),
        luhn_valid("reference_num").alias("luhn_valid"),
    )


def payment_reference_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_reference_audit(read_table(spark, root, "incoming_payments"))


_D = "regexp_replace(reference_num, '[^0-9]', '', 'g')"
_DIG = f"substr({_D}, length({_D}) - i, 1)::INTEGER"
PAYMENT_REFERENCE_AUDIT_SQL = f"""
SELECT payment_id, reference_num,
       coalesce(regexp_matches(upper(regexp_replace(reference_num, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                               '^[A-Z]{{2}}[0-9]{{10}}$'), false) AS is_account_number,
       coalesce(length({_D}) > 0 AND list_sum(list_transform(range(length({_D})),
                lambda i: CASE WHEN i % 2 = 0 THEN {_DIG} WHEN {_DIG} * 2 > 9 THEN {_DIG} * 2 - 9 ELSE {_DIG} * 2 END)) % 10 = 0,
                false) AS luhn_valid
FROM (SELECT DISTINCT ON (payment_id) * FROM incoming_payments)
"""


def payment_fiscal_calendar(payments: DataFrame) -> DataFrame:
    p = unique_payments(payments)
    return p.select("payment_id", "payment_date", fiscal_quarter("payment_date").alias("fiscal_quarter"))


def payment_fiscal_calendar_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_fiscal_calendar(read_table(spark, root, "incoming_payments"))


_FQ_SQL = """CASE WHEN payment_date IS NOT NULL THEN 'Q' || ((((month(payment_date) + 2) % 12) // 3) + 1)
   || '-FY' || (year(payment_date) + CASE WHEN month(payment_date) >= 10 THEN 1 ELSE 0 END) END"""

PAYMENT_FISCAL_CALENDAR_SQL = f"""
SELECT payment_id, payment_date, {_FQ_SQL} AS fiscal_quarter
FROM (SELECT DISTINCT ON (payment_id) * FROM incoming_payments)
"""


def payment_fiscal_quarter_summary(payments: DataFrame) -> DataFrame:
    """Payments, exact volume and mean amount per fiscal quarter and payment method."""
    p = unique_payments(payments).withColumn("fiscal_quarter", fiscal_quarter("payment_date"))
    agg = p.groupBy("fiscal_quarter", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(to_cents("payment_amount")).alias("__total"),
        F.count_if(F.col("reconciled") == "Y").alias("reconciled"),
    )
    return agg.select(
        "fiscal_quarter", "payment_method", "payments",
        F.col("__total").cast("double").alias("total_amount"),
        F.round(F.col("__total") / F.col("payments"), 2).cast("double").alias("avg_amount"),
        "reconciled",
    )


def payment_fiscal_quarter_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_fiscal_quarter_summary(read_table(spark, root, "incoming_payments"))


PAYMENT_FISCAL_QUARTER_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_FQ_SQL} AS fiscal_quarter,
                  (round(payment_amount::VARCHAR::DECIMAL(38,18), 2) * 100)::BIGINT AS cents
           FROM (SELECT DISTINCT ON (payment_id) * FROM incoming_payments)),
g AS (SELECT fiscal_quarter, payment_method, count(*)::BIGINT AS payments, sum(cents)::BIGINT AS tc,
             count_if(reconciled = 'Y')::BIGINT AS reconciled
      FROM p GROUP BY 1, 2)
SELECT fiscal_quarter, payment_method, payments, tc / 100.0 AS total_amount,
       (sign(tc) * ((2 * abs(tc) + payments) // (2 * payments))) / 100.0 AS avg_amount, reconciled
FROM g
"""
