"""Loan jobs: landed feed ingest and validation, pricing, risk scoring with upsert,
status write-back and the daily loan cycle."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_text, parse_ymd
from ..functions.money import currency_text, monthly_payment
from ..functions.text import trim_control
from ..operators.tables import latest_per_key, missing_columns, update_by_key, upsert
from ..session import work_dir
from ..sources.files import all_text_schema, read_landed_lines
from ..sources.tables import append_run, read_table, side_output, write_table
from .common import AS_OF, RUN_TS, ts_lit
from ..functions.dates import midnight_days_before

MODEL_VERSION = "v3.2"
FEED_FIELDS = [
    "application_id", "customer_id", "loan_type", "requested_amount", "term_months", "interest_rate",
    "collateral_type", "collateral_value", "annual_income", "credit_score", "application_date", "status",
]
# Validation order of the checked fields.
CHECKED_FIELDS = [
    "application_id", "customer_id", "loan_type", "requested_amount", "interest_rate", "annual_income",
    "term_months", "credit_score", "collateral_value", "application_date",
]
FEED_SCHEMA = all_text_schema(FEED_FIELDS)
APPLICATION_COLUMNS = [
    "application_id", "customer_id", "loan_type", "requested_amount", "term_months", "interest_rate",
    "annual_income", "credit_score", "employment_years", "existing_debt", "collateral_value",
    "application_date", "status", "risk_score", "last_updated",
]
REQUIRED_COLUMNS = [
    "application_id", "customer_id", "loan_type", "requested_amount", "term_months", "interest_rate",
    "annual_income", "credit_score", "application_date", "status",
]
SCORE_COLUMNS = [
    "application_id", "customer_id", "risk_score", "risk_tier", "dti_ratio", "ltv_ratio", "decision",
    "decision_factors", "scored_at",
]

_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"\A-?[0-9]+\z"


# ---------------------------------------------------------------- landed feed
def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed application CSV files as all-text lines keyed by file name and line number."""
    return read_landed_lines(spark, path, FEED_FIELDS, glob="*.csv").drop("file_modified_at")


def _field_checks(t: dict[str, Column]) -> dict[str, Column]:
    def present(c):
        return c.isNotNull() & (c != "")

    def decimal(c):
        return F.coalesce(c.rlike(_DECIMAL), F.lit(False))

    def integer(c):
        return F.coalesce(c.rlike(_INTEGER), F.lit(False))

    return {
        "application_id": present(t["application_id"]),
        "customer_id": present(t["customer_id"]),
        "loan_type": present(t["loan_type"]),
        "requested_amount": decimal(t["requested_amount"]),
        "interest_rate": decimal(t["interest_rate"]),
        "annual_income": decimal(t["annual_income"]),
        "term_months": integer(t["term_months"]),
        "credit_score": integer(t["credit_score"]),
        "collateral_value": ~present(t["collateral_value"]) | decimal(t["collateral_value"]),
        "application_date": parse_ymd(t["application_date"]).isNotNull(),
    }


def validate_feed(feed: DataFrame) -> DataFrame:
    """Trimmed fields, per-line validity and failed field names; blank lines removed."""
    # Trim once into t_* columns; the checks read those columns instead of re-trimming.
    trimmed = feed.select(
        "file_name", "line_no", *[trim_control(c).alias(f"t_{c}") for c in FEED_FIELDS],
        F.col("application_date").alias("raw_date"),
    )
    t = {c: F.col(f"t_{c}") for c in FEED_FIELDS}
    blank = None
    for c in FEED_FIELDS:
        b = t[c].isNull() | (t[c] == "")
        blank = b if blank is None else (blank & b)
    checks = _field_checks(t)
    failed = F.concat_ws(";", *[F.when(~checks[c], F.lit(c)) for c in CHECKED_FIELDS])
    out = trimmed.filter(~blank).withColumn("__failed", failed)
    out = out.withColumn("failed_fields", F.when(F.col("__failed") != "", F.col("__failed")))
    return out.withColumn("is_valid", F.col("failed_fields").isNull()).drop("__failed")


def _priced_feed(valid: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    amount = F.col("t_requested_amount").cast("double")
    rate = F.col("t_interest_rate").cast("double")
    term = F.col("t_term_months").try_cast("int")
    income = F.col("t_annual_income").cast("double")
    collateral = F.when(F.col("t_collateral_value") != "", F.col("t_collateral_value")).cast("double")
    payment = monthly_payment(amount, rate, term)
    return valid.select(
        F.col("t_application_id").alias("application_id"),
        F.col("t_customer_id").alias("customer_id"),
        F.upper("t_loan_type").alias("loan_type"),
        amount.alias("requested_amount"),
        currency_text(amount).alias("formatted_amount"),
        term.alias("term_months"),
        rate.alias("interest_rate"),
        F.when(income <= 0, F.lit(0.0)).otherwise(F.round(F.try_divide(12.0 * payment, income), 4)).alias("dti_ratio"),
        F.when(collateral > 0, F.round(amount / collateral, 4)).alias("ltv_ratio"),
        parse_ymd("t_application_date").alias("application_date"),
        ts_lit(run_ts).alias("ingested_at"),
        *keep,
    )


def loan_application_ingest(feed: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One staged application per id: its latest valid line (greatest file, then line)."""
    checked = validate_feed(feed).filter(F.col("is_valid"))
    latest = latest_per_key(
        checked.withColumnRenamed("t_application_id", "__id"), ["__id"], ["file_name", "line_no"]
    ).withColumnRenamed("__id", "t_application_id")
    return _priced_feed(latest, run_ts)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number and reason."""
    return validate_feed(feed).filter(~F.col("is_valid")).select(
        "file_name", "line_no", F.col("failed_fields").alias("reason")
    )


def loan_application_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_application_ingest(read_table(spark, root, "loan_application_feed"))


def run_loan_application_ingest(spark: SparkSession, feed: DataFrame, staging_path: str, quarantine_path: str,
                                run_ts: dt.datetime = RUN_TS) -> tuple[str, str]:
    """Append one row per application to staging and write the quarantine, both keyed by run."""
    label = run_ts.isoformat()
    append_run(loan_application_ingest(feed, run_ts), staging_path, label, run_col="run")
    append_run(feed_quarantine(feed), quarantine_path, label, run_col="run")
    return staging_path, quarantine_path


def loan_feed_validation(feed: DataFrame) -> DataFrame:
    """Per non-blank line: validity, failed fields, and whether a later valid line replaces it."""
    checked = validate_feed(feed)
    latest = (
        checked.filter(F.col("is_valid"))
        .groupBy("t_application_id")
        .agg(F.max(F.struct("file_name", "line_no")).alias("__last"))
    )
    j = checked.join(latest, "t_application_id", "left")
    superseded = F.col("is_valid") & (F.struct("file_name", "line_no") != F.col("__last"))
    return j.select(
        "file_name", "line_no", F.col("t_application_id").alias("application_id"),
        "is_valid", "failed_fields", F.coalesce(superseded, F.lit(False)).alias("superseded"),
    )


def loan_feed_validation_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_feed_validation(read_table(spark, root, "loan_application_feed"))


def feed_date_normalization(feed: DataFrame) -> DataFrame:
    """Landed application dates as dates and month/day/year text, blank and invalid separated."""
    t = trim_control("application_date")
    parsed = parse_ymd("application_date")
    status = F.when(t.isNull() | (t == ""), F.lit("BLANK")).when(parsed.isNotNull(), F.lit("OK")).otherwise(F.lit("INVALID"))
    out = feed.select("file_name", "line_no", F.col("application_date").alias("raw_date"), parsed.alias("application_date"), status.alias("date_status"))
    return out.select(
        "file_name", "line_no", "raw_date", "application_date",
        F.when(F.col("date_status") == "OK", date_text("application_date"))
        .when(F.col("date_status") == "BLANK", F.lit("")).alias("date_text"),
        "date_status",
    )


def feed_date_normalization_query(spark: SparkSession, root: str) -> DataFrame:
    return feed_date_normalization(read_table(spark, root, "loan_application_feed"))


_FEED_TRIM = ", ".join(
    f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t_{c}" for c in FEED_FIELDS
)
_YMD_RE = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"


def _parse_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {_YMD_RE}) THEN try_cast(regexp_extract({x}, {_YMD_RE}, 1) || '-' || "
        f"lpad(regexp_extract({x}, {_YMD_RE}, 2), 2, '0') || '-' || lpad(regexp_extract({x}, {_YMD_RE}, 3), 2, '0') AS DATE) END"
    )


_DEC = "'^-?[0-9]+(\\.[0-9]+)?$'"
_INT = "'^-?[0-9]+$'"
_FEED_CHECKED_SQL = f"""
t AS (SELECT file_name, line_no, application_date AS raw_date, {_FEED_TRIM} FROM loan_application_feed),
nb AS (SELECT * FROM t WHERE NOT ({' AND '.join(f"coalesce(t_{c}, '') = ''" for c in FEED_FIELDS)})),
ck AS (SELECT *,
  concat_ws(';',
    CASE WHEN coalesce(t_application_id, '') = '' THEN 'application_id' END,
    CASE WHEN coalesce(t_customer_id, '') = '' THEN 'customer_id' END,
    CASE WHEN coalesce(t_loan_type, '') = '' THEN 'loan_type' END,
    CASE WHEN NOT coalesce(regexp_matches(t_requested_amount, {_DEC}), false) THEN 'requested_amount' END,
    CASE WHEN NOT coalesce(regexp_matches(t_interest_rate, {_DEC}), false) THEN 'interest_rate' END,
    CASE WHEN NOT coalesce(regexp_matches(t_annual_income, {_DEC}), false) THEN 'annual_income' END,
    CASE WHEN NOT coalesce(regexp_matches(t_term_months, {_INT}), false) THEN 'term_months' END,
    CASE WHEN NOT coalesce(regexp_matches(t_credit_score, {_INT}), false) THEN 'credit_score' END,
    CASE WHEN coalesce(t_collateral_value, '') <> '' AND NOT regexp_matches(t_collateral_value, {_DEC}) THEN 'collateral_value' END,
    CASE WHEN ({_parse_sql('t_application_date')}) IS NULL THEN 'application_date' END) AS ff
  FROM nb)
"""

_PAYMENT_SQL = """CASE WHEN {rate} IS NULL THEN NULL WHEN {L} <= 0 OR {n} <= 0 THEN 0.0
  WHEN {rate} <= 0 THEN {L} / {n}
  ELSE round(({L} * ({rate} / 100.0 / 12.0) * pow(1 + {rate} / 100.0 / 12.0, {n})
        / (pow(1 + {rate} / 100.0 / 12.0, {n}) - 1))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END"""


def _r4(expr: str) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38,18), 4)::DOUBLE"


LOAN_FEED_VALIDATION_SQL = f"""
WITH {_FEED_CHECKED_SQL},
v AS (SELECT *, ff = '' AS is_valid FROM ck),
last AS (SELECT t_application_id, max(file_name) AS mf FROM v WHERE is_valid GROUP BY 1),
lastl AS (SELECT v.t_application_id, last.mf, max(line_no) AS ml FROM v JOIN last
          ON v.t_application_id = last.t_application_id AND v.file_name = last.mf WHERE is_valid GROUP BY 1, 2)
SELECT v.file_name, v.line_no, v.t_application_id AS application_id, v.is_valid,
       CASE WHEN v.is_valid THEN NULL ELSE v.ff END AS failed_fields,
       coalesce(v.is_valid AND NOT (v.file_name = l.mf AND v.line_no = l.ml), false) AS superseded
FROM v LEFT JOIN lastl l ON v.t_application_id = l.t_application_id
"""

LOAN_APPLICATION_INGEST_SQL = f"""
WITH {_FEED_CHECKED_SQL},
best AS (SELECT * FROM ck WHERE ff = ''
         QUALIFY row_number() OVER (PARTITION BY t_application_id ORDER BY file_name DESC, line_no DESC) = 1),
p AS (SELECT *, t_requested_amount::DOUBLE AS amt, t_interest_rate::DOUBLE AS rate, t_term_months::INTEGER AS n,
             t_annual_income::DOUBLE AS income, CASE WHEN coalesce(t_collateral_value, '') <> '' THEN t_collateral_value::DOUBLE END AS coll
      FROM best),
q AS (SELECT *, {_PAYMENT_SQL.format(rate='rate', L='amt', n='n')} AS pay FROM p)
SELECT t_application_id AS application_id, t_customer_id AS customer_id, upper(t_loan_type) AS loan_type,
       amt AS requested_amount,
       CASE WHEN amt < 0 THEN '-$' ELSE '$' END || format('{{:,.2f}}', abs(amt)) AS formatted_amount,
       n AS term_months, rate AS interest_rate,
       CASE WHEN income <= 0 THEN 0.0 ELSE {_r4('12 * pay / income')} END AS dti_ratio,
       CASE WHEN coll > 0 THEN {_r4('amt / coll')} END AS ltv_ratio,
       {_parse_sql('t_application_date')} AS application_date,
       TIMESTAMP '2024-04-01 12:00:00' AS ingested_at
FROM q
"""

FEED_DATE_NORMALIZATION_SQL = f"""
WITH t AS (SELECT file_name, line_no, application_date AS raw_date,
                  regexp_replace(application_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS td
           FROM loan_application_feed),
p AS (SELECT *, {_parse_sql('td')} AS d FROM t)
SELECT file_name, line_no, raw_date, d AS application_date,
       CASE WHEN coalesce(td, '') = '' THEN '' WHEN d IS NOT NULL THEN strftime(d, '%m/%d/%Y') END AS date_text,
       CASE WHEN coalesce(td, '') = '' THEN 'BLANK' WHEN d IS NOT NULL THEN 'OK' ELSE 'INVALID' END AS date_status
FROM p
"""


# ---------------------------------------------------------------- pricing and required columns
def priced(apps: DataFrame) -> DataFrame:
    """Applications with payment, both DTI variants and LTV (unrounded DTI kept for scoring)."""
    pay = monthly_payment("requested_amount", "interest_rate", "term_months")
    income = F.col("annual_income")
    debt = F.coalesce(F.col("existing_debt"), F.lit(0.0))
    return apps.withColumn("monthly_payment", pay).withColumns(
        {
            "__dti_ingest": F.when(F.col("monthly_payment").isNull(), F.lit(None).cast("double"))
            .when(income <= 0, F.lit(0.0))
            .otherwise(F.try_divide(12.0 * F.col("monthly_payment"), income)),
            "__dti_scoring": F.when(income <= 0, F.lit(999.0))
            .when(F.col("monthly_payment").isNull(), F.lit(None).cast("double"))
            .otherwise(F.try_divide(12.0 * F.col("monthly_payment") + debt, income)),
            "ltv_ratio": F.when(F.col("collateral_value") > 0, F.round(F.col("requested_amount") / F.col("collateral_value"), 4)),
        }
    )


def loan_pricing(apps: DataFrame) -> DataFrame:
    p = priced(apps)
    return p.select(
        "application_id", "monthly_payment",
        F.round("__dti_ingest", 4).alias("dti_ingest"),
        F.round("__dti_scoring", 4).alias("dti_scoring"),
        "ltv_ratio",
    )


def loan_pricing_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_pricing(read_table(spark, root, "loan_application"))


LOAN_PRICING_SQL = f"""
WITH q AS (SELECT *, {_PAYMENT_SQL.format(rate='interest_rate', L='requested_amount', n='term_months')} AS pay
           FROM loan_application)
SELECT application_id, pay AS monthly_payment,
       CASE WHEN pay IS NULL THEN NULL WHEN annual_income <= 0 THEN 0.0 ELSE {_r4('12 * pay / annual_income')} END AS dti_ingest,
       CASE WHEN annual_income <= 0 THEN 999.0 WHEN pay IS NULL THEN NULL
            ELSE {_r4('(12 * pay + coalesce(existing_debt, 0)) / annual_income')} END AS dti_scoring,
       CASE WHEN collateral_value > 0 THEN {_r4('requested_amount / collateral_value')} END AS ltv_ratio
FROM q
"""


def loan_application_required_check(apps: DataFrame) -> DataFrame:
    """Applications missing a required value, naming the missing columns in schema order."""
    return apps.select("application_id", missing_columns(apps, REQUIRED_COLUMNS).alias("missing_columns")).filter(
        F.col("missing_columns").isNotNull()
    )


def loan_application_required_check_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_application_required_check(read_table(spark, root, "loan_application"))


LOAN_APPLICATION_REQUIRED_CHECK_SQL = "SELECT application_id, missing_columns FROM (SELECT application_id, concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_COLUMNS
) + ") AS missing_columns FROM loan_application) WHERE missing_columns <> ''"


# ---------------------------------------------------------------- risk scoring
def _points(c: Column, ladder: list[tuple[float, int]], otherwise: int, strict: bool = False) -> Column:
    out = None
    for cut, pts in ladder:
        cond = (c < cut) if strict else (c >= cut)
        out = F.when(cond, F.lit(pts)) if out is None else out.when(cond, F.lit(pts))
    return out.otherwise(F.lit(otherwise))


def score_applications(apps: DataFrame, run_ts: dt.datetime = RUN_TS, model_version: str = MODEL_VERSION) -> DataFrame:
    """Rule-based risk model over applications that have an interest rate."""
    p = priced(apps)
    credit = _points(F.col("credit_score"), [(750, 100), (700, 75), (650, 50)], 25)
    employment = _points(F.coalesce(F.col("employment_years"), F.lit(-1)), [(5, 100), (2, 75)], 50)
    dti = _points(F.col("__dti_scoring"), [(0.36, 100), (0.43, 75), (0.50, 50)], 25, strict=True)
    p = p.withColumns({"__c": credit, "__e": employment, "__d": dti})
    score = F.floor((4 * F.col("__c") + 2 * F.col("__e") + 4 * F.col("__d")) / 10).cast("int")
    p = p.withColumn("risk_score", score)
    s = F.col("risk_score")
    return p.select(
        "application_id", "customer_id", "risk_score",
        F.when(s >= 80, "LOW").when(s >= 60, "MEDIUM").otherwise("HIGH").alias("risk_tier"),
        F.round("__dti_scoring", 4).alias("dti_ratio"),
        "ltv_ratio",
        F.when(s >= 70, "AUTO_APPROVE").when(s >= 50, "MANUAL_REVIEW").otherwise("AUTO_DECLINE").alias("decision"),
        F.concat(
            F.lit("credit="), F.col("__c").cast("string"), F.lit(";employment="), F.col("__e").cast("string"),
            F.lit(";dti="), F.col("__d").cast("string"), F.lit(f";model={model_version}"),
        ).alias("decision_factors"),
        ts_lit(run_ts).alias("scored_at"),
    )


def scoring_candidates(apps: DataFrame, customers: DataFrame) -> DataFrame:
    """PENDING_REVIEW applications of known customers."""
    pending = apps.filter(F.col("status") == "PENDING_REVIEW")
    return pending.join(customers.select("customer_id"), "customer_id", "left_semi")


def loan_risk_scoring(apps: DataFrame, customers: DataFrame, scores: DataFrame,
                      run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The score table after upserting this run's scores (null-rate applications are quarantined)."""
    cand = scoring_candidates(apps, customers).filter(F.col("interest_rate").isNotNull())
    fresh = score_applications(cand, run_ts)
    return upsert(scores.select(*SCORE_COLUMNS), fresh, ["application_id"])


def scoring_quarantine(apps: DataFrame) -> DataFrame:
    """What the required-column check reports is what scoring sets aside."""
    return loan_application_required_check(apps)


def loan_risk_scoring_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_risk_scoring(
        read_table(spark, root, "loan_application"),
        read_table(spark, root, "customer_master"),
        read_table(spark, root, "loan_risk_scores"),
    )


_SCORED_SQL = f"""
cand AS (SELECT * FROM loan_application a WHERE status = 'PENDING_REVIEW' AND interest_rate IS NOT NULL
         AND EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id)),
pr AS (SELECT *, {_PAYMENT_SQL.format(rate='interest_rate', L='requested_amount', n='term_months')} AS pay FROM cand),
dt AS (SELECT *, CASE WHEN annual_income <= 0 THEN 999.0 ELSE (12 * pay + coalesce(existing_debt, 0)) / annual_income END AS dti FROM pr),
pt AS (SELECT *,
         CASE WHEN credit_score >= 750 THEN 100 WHEN credit_score >= 700 THEN 75 WHEN credit_score >= 650 THEN 50 ELSE 25 END AS cp,
         CASE WHEN employment_years >= 5 THEN 100 WHEN employment_years >= 2 THEN 75 ELSE 50 END AS ep,
         CASE WHEN dti < 0.36 THEN 100 WHEN dti < 0.43 THEN 75 WHEN dti < 0.50 THEN 50 ELSE 25 END AS dp
       FROM dt),
sc AS (SELECT *, ((4 * cp + 2 * ep + 4 * dp) // 10)::INTEGER AS rs FROM pt),
fresh AS (SELECT application_id, customer_id, rs AS risk_score,
         CASE WHEN rs >= 80 THEN 'LOW' WHEN rs >= 60 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_tier,
         {_r4('dti')} AS dti_ratio,
         CASE WHEN collateral_value > 0 THEN {_r4('requested_amount / collateral_value')} END AS ltv_ratio,
         CASE WHEN rs >= 70 THEN 'AUTO_APPROVE' WHEN rs >= 50 THEN 'MANUAL_REVIEW' ELSE 'AUTO_DECLINE' END AS decision,
         'credit=' || cp || ';employment=' || ep || ';dti=' || dp || ';model=v3.2' AS decision_factors,
         TIMESTAMP '2024-04-01 12:00:00' AS scored_at
       FROM sc),
upserted AS (
  SELECT application_id, customer_id, risk_score, risk_tier, dti_ratio, ltv_ratio, decision, decision_factors, scored_at
  FROM loan_risk_scores s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.application_id = s.application_id)
  UNION ALL SELECT * FROM fresh)
"""

LOAN_RISK_SCORING_SQL = f"WITH {_SCORED_SQL} SELECT * FROM upserted"


# ---------------------------------------------------------------- status write-back
def qualifying_scores(scores: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Scores stamped at or after midnight of the day before ``as_of``."""
    return scores.filter(F.col("scored_at") >= ts_lit(midnight_days_before(as_of, 1)))


def loan_status_update(apps: DataFrame, scores: DataFrame, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The next application table: recent decisions written to status, risk score and update time."""
    recent = qualifying_scores(scores, as_of).select("application_id", "decision", "risk_score")
    return update_by_key(
        apps.select(*APPLICATION_COLUMNS), recent, ["application_id"],
        {"status": F.col("decision"), "risk_score": F.col("risk_score"), "last_updated": ts_lit(run_ts)},
    )


def status_update_log(apps: DataFrame, scores: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The updates actually applied (scores whose application exists)."""
    recent = qualifying_scores(scores, as_of)
    return recent.join(apps.select("application_id"), "application_id", "left_semi").select(
        "application_id", "customer_id", "decision", "risk_score", "scored_at"
    )


def loan_status_update_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_status_update(read_table(spark, root, "loan_application"), read_table(spark, root, "loan_risk_scores"))


def _status_sql(scores_rel: str) -> str:
    return f"""
SELECT a.application_id, a.customer_id, a.loan_type, a.requested_amount, a.term_months, a.interest_rate,
       a.annual_income, a.credit_score, a.employment_years, a.existing_debt, a.collateral_value, a.application_date,
       CASE WHEN q.application_id IS NOT NULL THEN q.decision ELSE a.status END AS status,
       CASE WHEN q.application_id IS NOT NULL THEN q.risk_score ELSE a.risk_score END AS risk_score,
       CASE WHEN q.application_id IS NOT NULL THEN TIMESTAMP '2024-04-01 12:00:00' ELSE a.last_updated END AS last_updated
FROM loan_application a
LEFT JOIN (SELECT * FROM {scores_rel} WHERE scored_at >= TIMESTAMP '2024-03-31 00:00:00') q
  ON a.application_id = q.application_id
"""


LOAN_STATUS_UPDATE_SQL = _status_sql("loan_risk_scores")


# ---------------------------------------------------------------- daily cycle
def run_loan_daily_cycle(spark: SparkSession, root: str, out_dir: str, run_ts: dt.datetime = RUN_TS,
                         as_of: dt.date = AS_OF) -> str:
    """Ingest the feed, upsert scores, write decisions back; returns the next application table path.

    Each step writes a new versioned location keyed by the run, so a rerun after a
    stop recomputes the same state instead of applying updates twice.
    """
    label = run_ts.strftime("%Y%m%dT%H%M%S")
    feed = read_table(spark, root, "loan_application_feed")
    run_loan_application_ingest(spark, feed, os.path.join(out_dir, "stg_loan_application"),
                                os.path.join(out_dir, "loan_feed_quarantine"), run_ts)
    apps = read_table(spark, root, "loan_application")
    customers = read_table(spark, root, "customer_master")
    side_output(scoring_quarantine(apps), os.path.join(out_dir, "scoring_quarantine"), label)
    scores_path = os.path.join(out_dir, "loan_risk_scores", f"run={label}")
    write_table(loan_risk_scoring(apps, customers, read_table(spark, root, "loan_risk_scores"), run_ts), scores_path)
    scores = spark.read.parquet(scores_path)
    side_output(status_update_log(apps, scores, as_of), os.path.join(out_dir, "loan_status_update_log"), label)
    apps_path = os.path.join(out_dir, "loan_application", f"run={label}")
    write_table(loan_status_update(apps, scores, as_of, run_ts), apps_path)
    return apps_path


def loan_daily_cycle_query(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(run_loan_daily_cycle(spark, root, work_dir(spark, "loan_daily_cycle")))


LOAN_DAILY_CYCLE_SQL = f"WITH {_SCORED_SQL} " + _status_sql("upserted")
