"""Regulatory jobs: disclosure extract, portfolio compliance report, adverse-action
summary, retention archive and purge, and the quarter close."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.address import zip3
from ..functions.dates import months_before
from ..functions.money import currency_text, to_cents
from ..operators.tables import delete_where
from ..session import work_dir
from ..sources.files import write_delimited_extract
from ..sources.tables import append_run, read_run_table, read_table, write_table
from .common import AS_OF, PERIOD_END, PERIOD_START, RUN_TS, date_lit, ts_lit

RETENTION_MONTHS = 84
QUARTER = "2024-Q1"
REPORT_COLUMNS = ["report_id", "report_type", "quarter", "generated_at", "report_data"]
REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("generated_at", T.TimestampNTZType()),
    T.StructField("report_data", T.StringType()),
])


def _in_period(c: str, start: dt.date, end: dt.date):
    return F.col(c).between(date_lit(start), date_lit(end))


# ---------------------------------------------------------------- disclosure extract
def cfpb_extract(apps: DataFrame, scores: DataFrame, customers: DataFrame, actions: DataFrame,
                 start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Applications in the period with action taken, location, tract and income bracket."""
    in_period = apps.filter(_in_period("application_date", start, end)).select(
        "application_id", "customer_id", "loan_type", "requested_amount", "application_date", "status"
    )
    denied = (
        actions.filter(_in_period("adverse_action_date", start, end))
        .select("application_id").distinct().withColumn("__denied", F.lit(True))
    )
    j = (
        in_period.join(scores.select("application_id", "decision"), "application_id", "left")
        .join(denied, "application_id", "left")
        .join(customers.select("customer_id", "state_code", "zip_code", "annual_income",
                               F.lit(True).alias("__has_customer")), "customer_id", "left")
    )
    income = F.col("annual_income")
    return j.select(
        "application_id", "loan_type",
        currency_text("requested_amount").alias("requested_amount"),
        F.date_format("application_date", "MM/dd/yyyy").alias("application_date"),
        F.when(F.col("__denied"), F.lit("DENIED")).otherwise(F.coalesce("decision", "status")).alias("action_taken"),
        "state_code",
        zip3("zip_code").alias("census_tract"),
        F.when(income.isNull(), "NOT_REPORTED").when(income < 50000, "LOW").when(income < 100000, "MEDIUM")
        .otherwise("HIGH").alias("income_bracket"),
        F.lit(f"{start.isoformat()} to {end.isoformat()}").alias("report_period"),
    )


def cfpb_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return cfpb_extract(
        read_table(spark, root, "loan_application"), read_table(spark, root, "loan_risk_scores"),
        read_table(spark, root, "customer_master"), read_table(spark, root, "adverse_actions"),
    )


def write_cfpb_extract(extract: DataFrame, out_dir: str, end: dt.date = PERIOD_END) -> str:
    return write_delimited_extract(extract, os.path.join(out_dir, f"cfpb_hmda_{end.strftime('%Y%m%d')}.csv"), sep="|")


def _money_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || format('{{:,.2f}}', abs({x})) END"


CFPB_EXTRACT_SQL = f"""
WITH a AS (SELECT * FROM loan_application WHERE application_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
d AS (SELECT DISTINCT application_id FROM adverse_actions
      WHERE adverse_action_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT a.application_id, a.loan_type, {_money_sql('a.requested_amount')} AS requested_amount,
       strftime(a.application_date, '%m/%d/%Y') AS application_date,
       CASE WHEN d.application_id IS NOT NULL THEN 'DENIED' ELSE coalesce(s.decision, a.status) END AS action_taken,
       c.state_code,
       CASE WHEN length(c.zip_code) >= 3 THEN substr(c.zip_code, 1, 3) END AS census_tract,
       CASE WHEN c.annual_income IS NULL THEN 'NOT_REPORTED' WHEN c.annual_income < 50000 THEN 'LOW'
            WHEN c.annual_income < 100000 THEN 'MEDIUM' ELSE 'HIGH' END AS income_bracket,
       '2024-01-01 to 2024-03-31' AS report_period
FROM a LEFT JOIN loan_risk_scores s ON a.application_id = s.application_id
       LEFT JOIN d ON a.application_id = d.application_id
       LEFT JOIN customer_master c ON a.customer_id = c.customer_id
"""


# ---------------------------------------------------------------- portfolio report
def loan_type_portfolio_aggregate(portfolio: DataFrame) -> DataFrame:
    """Per loan type (case kept): count, exact volume, mean risk, declines and delinquency counts."""
    dpd = F.col("days_past_due")
    return portfolio.groupBy("loan_type").agg(
        F.count(F.lit(1)).cast("int").alias("total_loans"),
        F.sum(to_cents("requested_amount")).cast("double").alias("total_volume"),
        F.avg("risk_score").alias("avg_risk"),
        F.count_if(F.col("decision") == "AUTO_DECLINE").cast("int").alias("decline_count"),
        F.count_if(dpd > 30).cast("int").alias("delinquent_30"),
        F.count_if(dpd > 60).cast("int").alias("delinquent_60"),
        F.count_if(dpd > 90).cast("int").alias("delinquent_90"),
    )


def loan_type_portfolio_aggregate_query(spark: SparkSession, root: str) -> DataFrame:
    return loan_type_portfolio_aggregate(read_table(spark, root, "loan_portfolio_view"))


def _rate(count_col: str):
    total = F.col("total_loans")
    return F.when(total > 0, F.round(F.col(count_col) / total, 4)).otherwise(F.lit(0.0))


def occ_compliance_report(portfolio: DataFrame, quarter: str = QUARTER) -> DataFrame:
    """Per loan type: count, volume, decline rate and cumulative delinquency rates."""
    agg = loan_type_portfolio_aggregate(portfolio)
    return agg.select(
        "loan_type", "total_loans", "total_volume",
        _rate("decline_count").alias("decline_rate"),
        _rate("delinquent_30").alias("delinquency_rate_30"),
        _rate("delinquent_60").alias("delinquency_rate_60"),
        _rate("delinquent_90").alias("delinquency_rate_90"),
        F.lit(quarter).alias("quarter"),
    )


def occ_compliance_report_query(spark: SparkSession, root: str) -> DataFrame:
    return occ_compliance_report(read_table(spark, root, "loan_portfolio_view"))


LOAN_TYPE_PORTFOLIO_AGGREGATE_SQL = """
SELECT loan_type, count(*)::INTEGER AS total_loans,
       sum(round(requested_amount::VARCHAR::DECIMAL(38,18), 2)::DECIMAL(18,2))::DOUBLE AS total_volume,
       avg(risk_score) AS avg_risk,
       count_if(decision = 'AUTO_DECLINE')::INTEGER AS decline_count,
       count_if(days_past_due > 30)::INTEGER AS delinquent_30,
       count_if(days_past_due > 60)::INTEGER AS delinquent_60,
       count_if(days_past_due > 90)::INTEGER AS delinquent_90
FROM loan_portfolio_view GROUP BY loan_type
"""


def _rate_sql(c: str) -> str:
    return f"CASE WHEN total_loans > 0 THEN round(({c}::DOUBLE / total_loans)::VARCHAR::DECIMAL(38,18), 4)::DOUBLE ELSE 0.0 END"


OCC_COMPLIANCE_REPORT_SQL = f"""
WITH g AS ({LOAN_TYPE_PORTFOLIO_AGGREGATE_SQL})
SELECT loan_type, total_loans, total_volume, {_rate_sql('decline_count')} AS decline_rate,
       {_rate_sql('delinquent_30')} AS delinquency_rate_30, {_rate_sql('delinquent_60')} AS delinquency_rate_60,
       {_rate_sql('delinquent_90')} AS delinquency_rate_90, '2024-Q1' AS quarter
FROM g
"""


# ---------------------------------------------------------------- adverse actions
def adverse_action_summary(actions: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Per application: actions dated in the period, latest date, its code, any notice sent."""
    inp = actions.filter(_in_period("adverse_action_date", start, end))
    agg = inp.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.max(F.struct("adverse_action_date", "adverse_action_code")).alias("__last"),
        F.max(F.col("notice_sent") == "Y").alias("notice_sent"),
    )
    return agg.select(
        "application_id", "actions",
        F.col("__last.adverse_action_date").alias("latest_action_date"),
        F.col("__last.adverse_action_code").alias("latest_code"),
        F.coalesce("notice_sent", F.lit(False)).alias("notice_sent"),
    )


def adverse_action_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return adverse_action_summary(read_table(spark, root, "adverse_actions"))


ADVERSE_ACTION_SUMMARY_SQL = """
SELECT application_id, count(*)::BIGINT AS actions, max(adverse_action_date) AS latest_action_date,
       arg_max(adverse_action_code, (adverse_action_date, adverse_action_code)) AS latest_code,
       coalesce(bool_or(notice_sent = 'Y'), false) AS notice_sent
FROM adverse_actions WHERE adverse_action_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY application_id
"""


# ---------------------------------------------------------------- archive and purge
def retention_cutoff(as_of: dt.date = AS_OF, retention_months: int = RETENTION_MONTHS) -> dt.datetime:
    return months_before(as_of, retention_months)


def regulatory_archive(reports: DataFrame, as_of: dt.date = AS_OF, retention_months: int = RETENTION_MONTHS) -> DataFrame:
    """Reports generated inside the retention window, newest first, unchanged."""
    cutoff = ts_lit(retention_cutoff(as_of, retention_months))
    return reports.filter(F.col("generated_at") >= cutoff).select(*REPORT_COLUMNS).orderBy(
        F.col("generated_at").desc(), F.col("report_id").asc()
    )


def regulatory_archive_query(spark: SparkSession, root: str) -> DataFrame:
    return regulatory_archive(read_table(spark, root, "compliance_reports"))


def write_regulatory_archive(archive: DataFrame, out_dir: str, as_of: dt.date = AS_OF) -> str:
    return write_delimited_extract(archive, os.path.join(out_dir, f"regulatory_archive_{as_of.strftime('%Y%m%d')}.csv"))


def regulatory_retention_purge(reports: DataFrame, as_of: dt.date = AS_OF, retention_months: int = RETENTION_MONTHS) -> DataFrame:
    """The reports that remain after deleting those generated before the retention window."""
    cutoff = ts_lit(retention_cutoff(as_of, retention_months))
    return delete_where(reports.select(*REPORT_COLUMNS), F.col("generated_at") < cutoff)


def regulatory_retention_purge_query(spark: SparkSession, root: str) -> DataFrame:
    return regulatory_retention_purge(read_table(spark, root, "compliance_reports"))


def run_regulatory_retention(spark: SparkSession, root: str, out_dir: str, as_of: dt.date = AS_OF,
                             retention_months: int = RETENTION_MONTHS) -> dict[str, str]:
    """Write the archive file first, then the purged table as the next version.

    The purge is computed from the same input as the archive and is written only
    after the archive write has finished.
    """
    reports = read_table(spark, root, "compliance_reports")
    archive_path = write_regulatory_archive(regulatory_archive(reports, as_of, retention_months), out_dir, as_of)
    purged = regulatory_retention_purge(reports, as_of, retention_months)
    next_path = write_table(purged, os.path.join(out_dir, "compliance_reports", f"as_of={as_of.isoformat()}"))
    return {"archive": archive_path, "compliance_reports": next_path}


REGULATORY_ARCHIVE_SQL = """
SELECT report_id, report_type, quarter, generated_at, report_data FROM compliance_reports
WHERE generated_at >= TIMESTAMP '2017-04-01 00:00:00' ORDER BY generated_at DESC, report_id
"""

REGULATORY_RETENTION_PURGE_SQL = """
SELECT report_id, report_type, quarter, generated_at, report_data FROM compliance_reports
WHERE NOT coalesce(generated_at < TIMESTAMP '2017-04-01 00:00:00', false)
"""


# ---------------------------------------------------------------- quarter close
def run_quarter_end_reporting(spark: SparkSession, root: str, out_dir: str, as_of: dt.date = AS_OF,
                              start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                              quarter: str = QUARTER, run_ts: dt.datetime = RUN_TS) -> dict[str, str]:
    """Disclosure extract file, compliance report rows and the retention archive file."""
    extract = cfpb_extract(
        read_table(spark, root, "loan_application"), read_table(spark, root, "loan_risk_scores"),
        read_table(spark, root, "customer_master"), read_table(spark, root, "adverse_actions"), start, end,
    )
    paths = {"cfpb_extract": write_cfpb_extract(extract, out_dir, end)}
    report = occ_compliance_report(read_table(spark, root, "loan_portfolio_view"), quarter)
    paths["occ_compliance_report"] = append_run(report, os.path.join(out_dir, "occ_compliance_report"), quarter, run_col="run_quarter")
    archive = regulatory_archive(read_table(spark, root, "compliance_reports"), as_of)
    paths["regulatory_archive"] = write_regulatory_archive(archive, out_dir, as_of)
    return paths


def quarter_end_reporting_query(spark: SparkSession, root: str) -> DataFrame:
    """Runs the quarter close and reports each output with the rows it holds."""
    from ..sources.files import all_text_schema, read_delimited_extract

    paths = run_quarter_end_reporting(spark, root, work_dir(spark, "quarter_end_reporting"))
    extract_cols = ["application_id", "loan_type", "requested_amount", "application_date", "action_taken",
                    "state_code", "census_tract", "income_bracket", "report_period"]
    parts = [
        read_delimited_extract(spark, paths["cfpb_extract"], all_text_schema(extract_cols)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("cfpb_extract").alias("output"), F.lit(paths["cfpb_extract"]).alias("location"), "rows"),
        read_run_table(spark, paths["occ_compliance_report"],
                       occ_compliance_report(read_table(spark, root, "loan_portfolio_view")).schema, "run_quarter")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("occ_compliance_report").alias("output"), F.lit(paths["occ_compliance_report"]).alias("location"), "rows"),
        read_delimited_extract(spark, paths["regulatory_archive"], REPORT_SCHEMA).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("regulatory_archive").alias("output"), F.lit(paths["regulatory_archive"]).alias("location"), "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
