"""Customer jobs: incremental extract, validation, identity audit, masking,
contact standardization, the versioned customer dimension and quality reporting."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import abbreviate_street, clean_upper, zip4, zip5
from ..functions.identity import (
    email_valid,
    mask_keep_last,
    phone_valid,
    ssn_formatted,
    ssn_masked,
    ssn_valid,
    zip_valid,
)
from ..functions.text import join_present, trim_control
from ..operators.keys import surrogate_keys
from ..operators.scd import current_versions, detect_changes, history_apply, scd2_apply
from ..operators.tables import rule_errors
from ..session import work_dir
from ..sources.tables import append_run, read_run_table, read_table, side_output, write_table
from .common import BATCH_DATE, EFFECTIVE_DATE, RUN_TS, ts_lit

STAGING_COLUMNS = [
    "customer_id", "full_name", "ssn_masked", "date_of_birth", "email", "phone_primary",
    "full_address", "account_status", "credit_score", "customer_since", "etl_load_ts",
]
DIM_TRACKED = ["full_name", "email", "account_status", "credit_score"]
DIM_COLUMNS = [
    "dim_customer_sk", "customer_id", "full_name", "ssn_masked", "email", "account_status",
    "credit_score", "eff_start_date", "eff_end_date", "is_current",
]
VALIDATION_RULES = ("INVALID_SSN;", "INVALID_EMAIL;", "INVALID_PHONE;", "INVALID_ZIP;")


# ---------------------------------------------------------------- extract
def full_address():
    street = join_present(" ", F.col("address_line1"), F.col("address_line2"))
    state_zip = join_present(" ", F.col("state_code"), F.col("zip_code"))
    return join_present(", ", street, F.col("city"), state_zip)


def stage_customers(customers: DataFrame, run_ts: dt.datetime = RUN_TS, keep: tuple = ()) -> DataFrame:
    """Customers shaped for the staging table, with the columns ``keep`` besides."""
    return customers.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        ssn_masked("ssn").alias("ssn_masked"),
        "date_of_birth",
        F.lower("email").alias("email"),
        "phone_primary",
        full_address().alias("full_address"),
        "account_status",
        "credit_score",
        "customer_since",
        ts_lit(run_ts).alias("etl_load_ts"),
        *keep,
    )


def customer_extract(customers: DataFrame, batch_date: dt.date = BATCH_DATE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Customers changed since ``batch_date`` midnight, shaped for the staging table."""
    return stage_customers(customers.filter(F.col("last_updated") >= ts_lit(batch_date)), run_ts)


def customer_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_extract(read_table(spark, root, "customer_master"))


def run_customer_extract(spark: SparkSession, root: str, staging_path: str,
                         batch_date: dt.date = BATCH_DATE, run_ts: dt.datetime = RUN_TS) -> str:
    """Append the extract to the staging table; a rerun for the same batch date replaces its rows."""
    staged = customer_extract(read_table(spark, root, "customer_master"), batch_date, run_ts)
    return append_run(staged, staging_path, batch_date.isoformat(), run_col="batch_date")


_SSN_DIGITS = "regexp_replace(ssn, '[^0-9]', '', 'g')"
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

STAGED_CUSTOMERS_SQL = f"""
SELECT customer_id,
       first_name || ' ' || last_name AS full_name,
       CASE WHEN length({_SSN_DIGITS}) = 9 THEN '***-**-' || right({_SSN_DIGITS}, 4) END AS ssn_masked,
       date_of_birth,
       lower(email) AS email,
       phone_primary,
       CASE WHEN address_line1 IS NOT NULL OR address_line2 IS NOT NULL OR city IS NOT NULL
                 OR state_code IS NOT NULL OR zip_code IS NOT NULL
            THEN concat_ws(', ',
                 CASE WHEN address_line1 IS NOT NULL OR address_line2 IS NOT NULL
                      THEN concat_ws(' ', address_line1, address_line2) END,
                 city,
                 CASE WHEN state_code IS NOT NULL OR zip_code IS NOT NULL
                      THEN concat_ws(' ', state_code, zip_code) END) END AS full_address,
       account_status,
       credit_score,
       customer_since,
       TIMESTAMP '2024-04-01 12:00:00' AS etl_load_ts
FROM customer_master
WHERE last_updated >= TIMESTAMP '2024-01-15 00:00:00'
"""

CUSTOMER_EXTRACT_SQL = STAGED_CUSTOMERS_SQL


# ---------------------------------------------------------------- validation
def identity_checks(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ssn_valid": ssn_valid("ssn"),
            "email_valid": email_valid("email"),
            "phone_valid": phone_valid("phone_primary"),
            "zip_valid": zip_valid("zip_code"),
        }
    )


def customer_validation(customers: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Validation of every ACTIVE customer: four flags, PASS/FAIL and the failed rule codes."""
    active = identity_checks(customers.filter(F.col("account_status") == "ACTIVE"))
    flags = ["ssn_valid", "email_valid", "phone_valid", "zip_valid"]
    errors = rule_errors(list(zip(VALIDATION_RULES, [F.col(f) for f in flags])))
    all_ok = F.col("ssn_valid") & F.col("email_valid") & F.col("phone_valid") & F.col("zip_valid")
    return active.select(
        "customer_id",
        *flags,
        F.when(all_ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("validation_status"),
        F.when(~all_ok, errors).alias("validation_errors"),
        ts_lit(run_ts).alias("validated_at"),
    )


def customer_validation_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_validation(read_table(spark, root, "customer_master"))


def split_validation(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results table rows, reject table rows) from one validation pass."""
    passed = validated.filter(F.col("validation_status") == "PASS").drop("validation_errors")
    rejects = validated.filter(F.col("validation_status") == "FAIL").select(
        "customer_id", "validation_errors", F.col("validated_at").alias("flagged_at")
    )
    return passed, rejects


def run_customer_validation(spark: SparkSession, root: str, results_path: str, rejects_path: str,
                            run_ts: dt.datetime = RUN_TS) -> tuple[str, str]:
    """Write PASS rows to the results table and FAIL rows to the reject table (one scan, persisted)."""
    validated = customer_validation(read_table(spark, root, "customer_master"), run_ts).persist()
    passed, rejects = split_validation(validated)
    label = run_ts.isoformat()
    append_run(passed, results_path, label, run_col="run")
    side_output(rejects, rejects_path, label)
    validated.unpersist()
    return results_path, rejects_path


_CHECKS_SQL = f"""
  coalesce(regexp_matches(replace(ssn, '-', ''), '^[0-9]{{9}}$')
           AND substr(replace(ssn, '-', ''), 1, 3) NOT IN ('000', '666')
           AND substr(replace(ssn, '-', ''), 1, 1) <> '9'
           AND substr(replace(ssn, '-', ''), 4, 2) <> '00'
           AND substr(replace(ssn, '-', ''), 6, 4) <> '0000', false) AS ssn_valid,
  coalesce(contains(email, '@'), false) AS email_valid,
  coalesce(length(regexp_replace(phone_primary, '[^0-9]', '', 'g')) = 10, false) AS phone_valid,
  coalesce(regexp_matches(zip_code, '^[0-9]{{5}}(-[0-9]{{4}})?$'), false) AS zip_valid
"""

CUSTOMER_VALIDATION_SQL = f"""
WITH c AS (SELECT customer_id, {_CHECKS_SQL} FROM customer_master WHERE account_status = 'ACTIVE')
SELECT customer_id, ssn_valid, email_valid, phone_valid, zip_valid,
       CASE WHEN ssn_valid AND email_valid AND phone_valid AND zip_valid THEN 'PASS' ELSE 'FAIL' END AS validation_status,
       CASE WHEN NOT (ssn_valid AND email_valid AND phone_valid AND zip_valid) THEN
         (CASE WHEN ssn_valid THEN '' ELSE 'INVALID_SSN;' END) ||
         (CASE WHEN email_valid THEN '' ELSE 'INVALID_EMAIL;' END) ||
         (CASE WHEN phone_valid THEN '' ELSE 'INVALID_PHONE;' END) ||
         (CASE WHEN zip_valid THEN '' ELSE 'INVALID_ZIP;' END) END AS validation_errors,
       TIMESTAMP '2024-04-01 12:00:00' AS validated_at
FROM c
"""


# ---------------------------------------------------------------- identity audit and masking
def customer_identity_audit(customers: DataFrame) -> DataFrame:
    """Validity flags and a canonical SSN on every customer row."""
    return identity_checks(customers).select(
        "customer_id", "ssn_valid", ssn_formatted("ssn").alias("ssn_formatted"),
        "email_valid", "phone_valid", "zip_valid",
    )


def customer_identity_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_audit(read_table(spark, root, "customer_master"))


CUSTOMER_IDENTITY_AUDIT_SQL = f"""
SELECT customer_id,
       coalesce(regexp_matches(replace(ssn, '-', ''), '^[0-9]{{9}}$')
           AND substr(replace(ssn, '-', ''), 1, 3) NOT IN ('000', '666')
           AND substr(replace(ssn, '-', ''), 1, 1) <> '9'
           AND substr(replace(ssn, '-', ''), 4, 2) <> '00'
           AND substr(replace(ssn, '-', ''), 6, 4) <> '0000', false) AS ssn_valid,
       CASE WHEN length({_SSN_DIGITS}) = 9
            THEN substr({_SSN_DIGITS}, 1, 3) || '-' || substr({_SSN_DIGITS}, 4, 2) || '-' || substr({_SSN_DIGITS}, 6, 4)
            ELSE ssn END AS ssn_formatted,
       coalesce(contains(email, '@'), false) AS email_valid,
       coalesce(length(regexp_replace(phone_primary, '[^0-9]', '', 'g')) = 10, false) AS phone_valid,
       coalesce(regexp_matches(zip_code, '^[0-9]{{5}}(-[0-9]{{4}})?$'), false) AS zip_valid
FROM customer_master
"""


def customer_masked_copy(customers: DataFrame) -> DataFrame:
    """De-identified copy: masked SSN and phone; no birth date or street address."""
    return customers.select(
        "customer_id", "first_name", "last_name",
        ssn_masked("ssn").alias("ssn_masked"),
        mask_keep_last("phone_primary", 4).alias("phone_masked"),
        "email", "city", "state_code", "account_status",
    )


def customer_masked_copy_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_masked_copy(read_table(spark, root, "customer_master"))


CUSTOMER_MASKED_COPY_SQL = f"""
SELECT customer_id, first_name, last_name,
       CASE WHEN length({_SSN_DIGITS}) = 9 THEN '***-**-' || right({_SSN_DIGITS}, 4) END AS ssn_masked,
       CASE WHEN phone_primary IS NULL OR length(phone_primary) <= 4 THEN phone_primary
            ELSE regexp_replace(left(phone_primary, length(phone_primary) - 4), '[0-9]', '*', 'g') || right(phone_primary, 4)
       END AS phone_masked,
       email, city, state_code, account_status
FROM customer_master
"""


# ---------------------------------------------------------------- contact standardization
def customer_contact_standardization(customers: DataFrame) -> DataFrame:
    """Trimmed and composed name, email and address columns in a standard form."""
    return customers.select(
        "customer_id",
        join_present(" ", trim_control("first_name"), trim_control("last_name")).alias("full_name"),
        F.lower(trim_control("email")).alias("email"),
        abbreviate_street(clean_upper("address_line1")).alias("address_line1"),
        clean_upper("address_line2").alias("address_line2"),
        clean_upper("city").alias("city"),
        clean_upper("state_code").alias("state_code"),
        zip5("zip_code").alias("zip5"),
        zip4("zip_code").alias("zip4"),
    )


def customer_contact_standardization_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_contact_standardization(read_table(spark, root, "customer_master"))


def _abbrev_sql(expr: str) -> str:
    for word, short in (("STREET", "ST"), ("AVENUE", "AVE"), ("BOULEVARD", "BLVD"),
                        ("DRIVE", "DR"), ("APARTMENT", "APT"), ("SUITE", "STE")):
        expr = f"regexp_replace({expr}, '\\b{word}\\b', '{short}', 'g')"
    return expr


CUSTOMER_CONTACT_STANDARDIZATION_SQL = f"""
SELECT customer_id,
       CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL
            THEN concat_ws(' ', {_TRIM.format('first_name')}, {_TRIM.format('last_name')}) END AS full_name,
       lower({_TRIM.format('email')}) AS email,
       {_abbrev_sql('upper(' + _TRIM.format('address_line1') + ')')} AS address_line1,
       upper({_TRIM.format('address_line2')}) AS address_line2,
       upper({_TRIM.format('city')}) AS city,
       upper({_TRIM.format('state_code')}) AS state_code,
       CASE WHEN length(zip_code) >= 5 THEN substr(zip_code, 1, 5) ELSE zip_code END AS zip5,
       CASE WHEN contains(zip_code, '-') AND length(zip_code) >= 10 THEN substr(zip_code, 7) END AS zip4
FROM customer_master
"""


# ---------------------------------------------------------------- dimension
def customer_dimension_changes(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged customers that are new to the dimension or differ in a tracked attribute."""
    ref = current_versions(dim, ["customer_id"], "eff_start_date", "dim_customer_sk", "is_current")
    return detect_changes(staged, ref, ["customer_id"], DIM_TRACKED).select(
        "customer_id", "change_type", "changed_columns"
    )


def customer_dimension_changes_query(spark: SparkSession, root: str) -> DataFrame:
    staged = customer_extract(read_table(spark, root, "customer_master"))
    return customer_dimension_changes(staged, read_table(spark, root, "dim_customer"))


def customer_dimension_load(staged: DataFrame, dim: DataFrame, effective_date: dt.date = EFFECTIVE_DATE) -> DataFrame:
    """The next versioned customer dimension after applying the staged rows."""
    staged = staged.select("customer_id", "full_name", "ssn_masked", "email", "account_status", "credit_score")
    nxt = scd2_apply(
        dim.select(*DIM_COLUMNS), staged, ["customer_id"], DIM_TRACKED, effective_date,
        sk_col="dim_customer_sk", start_col="eff_start_date", end_col="eff_end_date", current_col="is_current",
    )
    return nxt.select(*DIM_COLUMNS)


def customer_dimension_load_query(spark: SparkSession, root: str) -> DataFrame:
    staged = customer_extract(read_table(spark, root, "customer_master"))
    return customer_dimension_load(staged, read_table(spark, root, "dim_customer"))


_REF_SQL = """
ref AS (SELECT * FROM dim_customer WHERE is_current = 1
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY eff_start_date DESC, dim_customer_sk DESC) = 1)
"""

CUSTOMER_DIMENSION_CHANGES_SQL = f"""
WITH s AS ({STAGED_CUSTOMERS_SQL}), {_REF_SQL},
d AS (
  SELECT s.customer_id, r.customer_id AS ref_id,
         concat_ws(',',
           CASE WHEN s.full_name IS DISTINCT FROM r.full_name THEN 'full_name' END,
           CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
           CASE WHEN s.account_status IS DISTINCT FROM r.account_status THEN 'account_status' END,
           CASE WHEN s.credit_score IS DISTINCT FROM r.credit_score THEN 'credit_score' END) AS diffs
  FROM s LEFT JOIN ref r ON s.customer_id = r.customer_id)
SELECT customer_id,
       CASE WHEN ref_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_type,
       CASE WHEN ref_id IS NULL THEN NULL ELSE diffs END AS changed_columns
FROM d WHERE ref_id IS NULL OR diffs <> ''
"""

CUSTOMER_DIMENSION_LOAD_SQL = f"""
WITH s AS ({STAGED_CUSTOMERS_SQL}), {_REF_SQL},
ch AS (
  SELECT s.*, r.customer_id AS ref_id FROM s LEFT JOIN ref r ON s.customer_id = r.customer_id
  WHERE r.customer_id IS NULL OR s.full_name IS DISTINCT FROM r.full_name OR s.email IS DISTINCT FROM r.email
     OR s.account_status IS DISTINCT FROM r.account_status OR s.credit_score IS DISTINCT FROM r.credit_score),
mx AS (SELECT coalesce(max(dim_customer_sk), 0) AS m FROM dim_customer)
SELECT d.dim_customer_sk, d.customer_id, d.full_name, d.ssn_masked, d.email, d.account_status, d.credit_score,
       d.eff_start_date,
       CASE WHEN d.is_current = 1 AND c.ref_id IS NOT NULL THEN DATE '2024-04-01' ELSE d.eff_end_date END AS eff_end_date,
       CASE WHEN d.is_current = 1 AND c.ref_id IS NOT NULL THEN 0 ELSE d.is_current END AS is_current
FROM dim_customer d LEFT JOIN ch c ON d.customer_id = c.customer_id
UNION ALL
SELECT (mx.m + row_number() OVER (ORDER BY customer_id))::BIGINT, customer_id, full_name, ssn_masked, email,
       account_status, credit_score, DATE '2024-04-01', NULL::DATE, 1
FROM ch, mx
"""


def customer_surrogate_keys(customers: DataFrame) -> DataFrame:
    """Keys 1..n in binary order of customer_id."""
    return surrogate_keys(customers.select("customer_id"), ["customer_id"], "customer_sk", start=1)


def customer_surrogate_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_surrogate_keys(read_table(spark, root, "customer_master"))


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_sk FROM customer_master
"""


def customer_history_load(customers: DataFrame, dim: DataFrame) -> DataFrame:
    """The next dimension, with every customer change in effect from the date on which it was made."""
    dated = customers.where(F.col("last_updated").isNotNull())
    staged = stage_customers(dated, keep=(F.to_date("last_updated").alias("eff_start_date"),))
    return history_apply(dim.select(*DIM_COLUMNS), staged, ["customer_id"], DIM_TRACKED, sk_col="dim_customer_sk")


def customer_history_load_query(spark: SparkSession, root: str) -> DataFrame:
    history = customer_history_load(read_table(spark, root, "customer_master"), read_table(spark, root, "dim_customer"))
    path = write_table(history, os.path.join(work_dir(spark, "customer_history_load"), "dim_customer"))
    return spark.read.schema(history.schema).parquet(path)


# ---------------------------------------------------------------- quality scorecard
def customer_quality_scorecard(customers: DataFrame) -> DataFrame:
    """Per state: active customers, failures per identity check, any failure, and pass rate."""
    checked = identity_checks(customers.filter(F.col("account_status") == "ACTIVE")).withColumn(
        "state", clean_upper("state_code")
    )
    all_ok = F.col("ssn_valid") & F.col("email_valid") & F.col("phone_valid") & F.col("zip_valid")
    agg = checked.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(~F.col("ssn_valid")).alias("invalid_ssn"),
        F.count_if(~F.col("email_valid")).alias("invalid_email"),
        F.count_if(~F.col("phone_valid")).alias("invalid_phone"),
        F.count_if(~F.col("zip_valid")).alias("invalid_zip"),
        F.count_if(~all_ok).alias("failed_any"),
    )
    return agg.withColumn(
        "pass_rate", F.round((F.col("customers") - F.col("failed_any")) / F.col("customers"), 4)
    )


def customer_quality_scorecard_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_quality_scorecard(read_table(spark, root, "customer_master"))


CUSTOMER_QUALITY_SCORECARD_SQL = f"""
WITH c AS (SELECT upper({_TRIM.format('state_code')}) AS state, {_CHECKS_SQL}
           FROM customer_master WHERE account_status = 'ACTIVE')
SELECT state, count(*)::BIGINT AS customers,
       count_if(NOT ssn_valid)::BIGINT AS invalid_ssn,
       count_if(NOT email_valid)::BIGINT AS invalid_email,
       count_if(NOT phone_valid)::BIGINT AS invalid_phone,
       count_if(NOT zip_valid)::BIGINT AS invalid_zip,
       count_if(NOT (ssn_valid AND email_valid AND phone_valid AND zip_valid))::BIGINT AS failed_any,
       round((count_if(ssn_valid AND email_valid AND phone_valid AND zip_valid)::DOUBLE / count(*))::VARCHAR::DECIMAL(38,18), 4)::DOUBLE AS pass_rate
FROM c GROUP BY state
"""


# ---------------------------------------------------------------- nightly batch
def run_customer_nightly_batch(spark: SparkSession, root: str, out_dir: str,
                               batch_date: dt.date = BATCH_DATE, run_ts: dt.datetime = RUN_TS,
                               effective_date: dt.date = EFFECTIVE_DATE) -> str:
    """Extract, validate, then load the dimension; returns the path of the next dimension.

    Every write is keyed by its run, so repeating the whole batch reproduces the same tables.
    """
    staging = os.path.join(out_dir, "stg_customer")
    run_customer_extract(spark, root, staging, batch_date, run_ts)
    run_customer_validation(spark, root, os.path.join(out_dir, "customer_validation_results"),
                            os.path.join(out_dir, "customer_validation_rejects"), run_ts)
    staged_schema = customer_extract(read_table(spark, root, "customer_master"), batch_date, run_ts).schema
    staged = read_run_table(spark, staging, staged_schema, "batch_date").filter(
        F.col("batch_date") == batch_date.isoformat()).drop("batch_date")
    nxt = customer_dimension_load(staged, read_table(spark, root, "dim_customer"), effective_date)
    dim_path = os.path.join(out_dir, "dim_customer", f"as_of={effective_date.isoformat()}")
    return write_table(nxt, dim_path)


def customer_nightly_batch_query(spark: SparkSession, root: str) -> DataFrame:
    path = run_customer_nightly_batch(spark, root, work_dir(spark, "customer_nightly_batch"))
    return spark.read.parquet(path)


CUSTOMER_NIGHTLY_BATCH_SQL = CUSTOMER_DIMENSION_LOAD_SQL


# ---------------------------------------------------------------- versions as of a date
def application_customer_as_of(apps: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every application with the customer version that was valid on its application date.

    A version holds from its start day up to, not including, its end day.  Of several, the
    latest start and then the highest key is taken.
    """
    keys = ["application_id", "customer_id", "application_date"]
    version = F.struct("eff_start_date", "dim_customer_sk", "full_name", "account_status", "credit_score")
    valid = (F.col("eff_start_date") <= F.col("application_date")) & (
        F.col("eff_end_date").isNull() | (F.col("eff_end_date") > F.col("application_date")))
    found = apps.select(*keys).join(dimension.withColumnRenamed("customer_id", "__id"), (F.col("customer_id") == F.col("__id")) & valid, "left")
    best = found.groupBy(*keys).agg(F.max(F.when(F.col("__id").isNotNull(), version)).alias("v"))
    return best.select(*keys, "v.dim_customer_sk", "v.full_name", "v.account_status", "v.credit_score", "v.eff_start_date")


def application_customer_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return application_customer_as_of(read_table(spark, root, "loan_application"), read_table(spark, root, "dim_customer"))


APPLICATION_CUSTOMER_AS_OF_SQL = """
SELECT a.application_id, a.customer_id, a.application_date, d.dim_customer_sk, d.full_name, d.account_status, d.credit_score, d.eff_start_date
FROM loan_application a LEFT JOIN dim_customer d ON a.customer_id = d.customer_id AND d.eff_start_date <= a.application_date
     AND (d.eff_end_date IS NULL OR d.eff_end_date > a.application_date)
QUALIFY row_number() OVER (PARTITION BY a.application_id ORDER BY d.eff_start_date DESC NULLS LAST, d.dim_customer_sk DESC) = 1
"""
