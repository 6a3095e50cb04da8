"""Consolidation of duplicate customer registrations into one surviving record each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import ssn_digits9
from ..functions.text import trim_control
from ..operators.graph import connected_components
from ..session import work_dir
from ..sources.tables import read_table, write_table

SURVIVING_COLUMNS = ["first_name", "last_name", "ssn", "date_of_birth", "email", "phone_primary", "address_line1", "address_line2",
                     "city", "state_code", "zip_code", "account_status", "credit_score", "last_updated", "annual_income"]


def _identifiers() -> Column:
    """The values that identify a person: the nine SSN digits and the normalized email, each marked by kind."""
    email = F.lower(trim_control("email"))
    return F.array_compact(F.array(
        F.concat(F.lit("ssn:"), ssn_digits9("ssn")),
        F.when(email != "", F.concat(F.lit("email:"), email))))


def customer_masters(customers: DataFrame) -> DataFrame:
    """``(customer_id, master_id)`` for every customer.

    Customers that share an identifier, directly or through others, get the smallest id among
    them.  Each is linked to the smallest customer of its identifier, not to all others, so an email
    that a million customers share makes a million links, not their square.
    """
    keys = customers.select("customer_id", F.explode(_identifiers()).alias("identifier"))
    first = keys.groupBy("identifier").agg(F.min("customer_id").alias("first_id"))
    links = keys.join(first, "identifier").select("customer_id", "first_id")
    groups = connected_components(links, "customer_id", "first_id")
    masters = customers.select("customer_id").join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    return masters.select("customer_id", F.coalesce("component", "customer_id").alias("master_id"))


def surviving_customers(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per group: the member updated last (never updated counts as first; the smallest id breaks ties)."""
    # The least age wins, so ids and ages can be compared in the same direction.
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("last_updated")
    order = F.struct(F.col("last_updated").isNull(), age, "customer_id")
    best = customers.join(masters, "customer_id").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("members"), F.min_by(F.struct(*SURVIVING_COLUMNS), order).alias("record"))
    return best.select("master_id", "members", "record.*")


def run_customer_consolidation(customers: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the map from every customer to its master and the surviving records; returns both paths."""
    paths = {"masters": os.path.join(out_dir, "customer_masters"), "customers": os.path.join(out_dir, "consolidated_customers")}
    write_table(customer_masters(customers), paths["masters"])
    masters = customers.sparkSession.read.schema("customer_id string, master_id string").parquet(paths["masters"])
    write_table(surviving_customers(customers, masters), paths["customers"])
    return paths


def customer_consolidation_query(spark: SparkSession, root: str) -> DataFrame:
    paths = run_customer_consolidation(read_table(spark, root, "customer_master"), work_dir(spark, "customer_consolidation"))
    return spark.read.parquet(paths["customers"])
