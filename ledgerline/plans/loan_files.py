"""Landed loan application files: records with quoted line breaks, line numbers and a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.files import delimited_records
from ..sources.tables import read_table, write_table
from .loans import FEED_FIELDS


def loan_file_records(files: DataFrame) -> DataFrame:
    """Every record of the files but headers and blank ones, as text columns, with ``malformed``.

    A malformed record has another number of fields than an application, or a quote that never
    closes; its fields are null and ``raw`` holds its text.  A header whose quote never closes takes the
    rest of its file with it, so it is reported too.
    """
    records = delimited_records(files.select("file_name", "received_at", "content"))
    records = records.where((F.col("record_no") > 0) | ~F.col("closed")).where(~F.col("raw").rlike(r"\A\s*\z"))
    malformed = ~F.col("closed") | (F.size("fields") != len(FEED_FIELDS)) | (F.col("record_no") == 0)
    return records.withColumn("malformed", malformed).select(
        "file_name", "line_no", "received_at",
        *[F.when(~F.col("malformed"), F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(FEED_FIELDS)],
        F.when(F.col("malformed"), F.col("raw")).alias("raw"), "malformed")


def run_loan_file_load(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write all records in one pass, malformed ones apart; returns the loaded records and the quarantine."""
    records = loan_file_records(files)
    path = write_table(records, os.path.join(out_dir, "loan_application_records"), partition_by=["malformed"])
    written = files.sparkSession.read.schema(records.schema).parquet(path)
    loaded = written.where("not malformed").select("file_name", "line_no", "received_at", *FEED_FIELDS)
    return loaded, written.where("malformed").select("file_name", "line_no", "raw")


def loan_file_load_query(spark: SparkSession, root: str) -> DataFrame:
    loaded, _ = run_loan_file_load(read_table(spark, root, "loan_application_files"), work_dir(spark, "loan_file_load"))
    return loaded
