"""Whole runs that chain several jobs and write each output to its own table:
the nightly data-quality run and the migration portfolio analysis."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from ..sources.jobfiles import job_definition_load, parse_job_files
from ..sources.tables import path_exists, read_run_table, read_table, write_table
from . import jobs, lineage
from .addresses import address_standardization, run_address_standardization
from .common import BATCH_DATE, RUN_TS
from .customers import customer_extract, customer_validation, run_customer_validation, split_validation
from .dedup import DEDUP_LOG, DEDUP_RESULTS, run_dedup_customer


def _output_counts(spark: SparkSession, outputs: dict[str, tuple[str, object]]) -> DataFrame:
    """One row per written output: its name, location and row count (read back)."""
    parts = [
        read_run_table(spark, path, schema, "run").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("location"), "rows"
        )
        for name, (path, schema) in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_data_quality_nightly(spark: SparkSession, root: str, out_dir: str, run_ts: dt.datetime = RUN_TS,
                             batch_date: dt.date = BATCH_DATE) -> dict[str, tuple[str, object]]:
    """Validate customers, standardize address corrections and detect duplicates.

    Returns each output's location and schema.
    """
    customers_table = read_table(spark, root, "customer_master")
    results, rejects = run_customer_validation(
        spark, root, os.path.join(out_dir, "customer_validation_results"), os.path.join(out_dir, "customer_validation_rejects"), run_ts
    )
    passed, failed = split_validation(customer_validation(customers_table, run_ts))
    label = run_ts.strftime("%Y%m%dT%H%M%S")
    states = os.path.join(out_dir, "stg_address_standardized")
    # This night's corrections go onto the table that the latest earlier night left.
    before = spark.read.parquet(states).filter(F.col("run") < label).agg(F.max("run")).first()[0] if path_exists(spark, states) else None
    target = os.path.join(states, f"run={before}")
    corrections = read_table(spark, root, "address_corrections")
    addresses = run_address_standardization(
        spark, corrections, target,
        os.path.join(states, f"run={label}"), run_ts,
    )
    staged = customer_extract(customers_table, batch_date, run_ts)
    dedup, log = run_dedup_customer(spark, staged, os.path.join(out_dir, "customer_dedup_results"),
                                    os.path.join(out_dir, "customer_dedup_log"), run_ts)
    return {
        "customer_validation_results": (results, passed.schema),
        "customer_validation_rejects": (rejects, failed.schema),
        "stg_address_standardized": (addresses, address_standardization(corrections, run_ts).schema),
        "customer_dedup_results": (dedup, T.StructType.fromDDL(DEDUP_RESULTS)),
        "customer_dedup_log": (log, T.StructType.fromDDL(DEDUP_LOG)),
    }


def data_quality_nightly_query(spark: SparkSession, root: str) -> DataFrame:
    return _output_counts(spark, run_data_quality_nightly(spark, root, work_dir(spark, "data_quality_nightly")))


def run_migration_portfolio_analysis(spark: SparkSession, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse the corpus once (written to the checkpoint), then lineage, scoring,
    manifest and dashboard aggregates, each written to its own table."""
    parsed = parse_job_files(files).checkpoint(eager=True)
    refs = lineage.table_references(jobs.job_components(parsed)).checkpoint(eager=True)
    edges = lineage.lineage_edges(refs)
    scores = jobs.job_complexity(parsed).checkpoint(eager=True)
    manifest = jobs.job_manifest(parsed, scores)
    reach = lineage.lineage_reachability(edges)
    outputs = {
        "job_definition_load": job_definition_load(parsed),
        "table_references": refs,
        "lineage_edges": edges,
        "lineage_nodes": lineage.lineage_nodes(parsed, refs),
        "lineage_reachability": reach,
        "lineage_cycles": lineage.lineage_cycles(refs),
        "shared_parameters": lineage.shared_parameters(jobs.job_context_parameters(parsed)),
        "routine_usage": lineage.routine_usage(jobs.job_routine_declarations(parsed)),
        "job_complexity": scores,
        "portfolio_summary": jobs.portfolio_summary(scores),
        "component_distribution": jobs.component_distribution(jobs.job_components(parsed)),
        "tier_by_domain": jobs.tier_by_domain(scores),
        "top_expressions": jobs.top_expressions(jobs.job_mapper_expressions(parsed)),
        "conversion_progress": jobs.conversion_progress(manifest),
    }
    paths = {name: (write_table(df, os.path.join(out_dir, name)), df.schema) for name, df in outputs.items()}
    paths["job_manifest"] = (jobs.write_manifest(manifest, os.path.join(out_dir, "migration_manifest.json")), manifest.schema)
    return paths


def migration_portfolio_analysis_query(spark: SparkSession, root: str) -> DataFrame:
    paths = run_migration_portfolio_analysis(spark, read_table(spark, root, "job_files"), work_dir(spark, "migration_portfolio_analysis"))
    manifest, manifest_schema = paths.pop("job_manifest")
    parts = [
        spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("location"), "rows")
        for name, (path, schema) in paths.items()
    ]
    parts.append(spark.read.schema(manifest_schema).json(manifest).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("job_manifest").alias("output"), F.lit(manifest).alias("location"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
