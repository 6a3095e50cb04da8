"""Column-level lineage inside jobs: the input columns behind each mapper output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import reachability
from ..sources.tables import StepTables
from .jobs import job_connections, job_mapper_expressions, written_jobs

MAPPER = ["file_path", "mapper"]


def _names_after(text: str, label: Column) -> Column:
    """The distinct names that follow ``<label>.`` in a text, where no name or dot comes before the label."""
    literal = F.concat(F.lit(r"\Q"), F.replace(label, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?<![A-Za-z0-9_.])"), literal, F.lit(r"\.([A-Za-z0-9_]+)"))
    return F.array_distinct(F.regexp_extract_all(text, pattern, F.lit(1)))


def _all_variables(entries: DataFrame, used: DataFrame) -> DataFrame:
    """Per entry, every variable that its expression needs, directly or through other variables.

    Variables are followed as a graph, so loops among them end.
    """
    variable = lambda name: F.struct(*MAPPER, F.col(name).alias("name"))
    direct = used.where("not is_variable").select(*MAPPER, "position", variable("used").alias("src"))
    between = used.where("is_variable and column_name is not null").select(variable("column_name").alias("src"), variable("used").alias("dst"))
    through = direct.join(reachability(between), "src").select(*MAPPER, "position", "dst.name")
    return direct.select(*MAPPER, "position", "src.name").unionByName(through).distinct()


def column_lineage(expressions: DataFrame, connections: DataFrame) -> DataFrame:
    """One row per mapper output column and input column that it is computed from.

    An expression uses a column by naming an incoming connection and the column, or a variable of the
    mapper that does.  Unknown variables are computed from nothing.
    """
    steps = StepTables(expressions.sparkSession, "column-lineage")
    entries = steps.write(expressions.select(
        "file_path", "job_id", F.col("unique_name").alias("mapper"), "position", "output_table", "column_name", "expression",
        F.col("output_table").eqNullSafe("__var__").alias("is_variable")))
    connections = steps.write(connections.select("file_path", "source", "target", "label"))
    into = connections.select("file_path", F.col("target").alias("mapper"), "label", F.col("source").alias("source_component")).distinct()
    read = entries.join(into, MAPPER).select(
        *MAPPER, "position", "column_name", "is_variable", "source_component",
        F.explode(_names_after("expression", F.col("label"))).alias("source_column"))
    read = steps.write(read)
    used = steps.write(entries.select(
        *MAPPER, "position", "column_name", "is_variable", F.explode(_names_after("expression", F.lit("Var"))).alias("used")))
    source = [*MAPPER, "position", "source_component", "source_column"]
    by_variable = read.where("is_variable").select(*MAPPER, F.col("column_name").alias("name"), "source_component", "source_column")
    computed = read.where("not is_variable").select(*source).unionByName(
        _all_variables(entries, used).join(by_variable, [*MAPPER, "name"]).select(*source))
    targets = connections.groupBy("file_path", F.col("source").alias("mapper"), F.col("label").alias("output_table")).agg(
        F.min("target").alias("target_component"))
    outputs = entries.select("file_path", "job_id", "mapper", "position", "output_table", F.col("column_name").alias("target_column"))
    rows = computed.join(outputs, [*MAPPER, "position"]).join(targets, [*MAPPER, "output_table"], "left")
    return rows.select("file_path", "job_id", "mapper", "output_table", "target_column", "target_component", "source_component",
                       "source_column").distinct()


def column_lineage_query(spark: SparkSession, root: str) -> DataFrame:
    parsed = written_jobs(spark, root)
    return column_lineage(job_mapper_expressions(parsed), job_connections(parsed))
