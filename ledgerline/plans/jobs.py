"""Job-definition analytics: flattened job tables, expression and job complexity,
the migration manifest and portfolio dashboard aggregates.

Everything starts from :func:`ledgerline.sources.jobfiles.parse_job_files`; malformed
files are excluded from every derived table.  SQL and Java text inside the jobs is
data to be pattern-matched, never executed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.jobfiles import job_definition_load, parse_job_files, well_formed
from ..sources.tables import StepTables, read_table

# Built-in routine libraries, not counted as custom code.
SYSTEM_ROUTINES = ("DataOperation", "Numeric", "StringHandling", "CoreDate", "CoreString", "CoreStringUtil")
TIERS = ("COMPLEX", "MODERATE", "STRAIGHTFORWARD")
TOP_EXPRESSIONS = 50
ID_COLS = ["file_path", "domain", "job_name", "job_id"]


def parsed_jobs(spark: SparkSession, root: str) -> DataFrame:
    return parse_job_files(read_table(spark, root, "job_files"))


def written_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The well-formed files, parsed once and written, for analytics that read several parts of them."""
    return StepTables(spark, "parsed-jobs").write(well_formed(parsed_jobs(spark, root)))


def _empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _param(node: Column, name: str) -> Column:
    """Value of the node's last elementParameter called ``name`` (null when absent)."""
    matches = F.filter(_empty_if_null(node["elementParameter"]), lambda p: p["_name"] == name)
    return F.try_element_at(matches, F.lit(-1))["_value"]


# ---------------------------------------------------------------- flattened tables
def job_definition_load_query(spark: SparkSession, root: str) -> DataFrame:
    return job_definition_load(parsed_jobs(spark, root))


def job_context_parameters(parsed: DataFrame) -> DataFrame:
    """One row per declared context parameter; password values removed."""
    ctx = well_formed(parsed).select(*ID_COLS, F.posexplode(F.col("job.context")).alias("__ci", "ctx"))
    p = ctx.select(*ID_COLS, "ctx", F.posexplode(_empty_if_null(F.col("ctx.contextParameter"))).alias("__pi", "p"))
    return p.select(
        "domain", "job_name",
        F.coalesce(F.col("ctx._name"), F.lit("Default")).alias("context_name"),
        (F.col("__pi") + 1).cast("int").alias("position"),
        F.col("p._name").alias("param_name"),
        F.col("p._type").alias("param_type"),
        F.when(F.col("p._type") == "id_Password", F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("p._value"), F.lit(""))).alias("param_value"),
        F.coalesce(F.col("p._comment"), F.lit("")).alias("comment"),
        "job_id",
    )


def job_context_parameters_query(spark: SparkSession, root: str) -> DataFrame:
    return job_context_parameters(parsed_jobs(spark, root)).drop("job_id")


def _nodes(parsed: DataFrame) -> DataFrame:
    return well_formed(parsed).select(*ID_COLS, F.posexplode(F.col("job.node")).alias("__ni", "n"))


def job_components(parsed: DataFrame) -> DataFrame:
    """One row per root-level component with the parameters used by lineage and scoring."""
    n = F.col("n")
    return _nodes(parsed).select(
        "file_path", "domain", "job_name",
        (F.col("__ni") + 1).cast("int").alias("position"),
        F.coalesce(n["_componentName"], F.lit("")).alias("component_name"),
        F.coalesce(_param(n, "UNIQUE_NAME"), F.lit("")).alias("unique_name"),
        _param(n, "QUERY").alias("query"),
        _param(n, "TABLE").alias("table_name"),
        _param(n, "FILENAME").alias("file_name"),
        _param(n, "DATA_ACTION").alias("data_action"),
        _param(n, "DB_VERSION").alias("db_version"),
        "job_id",
    )


def job_components_query(spark: SparkSession, root: str) -> DataFrame:
    return job_components(parsed_jobs(spark, root)).drop("job_id")


def job_schema_columns(parsed: DataFrame) -> DataFrame:
    """One row per declared schema column of every root-level component."""
    nodes = _nodes(parsed).withColumn("__unique", F.coalesce(_param(F.col("n"), "UNIQUE_NAME"), F.lit("")))
    md = nodes.select("domain", "job_name", "__unique", F.explode(_empty_if_null(F.col("n.metadata"))).alias("m"))
    cols = md.select("domain", "job_name", "__unique", "m", F.explode(_empty_if_null(F.col("m.column"))).alias("c"))
    return cols.select(
        "domain", "job_name", F.col("__unique").alias("unique_name"),
        F.coalesce(F.col("m._connector"), F.lit("")).alias("connector"),
        F.coalesce(F.col("m._name"), F.lit("")).alias("schema_name"),
        F.col("c._name").alias("column_name"),
        F.col("c._type").alias("column_type"),
        F.col("c._length").alias("length"),
        F.coalesce(F.col("c._nullable") == "true", F.lit(False)).alias("nullable"),
        F.coalesce(F.col("c._key") == "true", F.lit(False)).alias("is_key"),
    )


def job_schema_columns_query(spark: SparkSession, root: str) -> DataFrame:
    return job_schema_columns(parsed_jobs(spark, root))


def _entries(tables: Column, label: Column | None) -> Column:
    """Mapper entries of a list of tables as (output_table, column_name, expression)."""
    return F.flatten(
        F.transform(
            _empty_if_null(tables),
            lambda t: F.transform(
                _empty_if_null(t["mapperTableEntries"]),
                lambda e: F.struct(
                    (t["_name"] if label is None else label).alias("output_table"),
                    e["_name"].alias("column_name"),
                    e["_expression"].alias("expression"),
                ),
            ),
        )
    )


def job_mapper_expressions(parsed: DataFrame) -> DataFrame:
    """One row per non-empty mapper output or variable expression, in document order."""
    def node_entries(n: Column) -> Column:
        per_data = F.transform(
            _empty_if_null(n["nodeData"]),
            lambda d: F.concat(_entries(d["outputTables"], None), _entries(d["varTables"], F.lit("__var__"))),
        )
        unique = F.coalesce(_param(n, "UNIQUE_NAME"), F.lit(""))
        comp = F.coalesce(n["_componentName"], F.lit(""))
        return F.transform(
            F.flatten(per_data),
            lambda e: F.struct(comp.alias("component_name"), unique.alias("unique_name"), e["output_table"].alias("output_table"),
                               e["column_name"].alias("column_name"), e["expression"].alias("expression")),
        )

    jobs = well_formed(parsed).select(
        *ID_COLS, F.flatten(F.transform(_empty_if_null(F.col("job.node")), node_entries)).alias("__all")
    )
    kept = jobs.select(*ID_COLS, F.filter("__all", lambda e: e["expression"].isNotNull() & (e["expression"] != "")).alias("__kept"))
    ex = kept.select(*ID_COLS, F.posexplode("__kept").alias("__i", "e"))
    return ex.select(
        "file_path", "domain", "job_name", (F.col("__i") + 1).cast("int").alias("position"),
        "e.component_name", "e.unique_name", "e.output_table", "e.column_name", "e.expression", "job_id",
    )


def job_mapper_expressions_query(spark: SparkSession, root: str) -> DataFrame:
    return job_mapper_expressions(parsed_jobs(spark, root)).drop("job_id")


def job_connections(parsed: DataFrame) -> DataFrame:
    c = well_formed(parsed).select(*ID_COLS, F.posexplode(F.col("job.connection")).alias("__i", "c"))
    return c.select(
        "file_path", "domain", "job_name", (F.col("__i") + 1).cast("int").alias("position"),
        F.col("c._source").alias("source"), F.col("c._target").alias("target"), F.col("c._label").alias("label"),
        F.coalesce(F.col("c._connectorName"), F.lit("FLOW")).alias("connector"),
        "job_id",
    )


def job_connections_query(spark: SparkSession, root: str) -> DataFrame:
    return job_connections(parsed_jobs(spark, root)).drop("job_id")


def _routine_list(job: Column) -> Column:
    return F.flatten(
        F.transform(
            _empty_if_null(job["parameters"]),
            lambda p: F.transform(_empty_if_null(p["routinesParameter"]), lambda r: F.coalesce(r["_name"], F.lit(""))),
        )
    )


def job_routine_declarations(parsed: DataFrame) -> DataFrame:
    r = well_formed(parsed).select(*ID_COLS, F.explode(_routine_list(F.col("job"))).alias("routine"))
    return r.select("domain", "job_name", "routine", F.col("routine").isin(*SYSTEM_ROUTINES).alias("is_system"), "job_id", "file_path")


def job_routine_declarations_query(spark: SparkSession, root: str) -> DataFrame:
    return job_routine_declarations(parsed_jobs(spark, root)).drop("job_id", "file_path")


# ---------------------------------------------------------------- complexity
def points_sql(e: str) -> str:
    """Conversion-complexity points of the expression text ``e`` (a SQL expression)."""
    return f"""(
      CASE WHEN contains({e}, '?') AND contains({e}, ':') THEN 5 + 3 * (length({e}) - length(replace({e}, '?', ''))) ELSE 0 END
      + CASE WHEN contains({e}, '.replaceAll(') OR contains({e}, '.replace(') THEN 3 ELSE 0 END
      + CASE WHEN contains({e}, '.substring(') THEN 2 ELSE 0 END
      + CASE WHEN contains({e}, '.contains(') OR contains({e}, '.matches(') THEN 3 ELSE 0 END
      + 2 * CAST((length({e}) - length(replace({e}, '&&', ''))) DIV 2 AS INT)
      + 2 * CAST((length({e}) - length(replace({e}, '||', ''))) DIV 2 AS INT)
      + CASE WHEN {e} RLIKE '[A-Z][a-zA-Z]+[.][A-Za-z0-9_]+[(]' THEN 4 ELSE 0 END
      + CASE WHEN contains({e}, 'Math.') THEN 3 ELSE 0 END
      + CASE WHEN contains({e}, 'Integer.parseInt') OR contains({e}, '(int)') OR contains({e}, '(double)') THEN 2 ELSE 0 END
      + greatest(0, CAST(length({e}) DIV 80 AS INT) - 1))"""


def expression_points(column: str) -> Column:
    """Conversion-complexity points of the expression text in ``column``."""
    return F.expr(points_sql(column)).cast("int")


def expression_complexity(parsed: DataFrame) -> DataFrame:
    ex = job_mapper_expressions(parsed)
    return ex.select("file_path", "domain", "job_name", "position", "output_table", "expression",
                     expression_points("expression").alias("points"))


def expression_complexity_query(spark: SparkSession, root: str) -> DataFrame:
    return expression_complexity(parsed_jobs(spark, root))


def _param_sql(node: str, name: str) -> str:
    return f"try_element_at(filter(coalesce({node}.elementParameter, array()), p -> p._name = '{name}'), -1)._value"


def _entries_sql(node: str) -> str:
    """A node's non-empty mapper expressions as structs (output_table, expression)."""
    def part(field: str, label: str) -> str:
        return (f"flatten(transform(coalesce(d.{field}, array()), t -> transform(coalesce(t.mapperTableEntries, array()), "
                f"e -> named_struct('output_table', {label}, 'expression', e._expression))))")

    return (f"filter(flatten(transform(coalesce({node}.nodeData, array()), d -> concat({part('outputTables', 't._name')}, "
            f"{part('varTables', chr(39) + '__var__' + chr(39))}))), x -> x.expression IS NOT NULL AND x.expression <> '')")


def _score_terms() -> dict[str, str]:
    """What a job's score counts, as SQL expressions over the parsed ``job`` struct."""
    nodes = "coalesce(job.node, array())"
    conns = "coalesce(job.connection, array())"
    unique = f"coalesce({_param_sql('n', 'UNIQUE_NAME')}, '')"
    entries = _entries_sql("n")
    sources = (f"size(array_distinct(filter(transform(filter({conns}, c -> c._target = {unique}), c -> c._source), "
               f"s -> s IS NOT NULL)))")
    multi = (f"exists({entries}, x -> x.output_table = '__var__' OR contains(x.expression, 'row2') "
             f"OR contains(x.expression, 'row3'))")
    mapper = (f"named_struct('points', aggregate({entries}, 0, (acc, x) -> acc + {points_sql('x.expression')}), "
              f"'flows', size(filter(coalesce(n.metadata, array()), m -> m._connector = 'FLOW')), "
              f"'inputs', CASE WHEN {multi} THEN {sources} ELSE 0 END)")
    routines = ("flatten(transform(coalesce(job.parameters, array()), p -> transform(coalesce(p.routinesParameter, array()), "
                "r -> coalesce(r._name, ''))))")
    system = ", ".join(f"'{r}'" for r in SYSTEM_ROUTINES)
    return {
        "components": f"size({nodes})",
        "connections": f"size({conns})",
        "mappers": f"transform(filter({nodes}, n -> n._componentName = 'tMap'), n -> {mapper})",
        "custom": f"filter({routines}, r -> NOT r IN ({system}))",
        "params": "aggregate(coalesce(job.context, array()), 0, (acc, x) -> acc + coalesce(size(x.contextParameter), 0))",
        "dynamic": f"size(filter({nodes}, n -> n._componentName = 'tDBRow'))",
        "versions": (f"array_sort(array_distinct(filter(transform({nodes}, n -> {_param_sql('n', 'DB_VERSION')}), "
                     f"v -> v IS NOT NULL AND v <> '')))"),
    }


_EXPRESSION_POINTS = "aggregate(mappers, 0, (acc, m) -> acc + m.points)"
_SCORE = f"""CAST(
    CASE WHEN components >= 5 THEN 10 WHEN components >= 3 THEN 5 ELSE 0 END
    + CASE WHEN connections >= 4 THEN 10 ELSE 0 END
    + CASE WHEN {_EXPRESSION_POINTS} > 30 THEN 25 WHEN {_EXPRESSION_POINTS} > 15 THEN 15 WHEN {_EXPRESSION_POINTS} > 0 THEN 5 ELSE 0 END
    + aggregate(mappers, 0, (acc, m) -> acc + CASE WHEN m.flows > 1 THEN 15 ELSE 0 END + 10 * greatest(m.inputs - 1, 0))
    + 8 * size(custom)
    + CASE WHEN params > 5 THEN 5 ELSE 0 END
    + 10 * dynamic
    + CASE WHEN size(versions) > 1 THEN 10 ELSE 0 END AS INT)"""
_FACTORS = f"""array_compact(concat(
    array(CASE WHEN components >= 5 THEN concat(components, ' components') END,
          CASE WHEN connections >= 4 THEN concat(connections, ' connections (multi-flow)') END,
          CASE WHEN {_EXPRESSION_POINTS} > 30 THEN concat('Complex tMap expressions (score=', {_EXPRESSION_POINTS}, ')')
               WHEN {_EXPRESSION_POINTS} > 15 THEN concat('Moderate tMap expressions (score=', {_EXPRESSION_POINTS}, ')') END),
    transform(mappers, m -> CASE WHEN m.flows > 1 THEN concat('tMap has ', m.flows, ' output flows (split/reject)') END),
    transform(mappers, m -> CASE WHEN m.inputs > 1 THEN concat('tMap joins ', m.inputs, ' input sources') END),
    array(CASE WHEN size(custom) > 0 THEN concat('Custom routines: ', array_join(custom, ', ')) END,
          CASE WHEN params > 5 THEN concat(params, ' context parameters') END),
    array_repeat('Uses tDBRow (dynamic SQL execution)', dynamic),
    array(CASE WHEN size(versions) > 1 THEN concat('Cross-database: ', array_join(versions, ', ')) END)))"""


def _scored(parsed: DataFrame) -> DataFrame:
    """Well-formed files with the counts behind their score, the score and its tier."""
    terms = well_formed(parsed).select(*ID_COLS, F.explode(F.array(F.struct(
        *[F.expr(sql).alias(name) for name, sql in _score_terms().items()]))).alias("terms"))
    scored = terms.select(*ID_COLS, "terms.*").withColumn("score", F.expr(_SCORE))
    s = F.col("score")
    return scored.withColumn("tier", F.when(s >= 60, "COMPLEX").when(s >= 30, "MODERATE").otherwise("STRAIGHTFORWARD"))


def job_complexity(parsed: DataFrame) -> DataFrame:
    """Score, tier and effort per well-formed file.

    Every factor is a property of one file, so the score is one expression of
    higher-order functions over the parsed arrays, evaluated in a single narrow pass:
    no shuffle, no join, and the XML is parsed once.
    """
    s = F.col("score")
    effort = F.when(s >= 60, 0.3 * s + 4).when(s >= 30, 0.2 * s + 2).otherwise(0.1 * s + 1)
    return _scored(parsed).select("file_path", "job_id", "domain", "job_name", "score", "tier",
                                  F.bround(effort, 1).alias("effort_hours"))


def job_complexity_factors(parsed: DataFrame) -> DataFrame:
    """The reasons behind each well-formed file's score, as texts to read; none for a plain job."""
    return _scored(parsed).select("file_path", "job_id", "score", "tier", F.expr(_FACTORS).alias("factors"))


def job_complexity_factors_query(spark: SparkSession, root: str) -> DataFrame:
    return job_complexity_factors(parsed_jobs(spark, root))


def job_complexity_query(spark: SparkSession, root: str) -> DataFrame:
    return job_complexity(parsed_jobs(spark, root))


# ---------------------------------------------------------------- dashboard aggregates
def portfolio_summary(scores: DataFrame) -> DataFrame:
    """Job count per tier (zeros kept), total and mean effort, highest score."""
    total = F.count(F.lit(1))
    effort = F.sum(F.col("effort_hours").cast("decimal(12,1)"))
    agg = scores.agg(
        total.alias("total_jobs"),
        *[F.count_if(F.col("tier") == t).alias(f"{t.lower()}_jobs") for t in TIERS],
        F.coalesce(effort, F.lit(0).cast("decimal(22,1)")).alias("__effort"),
        F.max("score").alias("max_score"),
    )
    return agg.select(
        "total_jobs", "complex_jobs", "moderate_jobs", "straightforward_jobs",
        F.round("__effort", 1).cast("double").alias("total_effort_hours"),
        F.when(F.col("total_jobs") > 0, F.round(F.col("__effort") / F.col("total_jobs"), 1)).otherwise(F.lit(0)).cast("double").alias("avg_effort_hours"),
        F.col("max_score").cast("int").alias("max_score"),
    )


def portfolio_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_summary(job_complexity(parsed_jobs(spark, root)))


def component_distribution(components: DataFrame) -> DataFrame:
    agg = components.groupBy("component_name").agg(
        F.count(F.lit(1)).alias("components"), F.count_distinct("file_path").alias("jobs")
    )
    return agg.orderBy(F.col("components").desc(), F.col("component_name").asc())


def component_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return component_distribution(job_components(parsed_jobs(spark, root)))


def tier_by_domain(scores: DataFrame) -> DataFrame:
    agg = scores.groupBy("domain").agg(*[F.count_if(F.col("tier") == t).alias(t.lower()) for t in TIERS])
    return agg.withColumn("total", F.col("complex") + F.col("moderate") + F.col("straightforward"))


def tier_by_domain_query(spark: SparkSession, root: str) -> DataFrame:
    return tier_by_domain(job_complexity(parsed_jobs(spark, root)))


def top_expressions(expressions: DataFrame, k: int = TOP_EXPRESSIONS) -> DataFrame:
    """The first ``k`` output expressions by class (High, Medium, Low), file and position."""
    e = expressions.filter(~F.col("output_table").eqNullSafe("__var__"))
    length = F.length("expression")
    cls = F.when((length > 100) | F.col("expression").contains("?"), "High").when(length > 50, "Medium").otherwise("Low")
    e = e.withColumn("class", cls).withColumn(
        "__rank_class", F.when(F.col("class") == "High", 0).when(F.col("class") == "Medium", 1).otherwise(2)
    )
    order = [F.col("__rank_class"), F.col("file_path"), F.col("position")]
    top = e.orderBy(*order).limit(k)
    # The window runs over the k rows kept by the limit, not over the candidates.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "file_path", "job_id", "position", "column_name", "expression", "class").orderBy("rank")


def top_expressions_query(spark: SparkSession, root: str) -> DataFrame:
    return top_expressions(job_mapper_expressions(parsed_jobs(spark, root)))


def job_manifest(parsed: DataFrame, scores: DataFrame) -> DataFrame:
    """One nested record per well-formed file: components, connections, routines,
    target tables, complexity and status."""
    node = _empty_if_null(F.col("job.node"))
    targets = F.filter(
        F.transform(
            node,
            lambda n: F.when(
                F.coalesce(n["_componentName"], F.lit("")).contains("Output") & (F.coalesce(_param(n, "TABLE"), F.lit("")) != ""),
                F.regexp_replace(_param(n, "TABLE"), r'^"+|"+$', ""),
            ),
        ),
        lambda t: t.isNotNull(),
    )
    m = well_formed(parsed).select(
        "file_path", "job_id", "domain", "job_name",
        F.transform(node, lambda n: F.coalesce(n["_componentName"], F.lit(""))).alias("components"),
        F.transform(
            _empty_if_null(F.col("job.connection")),
            lambda c: F.struct(
                c["_source"].alias("source"), c["_target"].alias("target"), c["_label"].alias("label"),
                F.coalesce(c["_connectorName"], F.lit("FLOW")).alias("connector"),
            ),
        ).alias("connections"),
        _routine_list(F.col("job")).alias("routines"),
        targets.alias("target_tables"),
    )
    s = scores.select("file_path", F.col("score").alias("complexity_score"), F.col("tier").alias("complexity_tier"))
    j = m.join(s, "file_path", "left")
    return j.select(
        "file_path", "job_id", "domain", "job_name", "components", "connections", "routines", "target_tables",
        F.coalesce("complexity_score", F.lit(0)).cast("int").alias("complexity_score"),
        F.coalesce("complexity_tier", F.lit("UNKNOWN")).alias("complexity_tier"),
        F.lit("NOT_STARTED").alias("status"),
    )


def job_manifest_query(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_jobs(spark, root)
    return job_manifest(parsed, job_complexity(parsed))


def write_manifest(manifest: DataFrame, path: str) -> str:
    manifest.write.mode("overwrite").json(path)
    return path


def conversion_progress(manifest: DataFrame) -> DataFrame:
    agg = manifest.agg(F.count(F.lit(1)).alias("total_jobs"), F.count_if(F.col("status") == "COMPLETE").alias("complete_jobs"))
    pct = F.when(F.col("total_jobs") > 0, F.round(100.0 * F.col("complete_jobs") / F.col("total_jobs"), 0)).otherwise(F.lit(0))
    return agg.select("total_jobs", "complete_jobs", pct.cast("int").alias("percent_complete"))


def conversion_progress_query(spark: SparkSession, root: str) -> DataFrame:
    return conversion_progress(job_manifest_query(spark, root))


def manifest_summary(manifest: DataFrame, scores: DataFrame) -> DataFrame:
    """Portfolio totals of the manifest: jobs, domains, components, connections,
    distinct target tables and total effort, in one aggregation pass.

    Each job is exploded into its target tables (one row when it has none); per-job
    totals are counted on the job's first row only.
    """
    j = manifest.join(scores.select("file_path", "effort_hours"), "file_path", "left")
    rows = j.select("file_path", "domain", "components", "connections", "effort_hours",
                    F.posexplode_outer("target_tables").alias("__pos", "__table"))
    first = F.coalesce(F.col("__pos"), F.lit(0)) == 0
    agg = rows.agg(
        F.count_distinct("file_path").alias("total_jobs"),
        F.count_distinct("domain").alias("domains"),
        F.sum(F.when(first, F.size("components")).otherwise(0)).cast("bigint").alias("total_components"),
        F.sum(F.when(first, F.size("connections")).otherwise(0)).cast("bigint").alias("total_connections"),
        F.count_distinct("__table").alias("unique_target_tables"),
        F.sum(F.when(first, F.col("effort_hours").cast("decimal(12,1)"))).alias("__effort"),
    )
    return agg.select(
        "total_jobs", "domains", "total_components", "total_connections", "unique_target_tables",
        F.coalesce(F.col("__effort").cast("double"), F.lit(0.0)).alias("total_effort_hours"),
    )


def manifest_summary_query(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_jobs(spark, root)
    scores = job_complexity(parsed)
    return manifest_summary(job_manifest(parsed, scores), scores)
