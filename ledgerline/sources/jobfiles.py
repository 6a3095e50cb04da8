"""Corpora of ETL job-definition files (XML), one row per file.

Files are parsed with ``from_xml`` against a fixed schema of the parts the analytics
use; a file that does not parse lands in the corrupt-record column and is marked
malformed.  Attributes appear as ``_name`` fields; repeated child elements as arrays
in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _attrs(*names: str) -> list[T.StructField]:
    return [T.StructField("_" + n, T.StringType()) for n in names]


def _arr(name: str, element: T.DataType) -> T.StructField:
    return T.StructField(name, T.ArrayType(element))


CONTEXT_PARAMETER = T.StructType(_attrs("name", "type", "value", "comment"))
CONTEXT = T.StructType(_attrs("name") + [_arr("contextParameter", CONTEXT_PARAMETER)])
ROUTINES = T.StructType([_arr("routinesParameter", T.StructType(_attrs("name")))])
ELEMENT_PARAMETER = T.StructType(_attrs("name", "value"))
COLUMN = T.StructType(_attrs("name", "type", "length", "nullable", "key"))
METADATA = T.StructType(_attrs("connector", "name") + [_arr("column", COLUMN)])
TABLE_ENTRY = T.StructType(_attrs("name", "expression"))
MAPPER_TABLE = T.StructType(_attrs("name") + [_arr("mapperTableEntries", TABLE_ENTRY)])
NODE_DATA = T.StructType([_arr("outputTables", MAPPER_TABLE), _arr("varTables", MAPPER_TABLE)])
NODE = T.StructType(
    _attrs("componentName") + [_arr("elementParameter", ELEMENT_PARAMETER), _arr("metadata", METADATA), _arr("nodeData", NODE_DATA)]
)
CONNECTION = T.StructType(_attrs("source", "target", "label", "connectorName"))
JOB_SCHEMA = T.StructType([
    _arr("context", CONTEXT),
    _arr("parameters", ROUTINES),
    _arr("node", NODE),
    _arr("connection", CONNECTION),
    T.StructField("_corrupt_record", T.StringType()),
])
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}


def read_job_files(spark: SparkSession, path: str, glob: str = "*.item") -> DataFrame:
    """Read every job file below ``path`` (recursively) as ``file_path, content``; Spark leaves out files of no bytes."""
    df = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(path, wholetext=True)
    )
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def _job_name(file_name):
    stem = F.when(file_name.contains("."), F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)).otherwise(file_name)
    return F.when(stem.contains("_0."), F.regexp_extract(stem, r"^(.*)_0\.", 1)).otherwise(stem)


# Whatever lies inside one element: its children as text, and text between them.
_CONTENTS = "xs_any array<string>, _VALUE string, _corrupt_record string"
# What may stand before the root element but not inside another one.
_PROLOG = r"\A\x{FEFF}?\s*(?:<\?xml\s[^>]*>)?(?:(?:\s|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)*<!DOCTYPE[^>\[]*(?:\[[\s\S]*?\]\s*)?>)?"


def _one_root(content: Column) -> Column:
    """Whether a text whose first element parses holds nothing else.

    The parser stops at the end of the first element.  A text that ends with the only closing tag of
    its only element of that name has nothing behind it; others are parsed again, inside an
    element of our own, to see what that holds.
    """
    name = F.regexp_extract(content, r"<([^\s!?/>][^\s/>]*)", 1)
    times = lambda tag: F.length(content) - F.length(F.replace(content, tag, F.lit("")))
    start, end = F.concat(F.lit("<"), name), F.concat(F.lit("</"), name)
    plain = (name != "") & (times(start) == F.length(start)) & (times(end) == F.length(end)) & F.rtrim(content).endswith(F.concat(end, F.lit(">")))
    held = F.from_xml(F.concat(F.lit("<held-whole>"), F.regexp_replace(content, _PROLOG, ""), F.lit("</held-whole>")), _CONTENTS, XML_OPTIONS)
    single = held["_corrupt_record"].isNull() & held["_VALUE"].isNull() & (F.size(held["xs_any"]) == 1)
    return F.when(plain, F.lit(True)).otherwise(F.coalesce(single, F.lit(False)))


def parse_job_files(files: DataFrame) -> DataFrame:
    """One row per file: identity columns, well-formedness and the parsed job struct ``job``."""
    parts = F.split(F.col("file_path"), "/")
    file_name = F.element_at(parts, -1)
    domain = F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))
    parsed = F.from_xml(F.col("content"), JOB_SCHEMA, XML_OPTIONS)
    # The one-element explode is an optimizer barrier: filters on the parsed struct are
    # not pushed below it and projections are not collapsed into it, so each file is
    # parsed exactly once however many columns read the struct.
    out = files.select(
        "file_path",
        domain.alias("domain"),
        _job_name(file_name).alias("job_name"),
        F.explode(F.array(parsed)).alias("job"),
        "content",
    )
    out = out.withColumn("job_id", F.concat_ws("/", "domain", "job_name"))
    parses = F.col("job").isNotNull() & F.col("job._corrupt_record").isNull()
    return out.withColumn("well_formed", F.when(parses, _one_root(F.col("content"))).otherwise(F.lit(False))).drop("content")


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def job_definition_load(parsed: DataFrame) -> DataFrame:
    """Per file: domain, job name, well-formedness and direct-child counts."""
    wf = F.col("well_formed")
    return parsed.select(
        "file_path", "domain", "job_name", "job_id", "well_formed",
        F.when(wf, _count(F.col("job.context"))).alias("contexts"),
        F.when(wf, _count(F.col("job.node"))).alias("component_count"),
        F.when(wf, _count(F.col("job.connection"))).alias("connection_count"),
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("well_formed"))
