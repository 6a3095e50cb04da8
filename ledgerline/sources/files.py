"""Delimited files: typed reads of landed CSV, report and extract writes.

Writers produce a folder of part files (one per task), so large reports are
written in parallel; readers take an explicit schema and never infer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
    date_format: str = "yyyy-MM-dd",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text with a declared schema; ``"`` quotes and escapes, blank lines skipped."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("dateFormat", date_format)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv_report(df: DataFrame, path: str) -> str:
    """Comma-separated, header, every field quoted, overwrite."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_delimited_extract(df: DataFrame, path: str, sep: str = "|") -> str:
    """Separated extract with header; fields quoted only when they hold the separator,
    a quote or a line break; no whitespace trimming; UTF-8."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    return path


# Marks a quoted empty field while reading, so empty text and null stay distinct.
_EMPTY_MARK = "\u0001empty\u0001"


def read_delimited_extract(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read back an extract written by :func:`write_delimited_extract` (empty text stays
    empty, an unquoted empty field is null)."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


# A quoted field up to its closing quote.  Here and below every repetition is possessive, so matching
# takes linear time and no stack, however long a text is.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'


def _field(sep: str) -> str:
    """One field, as a pattern: quoted, with what follows the closing quote; plain; or quoted without an end."""
    sep = re.escape(sep)
    return rf'(?:{_QUOTED}[^{sep}\n]*+|(?!")[^{sep}\n]*+|"[\s\S]*+)'


def delimited_records(files: DataFrame, sep: str = ",") -> DataFrame:
    """Split whole files, ``(file_name, ..., content)``, into records that follow the quotes.

    A field that starts with a quote runs to its closing quote and may hold separators and line
    breaks; two quotes inside it mean one.  Any other line feed, with a carriage return right
    before it, ends a record.  Adds ``record_no`` (from 0), ``line_no`` (the file's line on which the
    record starts, from 1), ``raw``, ``fields`` (empty ones are null, nothing is trimmed) and
    ``closed``, which is false where a quote never ends and so runs to the end of the file.
    """
    record = rf"{_field(sep)}(?:{re.escape(sep)}{_field(sep)})*+(?:\n|\z)"
    others = [c for c in files.columns if c != "content"]
    found = files.select(*others, F.posexplode(F.regexp_extract_all("content", F.lit(record), F.lit(0))).alias("record_no", "text"))
    # A file's records fit in one task, as the file came in one row.
    before = Window.partitionBy("file_name").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    found = found.withColumn("line_no", (F.coalesce(F.sum(breaks).over(before), F.lit(0)) + 1).cast("int"))
    ended = F.concat(F.lit(sep), F.regexp_replace("text", r"\r?\n\z", ""))
    found = found.where("text != ''").withColumn("parts", F.regexp_extract_all(ended, F.lit(f"{re.escape(sep)}({_field(sep)})"), F.lit(1)))
    whole = rf"\A{_QUOTED}([\s\S]*)\z"
    value = lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, whole, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, whole, 2))).otherwise(f)
    closed = ~F.exists("parts", lambda f: f.startswith('"') & ~f.rlike(whole))
    return found.select(
        *others, "record_no", "line_no", F.when(closed, F.regexp_replace("text", r"\r?\n\z", "")).otherwise(F.col("text")).alias("raw"),
        F.transform("parts", lambda f: F.nullif(value(f), F.lit(""))).alias("fields"), closed.alias("closed"))


def read_landed_lines(spark: SparkSession, path: str, columns: list[str], glob: str = "*.csv",
                      sep: str = ",", header: bool = True) -> DataFrame:
    """Landed delimited files as all-text records with ``file_name``, ``line_no`` (1-based,
    the header is line 1), the file's modification time and one text column per field.

    Each file is read whole, so records keep their line numbers and quoted line breaks; files are
    parsed in parallel.  Missing fields are null and surplus ones are left out.
    """
    files = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
        .text(path, wholetext=True)
        .select(
            F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified_at"),
            F.col("value").alias("content"),
        )
    )
    records = delimited_records(files, sep)
    if header:
        records = records.filter(F.col("record_no") > 0)
    return records.select("file_name", "line_no", "file_modified_at", *[F.get("fields", i).alias(c) for i, c in enumerate(columns)])
