"""Job-definition analytics against a plain-Python reference over the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sources.jobfiles import parse_job_files
from .compare import rows_of

# Made-up job files for the test: odd names, a truncated file, repeated parameters,
# entities, qualified table names, DUAL, a cycle and a password parameter.
ODD_FILES = [
    ("jobs/alpha/load_a_0.1.item", """<?xml version="1.0"?>
<p:Job xmlns:p="urn:x">
  <context name="Default">
    <contextParameter name="pw" type="id_Password" value="secret" comment="c"/>
    <contextParameter name="batch_date" type="id_String" value="a &amp; b"/>
  </context>
  <context>
    <contextParameter name="batch_date" type="id_String"/>
    <contextParameter name="p3" type="id_String" value="x"/>
    <contextParameter name="p4" type="id_String" value="x"/>
    <contextParameter name="p5" type="id_String" value="x"/>
  </context>
  <parameters><routinesParameter name="Numeric"/><routinesParameter name="MyUtil"/><routinesParameter name="MyUtil"/></parameters>
  <node componentName="tDBInput">
    <elementParameter name="UNIQUE_NAME" value="in_1"/>
    <elementParameter name="QUERY" value="&quot;SELECT * FROM raw.STG_A a JOIN B b ON 1=1, DUAL WHERE x IN (SELECT y from dual)&quot;"/>
    <elementParameter name="DB_VERSION" value="V1"/>
    <metadata connector="FLOW" name="s"><column name="A" type="id_String" nullable="true" key="true"/><column name="B"/></metadata>
  </node>
  <node componentName="tDBInput">
    <elementParameter name="UNIQUE_NAME" value="in_2"/>
    <elementParameter name="TABLE" value="&quot;LOOKUP_T&quot;"/>
    <elementParameter name="DB_VERSION" value="V2"/>
  </node>
  <node componentName="tMap">
    <elementParameter name="UNIQUE_NAME" value="map_1"/>
    <elementParameter name="UNIQUE_NAME" value="map_1b"/>
    <metadata connector="FLOW" name="a"/><metadata connector="FLOW" name="b"/><metadata connector="REJECT" name="c"/>
    <nodeData>
      <inputTables name="row1"><mapperTableEntries name="skip" expression="row1.X"/></inputTables>
      <varTables name="Var"><mapperTableEntries name="v" expression="row2.A != null ? Math.abs(row2.A) : 0"/></varTables>
      <outputTables name="out1">
        <mapperTableEntries name="o1" expression="row1.A"/>
        <mapperTableEntries name="o2" expression=""/>
        <mapperTableEntries name="o3"/>
        <mapperTableEntries name="o4" expression="row1.EMAIL.contains(&quot;@&quot;) &amp;&amp; row1.B || row1.C &amp;&amp;&amp; (int) x"/>
      </outputTables>
    </nodeData>
  </node>
  <node componentName="tDBOutput">
    <elementParameter name="UNIQUE_NAME" value="out_1"/>
    <elementParameter name="TABLE" value="T_B"/>
  </node>
  <node componentName="tDBRow">
    <elementParameter name="UNIQUE_NAME" value="row_1"/>
    <elementParameter name="QUERY" value="&quot;UPDATE ops.T_A SET x = 1; insert  into T_C select * from T_B&quot;"/>
  </node>
  <connection source="in_1" target="map_1b" label="row1"/>
  <connection connectorName="LOOKUP" source="in_2" target="map_1b" label="row2"/>
  <connection source="map_1b" target="out_1" label="out1"/>
  <connection source="map_1b" target="row_1" label="out2"/>
</p:Job>"""),
    ("jobs/beta/use_b_1.0.item", """<Job>
  <node componentName="tDBInput"><elementParameter name="QUERY" value="select * from T_B join T_C on 1=1"/></node>
  <node componentName="tDBOutput"><elementParameter name="TABLE" value="STG_A"/></node>
</Job>"""),
    ("jobs/beta/broken_0.1.item", "<Job><node componentName=\"tMap\"><elementParameter name="),
    ("jobs/gamma/plain.item", "<Job><node/></Job>"),
    ("jobs/gamma/commented.item", "\ufeff<?xml version='1.0'?>\n<!DOCTYPE Job>\n<!-- a --><Job><node/><Job/></Job> <!-- </Job> -->\n<?end?>\n"),
    ("jobs/gamma/second_root.item", "<Job><node/></Job><Job><node/></Job>"),
    ("jobs/gamma/other_root.item", "<Job><node/></Job>\n<Other/>"),
    ("jobs/gamma/text_after.item", "<Job><node/></Job> done"),
    ("jobs/gamma/cut_after.item", "<Job><node/></Job>\n<nod"),
    ("jobs/gamma/closed_twice.item", "<Job><node/></Job></Job>"),
    ("jobs/gamma/empty_root.item", "<Job/>"),
    ("jobs/gamma/roots_apart.item", "<Job/><node></node>"),
    ("jobs/gamma/text_before.item", "x <Job><node/></Job>"),
    ("jobs/gamma/blank.item", " \n"),
]


def _jobs_of(spark, files):
    return spark.createDataFrame(files, "file_path string, content string")


def same(df, expected):
    assert rows_of([tuple(r) for r in df.collect()]) == rows_of(expected)


# Expressions with their points, worked out by hand.
POINTS = [
    ("row1.A", 0), ("", 0), ("a ? b", 0), ("a : b", 0), ("a ? b : c", 8), ("a ? b : c ? d : e", 11), ("?:", 8),
    ('x.replaceAll("a", "b")', 3), ('x.replace("a", "b").replaceAll("c", "d")', 3), ("x.replaceFirst(a)", 0),
    ("x.substring(1)", 2), ("x.substring(1).substring(2)", 2), ("x.contains(y)", 3), ("x.matches(y) || x.contains(z)", 5),
    ("a && b", 2), ("a && b && c || d", 6), ("a &&& b", 2), ("a &&&& b", 4), ("a | b & c", 0),
    ("Math.abs(a - b)", 7), ("Math.PI", 3), ("math.abs(a)", 0), ("EMAIL.contains(x)", 7), ("row1.EMAIL.trim()", 4), ("A.b(c)", 0), ("Ab.c_1(d)", 4),
    ("Ab.(d)", 0), ("A1.b(c)", 0), ("Integer.parseInt(a)", 6), ("(int) a", 2), ("(double) a + (int) b", 2), ("(Int) a", 0),
    ("row1.EMAIL != null ? row1.EMAIL.toLowerCase() : null", 12),
    ("a" * 159, 0), ("a" * 160, 1), ("a" * 239, 1), ("\u00e9" * 240, 2), ("a ? b : c" + " " * 151, 9),
]


def test_expression_points(spark):
    got = spark.createDataFrame(POINTS, "e string, expected int").select("e", jobs.expression_points("e").alias("points")).collect()
    assert [(r.e, r.points) for r in got] == POINTS


def points_of(parsed):
    return {r.expression: r.points for r in jobs.expression_complexity(parsed).collect()}


def test_complexity_factors(spark):
    # A made-up job with every factor: five components, a mapper with two inputs and two output flows.
    expression = "Tools.clean(row2.a) ? b : c" + " &amp;&amp; d" * 14
    content = f"""<Job>
      <context>{'<contextParameter name="p"/>' * 6}</context>
      <parameters><routinesParameter name="Numeric"/><routinesParameter name="Tools"/><routinesParameter name="Tools"/></parameters>
      <node componentName="tMap"><elementParameter name="UNIQUE_NAME" value="map"/>
        <metadata connector="FLOW"/><metadata connector="FLOW"/>
        <nodeData><outputTables name="o"><mapperTableEntries name="x" expression="{expression}"/></outputTables></nodeData></node>
      <node componentName="tDBRow"/><node componentName="tDBRow"/>
      <node componentName="a"><elementParameter name="DB_VERSION" value="V2"/></node>
      <node componentName="b"><elementParameter name="DB_VERSION" value="V1"/></node>
      <connection source="a" target="map"/><connection source="b" target="map"/>
      <connection source="map" target="c"/><connection source="map" target="d"/></Job>"""
    files = _jobs_of(spark, [("jobs/x/full.item", content), ("jobs/x/plain.item", "<Job><node/></Job>")])
    got = {r.file_path: r for r in jobs.job_complexity_factors(parse_job_files(files)).collect()}
    assert got["jobs/x/plain.item"].factors == []
    full = got["jobs/x/full.item"]
    assert full.factors == [
        "5 components", "4 connections (multi-flow)", "Complex tMap expressions (score=40)", "tMap has 2 output flows (split/reject)",
        "tMap joins 2 input sources", "Custom routines: Tools, Tools", "6 context parameters", "Uses tDBRow (dynamic SQL execution)",
        "Uses tDBRow (dynamic SQL execution)", "Cross-database: V1, V2",
    ]
    assert (full.score, full.tier) == (10 + 10 + 25 + 15 + 10 + 16 + 5 + 20 + 10, "COMPLEX")


def test_password_values_removed(spark):
    parsed = parse_job_files(_jobs_of(spark, ODD_FILES))
    rows = jobs.job_context_parameters(parsed).filter(F.col("param_type") == "id_Password").collect()
    assert rows and all(r.param_value is None for r in rows)
