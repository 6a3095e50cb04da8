"""Report and extract files round-trip: quotes, separators, line breaks and nulls."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.plans import payments, regulatory
from ledgerline.session import work_dir
from ledgerline.sources.files import all_text_schema, read_delimited_extract
from ledgerline.sources.tables import read_table

from .compare import rows_of


def test_archive_round_trip_byte_for_byte(spark, sf001):
    out = work_dir(spark, "test-archive")
    archive = regulatory.regulatory_archive(read_table(spark, sf001, "compliance_reports"))
    path = regulatory.write_regulatory_archive(archive, out)
    assert os.path.basename(path) == "regulatory_archive_20240401.csv"
    back = read_delimited_extract(spark, path, regulatory.REPORT_SCHEMA)
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in archive.collect()])


def test_odd_text_round_trip(spark):
    out = work_dir(spark, "test-odd-text")
    # Made-up report bodies that exercise the quoting rules.
    bodies = ['a|b', 'say "hi"', "line1\r\nline2", "  padded  ", "", None, "ünïcødé ✓", '{"k": "v|w"}\n']
    df = spark.createDataFrame([(f"R{i}", "T", "Q", dt.datetime(2020, 1, 1), b) for i, b in enumerate(bodies)],
                               regulatory.REPORT_SCHEMA)
    path = regulatory.write_regulatory_archive(df, out)
    back = read_delimited_extract(spark, path, regulatory.REPORT_SCHEMA)
    got = {r.report_id: r.report_data for r in back.collect()}
    expected = {f"R{i}": b for i, b in enumerate(bodies)}
    assert got == expected


def test_discrepancy_report_quotes_every_field(spark, sf001):
    out = work_dir(spark, "test-discrepancy")
    report = payments.payment_discrepancy_query(spark, sf001)
    path = payments.write_discrepancy_report(report, out)
    assert os.path.basename(path) == "discrepancy_report_2024-04-01.csv"
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    lines = [ln for ln in text.splitlines() if ln]
    assert lines[0].startswith('"payment_id","loan_id"')
    assert all(ln.startswith('"') for ln in lines)
    back = spark.read.option("header", True).csv(path)
    assert back.count() == report.count()


def test_cfpb_pipe_extract(spark, sf001):
    out = work_dir(spark, "test-cfpb")
    extract = regulatory.cfpb_extract_query(spark, sf001)
    path = regulatory.write_cfpb_extract(extract, out)
    assert os.path.basename(path) == "cfpb_hmda_20240331.csv"
    back = read_delimited_extract(spark, path, all_text_schema(extract.columns))
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in extract.collect()])
