"""Landed application files: records follow the quotes, and malformed ones are set aside."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loan_files
from ledgerline.plans.loans import FEED_FIELDS
from ledgerline.sources.files import delimited_records
from ledgerline.sources.tables import read_table


def plain_records(text):
    """(line, raw, fields, closed) of each record, read character by character."""
    out, at, line = [], 0, 1
    while at < len(text):
        start, fields, closed = at, [], True
        while True:
            value = ""
            if text[at : at + 1] == '"':
                at += 1
                while True:
                    if at >= len(text):
                        closed = False
                        break
                    if text[at] == '"' and text[at + 1 : at + 2] == '"':
                        value, at = value + '"', at + 2
                    elif text[at] == '"':
                        at += 1
                        break
                    else:
                        value, at = value + text[at], at + 1
            while at < len(text) and text[at] not in ",\n":
                value, at = value + text[at], at + 1
            fields.append(value)
            if text[at : at + 1] != ",":
                break
            at += 1
        raw = text[start:at]
        if text[at : at + 1] == "\n":
            at += 1
            if raw.endswith("\r"):
                raw, fields[-1] = raw[:-1], fields[-1][:-1]
        out.append((line, raw, [f or None for f in fields], closed))
        line += text[start:at].count("\n")
    return out


ODD_TEXTS = [
    "", "\n", "h", "h\r\n", 'a,b\n"x\r\ny",2\r\n\r\n3,"say ""hi"", twice"', 'a\n"open, and\nso on\n', 'a\n"",""""\n', 'a\nmid"quote,"b"tail"x\n',
    'a\n,\n,,\n"a"\r\n"b\r"\r\n', 'a\nx\ry\n', '"h\n1",b\n1,2', "a\n" + '"' + 'x""' * 50_000 + '\n",1\n', "a\n" + "1,2\n" * 3000,
]


def test_records_match_a_plain_reader(spark):
    files = spark.createDataFrame([(f"f{i:02d}", t) for i, t in enumerate(ODD_TEXTS)], "file_name string, content string")
    got = {}
    for r in delimited_records(files).orderBy("file_name", "record_no").collect():
        got.setdefault(r.file_name, []).append((r.line_no, r.raw, r.fields if r.closed else None, r.closed))
    for i, text in enumerate(ODD_TEXTS):
        expected = [(n, raw, fields if closed else None, closed) for n, raw, fields, closed in plain_records(text)]
        assert got.get(f"f{i:02d}", []) == expected, text[:80]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_and_quarantine(spark, tmp_path, name):
    files = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), "loan_application_files")
    loaded, quarantined = loan_files.run_loan_file_load(files, str(tmp_path))
    good, bad = {}, {}
    for f in files.collect():
        for n, (line, raw, fields, closed) in enumerate(plain_records(f.content)):
            if (n or not closed) and raw.strip():
                ok = n and closed and len(fields) == len(FEED_FIELDS)
                (good if ok else bad)[f.file_name, line] = tuple(fields) if ok else raw
    assert {(r.file_name, r.line_no): tuple(r[c] for c in FEED_FIELDS) for r in loaded.collect()} == good
    assert {(r.file_name, r.line_no): r.raw for r in quarantined.collect()} == bad
    assert loaded.count() == len(good) and any("\n" in (v or "") for row in good.values() for v in row)


def test_unclosed_quotes_are_set_aside(spark, tmp_path):
    # Made-up files: one quoted line break, then a record cut off inside its quotes; and a cut-off header.
    row = ",".join(["v"] * 10)
    texts = [("a.csv", f'h\n"x\ny",{row},z\n\n"cut,{row}\nrest\n'), ("b.csv", '"h,1\n2')]
    files = spark.createDataFrame([(n, dt.datetime(2024, 3, 1), t) for n, t in texts], "file_name string, received_at timestamp_ntz, content string")
    loaded, quarantined = loan_files.run_loan_file_load(files.withColumn("other", F.lit(1)), str(tmp_path))
    assert [(r.file_name, r.line_no, r.application_id, r.status) for r in loaded.collect()] == [("a.csv", 2, "x\ny", "z")]
    got = sorted(tuple(r) for r in quarantined.collect())
    assert got == [("a.csv", 5, f'"cut,{row}\nrest\n'), ("b.csv", 1, '"h,1\n2')]
