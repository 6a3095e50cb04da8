"""Duplicate customers merged into one record each, against a plain union of sets."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import consolidation
from ledgerline.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def plain_groups(customers):
    """Customer id to group, by merging sets of ids that share an identifier."""
    group = {c.customer_id: {c.customer_id} for c in customers}
    seen = {}
    for c in customers:
        digits = re.sub("[^0-9]", "", c.ssn or "")
        email = (c.email or "").strip("".join(map(chr, range(33)))).lower()
        for key in (("ssn", digits) if len(digits) == 9 else None, ("email", email) if email else None):
            if key in seen and key:
                merged = group[c.customer_id] | group[seen[key]]
                for member in merged:
                    group[member] = merged
            elif key:
                seen[key] = c.customer_id
    return group


@pytest.mark.parametrize("name", FOLDERS)
def test_matches_a_plain_version(spark, tmp_path, name):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), "customer_master")
    customers = table.collect()
    group = plain_groups(customers)
    paths = consolidation.run_customer_consolidation(table.repartition(5, "email"), str(tmp_path))
    masters = {r.customer_id: r.master_id for r in spark.read.parquet(paths["masters"]).collect()}
    assert masters == {c: min(g) for c, g in group.items()}
    by_id = {c.customer_id: c for c in customers}
    rows = spark.read.parquet(paths["customers"]).collect()
    assert sum(r.members for r in rows) == len(customers) and len(rows) == len(set(masters.values()))
    for r in rows:
        members = group[r.master_id]
        latest = max((by_id[m].last_updated or dt.datetime.min for m in members))
        best = min(m for m in members if (by_id[m].last_updated or dt.datetime.min) == latest)
        assert [r[c] for c in consolidation.SURVIVING_COLUMNS] == [by_id[best][c] for c in consolidation.SURVIVING_COLUMNS]
        assert r.members == len(members)


def test_a_very_common_email_makes_no_pairs(spark, sf001):
    # Made up: 200,000 registrations under one shared address, and one person beside them.
    one = read_table(spark, sf001, "customer_master").limit(1)
    many = spark.range(200_000).select(F.format_string("C%09d", "id").alias("id")).crossJoin(F.broadcast(one.drop("customer_id", "email", "ssn")))
    many = many.withColumnRenamed("id", "customer_id").withColumns({"email": F.lit(" Office@shared.test"), "ssn": F.lit(None).cast("string")})
    apart = many.limit(1).withColumns({"customer_id": F.lit("D"), "email": F.lit(" ")})
    masters = consolidation.customer_masters(many.unionByName(apart)).groupBy("master_id").count()
    assert {r[0]: r[1] for r in masters.collect()} == {"C000000000": 200_000, "D": 1}
