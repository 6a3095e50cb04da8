"""Table operators: properties on rows the tests build (nulls, repeats, hot keys)."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components
from ledgerline.operators.keys import surrogate_keys
from ledgerline.operators.running import running_total
from ledgerline.operators.scd import scd2_apply
from ledgerline.operators.tables import delete_where, latest_per_key, update_by_key, upsert
from .compare import rows_of


def rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def test_latest_per_key_hot_key(spark):
    data = [("hot", i, f"v{i}") for i in range(500)] + [("a", 1, "x"), ("a", 1, "y"), ("b", None, "z")]
    df = spark.createDataFrame(data, "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"hot": (499, "v499"), "a": (1, "y"), "b": (None, "z")}


def test_upsert_replaces_adds_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, v string")
    changes = spark.createDataFrame([("1", "new", 1), ("1", "newer", 2), ("3", "add", 1)], "id string, v string, o int")
    once = upsert(target, changes.select("id", "v", F.col("o").alias("__o")), ["id"], ["__o"])
    assert rows(once) == [("1", "newer"), ("2", "keep"), ("3", "add")]
    twice = upsert(once, changes.select("id", "v", F.col("o").alias("__o")), ["id"], ["__o"])
    assert rows(twice) == rows(once)


def test_update_by_key_sets_null_and_ignores_unmatched(spark):
    target = spark.createDataFrame([("1", "a", 1), ("1", "a", 1), ("2", "b", 2)], "id string, s string, n int")
    changes = spark.createDataFrame([("1", None), ("9", "x")], "id string, s string")
    out = update_by_key(target, changes, ["id"], {"s": F.col("s")})
    assert rows(out) == [("1", None, 1), ("1", None, 1), ("2", "b", 2)]


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    assert rows(delete_where(df, F.col("x") < 3)) == rows_of([(5,), (None,)])


def test_surrogate_keys_dense_and_stable(spark):
    ids = [f"C{i:05d}" for i in random.Random(7).sample(range(100000), 3000)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    expected = [(k, n + 1) for n, k in enumerate(sorted(ids))]
    for parts in (1, 7, 31):
        got = sorted((r.id, r.sk) for r in surrogate_keys(df.repartition(parts), ["id"], "sk").collect())
        assert got == expected


def test_scd2_second_run_changes_nothing(spark):
    dim = spark.createDataFrame(
        [(1, "A", "x", 1, dt.date(2023, 1, 1), None, 1), (2, "B", "y", 1, dt.date(2023, 1, 1), None, 1),
         (3, "B", "y", 1, dt.date(2023, 2, 1), None, 1), (4, "C", None, 1, dt.date(2023, 1, 1), None, 1)],
        "sk long, id string, v string, w int, s date, e date, c int",
    )
    staged = spark.createDataFrame([("A", "x", 1), ("B", "z", 1), ("C", None, 1), ("D", "n", None)], "id string, v string, w int")
    eff = dt.date(2024, 4, 1)
    kw = dict(sk_col="sk", start_col="s", end_col="e", current_col="c")
    once = scd2_apply(dim, staged, ["id"], ["v", "w"], eff, **kw)
    got = rows(once)
    assert (2, "B", "y", 1, dt.date(2023, 1, 1), eff, 0) in got and (3, "B", "y", 1, dt.date(2023, 2, 1), eff, 0) in got
    new_rows = [r for r in got if r[0] > 4]
    assert sorted(r[0] for r in new_rows) == [5, 6] and {r[1] for r in new_rows} == {"B", "D"}
    assert rows(scd2_apply(once, staged, ["id"], ["v", "w"], eff, **kw)) == got


def test_components_of_a_star_and_a_chain(spark):
    star = [("hub", f"s{i:04d}") for i in range(2000)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(300)]
    df = spark.createDataFrame(star + chain + [(None, "x"), ("y", None), ("z", "z")], "a string, b string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == {v: "hub" for _, v in star} | {v: "c000" for _, v in chain}


def test_component_rounds_read_their_input_twice(spark, monkeypatch):
    from ledgerline.sources import tables

    scans, write = [], tables.StepTables.write

    def counting(self, df, **metrics):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("parquet"))
        return write(self, df, **metrics)

    monkeypatch.setattr(tables.StepTables, "write", counting)
    connected_components(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "a string, b string")).count()
    assert len(scans) > 2 and max(scans) <= 2


def test_running_total_of_a_busy_key(spark):
    rng = random.Random(5)
    data = [("busy" if i % 3 else f"k{i % 7}", i, rng.randint(-5, 50)) for i in range(5000)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "k string, o int, v long")
    got = {(r.k, r.o): r.t for r in running_total(df, ["k"], ["o"], "v", "t").collect()}
    sums, expected = {}, {}
    for k, o, v in sorted(data):
        sums[k] = expected[k, o] = sums.get(k, 0) + v
    assert got == expected


def test_map_columns_and_fan_out(spark):
    from ledgerline.operators.tables import fan_out, map_columns

    df = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")
    out = map_columns(df, [("s", F.col("a") + F.coalesce("b", F.lit(0))), ("t", F.col("s") * 2)], ["a", "t"])
    assert rows(out) == [(1, 6), (3, 6)]
    shared, outs = fan_out(df, {"left": ["a"], "right": [F.col("b").alias("bb")]})
    assert rows(outs["left"]) == [(1,), (3,)] and rows(outs["right"]) == rows_of([(2,), (None,)])
    shared.unpersist()


def test_side_output_counts_rows(spark):
    from ledgerline.session import work_dir
    from ledgerline.sources.tables import side_output

    path = work_dir(spark, "test-side-output")
    df = spark.createDataFrame([(i,) for i in range(7)], "x int")
    assert side_output(df, path, "r1") == 7
    assert side_output(df.filter("x < 3"), path, "r1") == 3
    assert spark.read.parquet(path).count() == 3


def test_lookup_keeps_row_count(spark):
    from ledgerline.operators.tables import lookup

    main = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("z", 4)], "k string, x int")
    ref_rows = spark.createDataFrame([("a", 1, "old"), ("a", 5, "new"), ("b", 2, "only"), ("b", 2, "also")], "k string, o int, v string")
    out = lookup(main, ref_rows, ["k"], ["o"], ["v"])
    assert out.count() == 4
    assert rows(out) == rows_of([("a", 1, "new"), ("a", 2, "new"), ("b", 3, "only"), ("z", 4, None)])
