"""Repeated lines against brute force, and the bit-parallel distance against the built-in one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lines
from ledgerline.llm.lines import repeated_lines, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(r, line, n):
    for _ in range(n):
        at = r.randrange(len(line) + 1)
        line = line[:at] + r.choice(["", "x", "é", "🙂"]) + line[at + r.randint(0, 1) :]
    return line


def brute(docs, edits):
    places = [(i, k, line) for i, t in docs for k, line in enumerate((t or "").split("\n")) if line.strip(" ")]
    group = list(range(len(places)))
    for a, (_, _, x) in enumerate(places):
        for b, (_, _, y) in enumerate(places[:a]):
            if group[a] != group[b] and (x == y or min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) <= edits and distance(x, y) <= edits):
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for g, (i, k, _) in zip(group, places, strict=True):
        first[g] = min(first.get(g, (i, k)), (i, k))
    return {i: (sum(p[0] == i for p in places), [k for g, (j, k, _) in zip(group, places, strict=True) if j == i and first[g] != (j, k)]) for i, _ in docs}


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_brute_force(spark, edits):
    r = random.Random(edits)
    base = ["".join(r.choices("abcde fgé", k=r.choice([4, 19, 20, 21, 40, 70]))) for _ in range(25)]
    docs = [(k, "\n".join(edited(r, r.choice(base), r.randint(0, 3)) for _ in range(r.randint(1, 5)))) for k in range(50)]
    docs += [(100, None), (101, ""), (102, " \n\n"), (103, "z" * 700), (104, "z" * 701)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    assert {x.doc_id: (x.n_lines, x.repeated) for x in repeated_lines(df, edits).collect()} == brute(docs, edits)
    assert repeated_lines(df.limit(0), edits).count() == 0


def test_very_long_lines(spark):
    long = "ab" * 30_000
    df = spark.createDataFrame([(1, long), (2, long[1:]), (3, long[::-1])], "doc_id long, text string")
    assert {x.doc_id: x.repeated for x in repeated_lines(df).collect()} == {1: [], 2: [0], 3: [0]}


def test_two_changed_characters_make_a_copy(spark):
    line = "Minutes of the meeting of 2021-03-14, with all decisions on the budget and the dates of the next ones. " * 2
    changed = line.replace("03-14", "04-15", 1)
    far = line.replace("03-14", "04-15").replace("2021", "2022")
    df = spark.createDataFrame([(1, line), (2, changed), (3, far)], "doc_id long, text string")
    assert {x.doc_id: x.repeated for x in repeated_lines(df).collect()} == {1: [], 2: [0], 3: []}


def test_distance_equals_the_built_in_one(spark):
    r = random.Random(5)
    rows = [(a := "".join(r.choices("abc", k=r.randint(0, 12))), edited(r, a, r.randint(0, 4))) for _ in range(400)]
    df = spark.createDataFrame(rows, "a string, b string")
    for k in (0, 1, 2, 3):
        assert df.where(within_edits(F.col("a"), F.col("b"), k) != (F.levenshtein("a", "b") <= k)).isEmpty()


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_like_lines_share_one_of_few_segments(spark, edits):
    r = random.Random(edits)
    rows = [(a := "".join(r.choices("abcdefgh é", k=r.randint(20, 300))), edited(r, a, edits)) for _ in range(2000)]
    df = spark.createDataFrame([x for x in rows if len(x[1]) >= 20], "a string, b string")
    keys = lambda line: lines.segment_keys(F.col(line), F.length(line), *lines.cuts(F.length(line), edits), edits)
    df = df.select(keys("a").alias("a"), keys("b").alias("b"))
    assert df.where(~F.arrays_overlap("a", "b")).isEmpty()
    assert df.agg(F.avg(F.size("a"))).first()[0] < {1: 3, 2: 5, 3: 8}[edits]


def test_lines_that_meet_are_known_before_texts_are_joined(spark, monkeypatch):
    plans, write = {}, lines.stored

    def recorded(df, label, *args):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, label, *args)

    monkeypatch.setattr(lines, "stored", recorded)
    df = spark.createDataFrame([(1, "A line that stands in two texts."), (2, "A line that stands in two texts!"), (3, "Another line, which nothing repeats.")], "doc_id long, text string")
    assert {x.doc_id: x.repeated for x in lines.repeated_lines(df).collect()} == {1: [], 2: [0], 3: []}
    assert "BroadcastHashJoin" in plans["line-texts"] and "HashAggregate" not in plans["line-texts"]


def test_texts_are_marked_before_they_are_shuffled(spark, monkeypatch):
    plans, write = {}, lines.stored
    monkeypatch.setattr(lines, "stored", lambda df, label, *args: plans.update({label: df._jdf.queryExecution().executedPlan().toString()}) or write(df, label, *args))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if many lines met others
    try:
        df = spark.createDataFrame([(1, "A line that stands in two texts."), (2, "A line that stands in two texts!")], "doc_id long, text string")
        assert {x.doc_id: x.repeated for x in lines.repeated_lines(df).collect()} == {1: [], 2: [0]}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = plans["line-texts"]
    assert 0 < plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # the outer join is printed first
