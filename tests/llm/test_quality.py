"""Quality rules: accuracy on texts that were held out, and defined results for odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm import quality


def tables(spark):
    """Made-up texts; those of low quality repeat words, shout, or hold marks between words."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(800)]
    docs, labels = [], []
    for k in range(900):
        text = rng.choices(words, k=rng.randint(12, 150))
        kind = k % 9
        if kind == 0:
            text = [w for w in text[:6] for _ in range(20)]
        elif kind == 1:
            text = [w.upper() + "!!" for w in text]
        elif kind == 2:
            text = " | ".join(text).split(" ")
        docs.append((k, " ".join(text), "x", 1.0))
        labels.append((k, int(kind > 2), k % 2))
    docs += [(1000, None, "x", 1.0), (1001, "", None, None), (1002, "many | marks " * 40_000, "x", 1.0), (1002, "many | marks " * 40_000, "x", 1.0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string, words double"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = tables(spark)
    out = quality.quality_scores(docs, labels).cache()
    judged = out.join(labels, "doc_id").where("held_out")
    assert judged.count() > 200 and judged.where("predicted = quality").count() / judged.count() > 0.97
    assert out.count() == docs.count() and out.where("score is null or score < 0 or score > 1").isEmpty()
    assert {r.predicted for r in out.where("doc_id = 1002").collect()} == {0}
    assert out.where(quality.held_out("doc_id") != F.col("held_out")).isEmpty()
    kept = quality.keep_quality(docs, labels)
    assert kept.columns == docs.columns and 550 < kept.count() < 650


def test_rules_are_plain_sql(spark):
    docs, labels = tables(spark)
    model = quality.train(docs, labels)
    assert 3 <= len(model.rules) <= 150 and all(w for _, w in model.rules)
    plan = quality.quality_scores(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_labels_of_one_kind_or_none(spark):
    docs, labels = tables(spark)
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert {r.predicted for r in quality.quality_scores(docs, labels.where("quality = 0")).collect()} == {0}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
