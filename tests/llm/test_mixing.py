"""The sampled mix against its targets, and the whole pipeline on a small corpus."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.mixing import ALPHA, KEEP, rake, sample_to_targets, target_mix


def targets(tokens, keep):
    """Tokens to keep of each group: proportional to ``tokens ** ALPHA``, but at most all of them."""
    low, high = 0.0, max(1.0, float(tokens.max(initial=1)))
    for _ in range(80):
        scale = (low + high) / 2
        low, high = (scale, high) if np.minimum(tokens, scale * tokens**ALPHA).sum() < keep * tokens.sum() else (low, scale)
    return np.minimum(tokens, high * tokens**ALPHA)


def corpus(spark, n=6_000):
    r = random.Random(8)
    pools = [["".join(r.choices(letters, k=5)) for _ in range(200)] for letters in ("abcdef", "ghijkl", "mnopqr")]
    rows = []
    for k in range(n):
        source = r.choices(["big", "mid", "small", None], [70, 20, 8, 2])[0]
        lang = r.choices(["en", "fr", None], [80, 18, 2])[0]
        rows.append((k, " ".join(r.choices(pools[r.choices([0, 1, 2], [6, 3, 1])[0]], k=r.randint(1, 60))), lang, source, 1))
    return spark.createDataFrame(rows + [(n, None, "en", "big", 1), (n + 1, "", None, None, 1)], "doc_id long, text string, lang string, source string, topic int")


def test_marginals_meet_their_targets(spark):
    out = target_mix(corpus(spark)).toPandas()
    assert len(out) == 6_002 and out.probability.between(0, 1).all()
    for column in ("source", "lang", "topic"):
        groups = out.groupby(out[column].fillna("none").astype(str))
        total = groups.tokens.sum()
        expected = groups.apply(lambda g: (g.tokens * g.probability).sum())
        wanted = targets(total.to_numpy(float), KEEP)
        assert np.abs(expected - wanted).max() < 0.02 * total.sum(), column
    assert abs(out.tokens[out.chosen].sum() / out.tokens.sum() - KEEP) < 0.03


def test_every_language_has_its_own_target(spark):
    """Forty languages beside a third of rows without one; topics follow languages."""
    n = {None: 20_000.0} | {f"l{k:02}": 40_000.0 / (k + 1) ** 1.5 for k in range(40)}
    rows = [("web", lang, k % 8, tokens) for k, (lang, tokens) in enumerate(n.items())]
    out = rake(spark.createDataFrame(rows, "source string, lang string, topic int, tokens double")).toPandas()
    kept = {None if r.lang is None or r.lang != r.lang else r.lang: r.probability for r in out.itertuples()}
    assert len(kept) == 41 and min(kept[f"l{k:02}"] for k in range(31, 40)) > 0.9 > kept[None]


def test_topics_that_depend_on_language(spark):
    tokens = np.array([45_000.0, 35_000.0, 20_000.0])
    rows = [("web", lang, k, float(n)) for k, (lang, n) in enumerate(zip("abc", tokens, strict=True))]
    out = rake(spark.createDataFrame(rows, "source string, lang string, topic int, tokens double")).toPandas().sort_values("lang")
    assert np.abs(out.probability.to_numpy() * tokens - targets(tokens, KEEP)).max() < 0.005 * tokens.sum()


def test_sample_keeps_rows_whole(spark):
    docs = corpus(spark, 300)
    kept = sample_to_targets(docs)
    assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
    assert sample_to_targets(docs.limit(0)).count() == 0


def test_pipeline(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.columns == [*docs.columns, "shard"]
    assert 0 < out.count() < docs.count() and out.where(F.col("shard").isNull()).isEmpty()
