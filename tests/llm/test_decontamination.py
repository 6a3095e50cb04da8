"""Benchmark passages found by the index against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import benchmark_report, remove_benchmark
from ledgerline.llm.fmindex import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items):
    out = []
    for i, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            p = plain_words(passage)
            size = min(10, len(p))
            windows = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(words)):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        ids = ",".join(sorted(found))
        out.append((i, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def corpus(seed):
    r = random.Random(seed)
    pool = ["the", "of", "Été", "naïve", "x1", "and", "to", "ß", "go", "on"]
    prose = lambda n: " ".join(r.choices(pool, k=n)).replace("x1 go", "x1, go\n")
    items = [(k, prose(r.choice([0, 1, 3, 9, 10, 11, 25]) if k > 2 else 30)) for k in range(11)] + [(11, None), (12, "!?"), (0, prose(12))]
    items = [(k, t) for k, t in items if t is None or len(plain_words(t)) != 1] + [(40, "rareword")]
    docs = [(k, prose(r.randint(0, 60)) + " " + (r.choice(items)[1] or "") + "; " + prose(r.randint(0, 30))) for k in range(60)]
    docs += [(90, None), (91, ""), (92, "a RareWord here"), (93, items[0][1].replace("the", "The")), (93, items[0][1].replace("the", "The")), (94, prose(30_000))]
    return docs, items


@pytest.mark.parametrize("seed,block", [(1, None), (2, 200)])
def test_report_equals_plain_search(spark, monkeypatch, seed, block):
    if block:
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    docs, items = corpus(seed)
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, benchmark_report(d, b).collect()), key=str) == plain(docs, items)


def test_removal_leaves_no_passage(spark):
    docs, items = corpus(5)
    items = [i for i in items if len(plain_words(i[1])) >= 10]
    d = spark.createDataFrame([(*x, "s", len(x[1] or "")) for x in docs], "doc_id long, text string, found0 string, n_chars int")
    b = spark.createDataFrame(items, "item_id long, text string")
    out = remove_benchmark(d, b)
    assert out.schema == d.schema and benchmark_report(out, b).where("contaminated").isEmpty()
    before = {i: h for i, _, h, *_ in plain(docs, items)}
    texts = dict(docs)
    assert all(r.text == texts[r.doc_id] for r in out.collect() if not before[r.doc_id])
    assert {r.doc_id for r in out.collect()} == set(texts) - {93}
    assert remove_benchmark(d, b.limit(0)).count() == d.count() and remove_benchmark(d.limit(0), b).count() == 0


def test_removal_searches_each_text_once(spark):
    d = spark.createDataFrame([(1, "a text", 6)], "doc_id long, text string, n_chars int")
    b = spark.createDataFrame([(1, "some passage")], "item_id long, text string")
    plan = remove_benchmark(d, b)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_index_locates_every_occurrence():
    r = np.random.default_rng(4)
    for _ in range(60):
        text = np.append(r.integers(0, 4, r.integers(1, 80)), 0)
        index = FmIndex(text, 4)
        rows = np.array([[a, b, c] for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)])
        found = set(zip(*map(np.ndarray.tolist, index.search(rows))))
        assert found == {(p, k) for p, w in enumerate(rows.tolist()) for k in range(len(text) - 2) if text[k : k + 3].tolist() == w}
