"""Groups of near copies against brute force over all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import jaccard
from ledgerline.llm.jaccard import drop_near_copies, jaccard_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute(docs, size, percent):
    sets = {i: shingles(t, size) for i, t in docs}
    links = {a: {b for b, y in sets.items() if a != b and x and 100 * len(x & y) >= percent * len(x | y)} for a, x in sets.items()}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(sets[i]), min(seen))
    return out


def corpus(seed):
    r = random.Random(seed)
    pool = ["".join(r.choices("aeionrstéß", k=3)) for _ in range(400)]
    shared = r.choices(pool, k=40)
    docs = []
    for _ in range(60):
        base = r.choices(pool, k=r.choice([1, 3, 5, 30, 120, 300]))
        if r.random() < 0.4:
            base[len(base) // 2 : len(base) // 2] = shared
        for _ in range(r.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(r.randint(0, len(copy) // 25 + 1)):
                copy[r.randrange(len(copy))] = r.choice(pool)
            docs.append(" ".join(copy).title() if r.random() < 0.2 else "\n".join(copy))
    # Their signatures differ in length.
    long = r.choices(pool, k=1100)
    docs += [" ".join(long[:n]) for n in (1010, 1020, 1040, 1100)]
    docs += [None, "", " \t ", "one", "One", "x " * 50_000, "x " * 50_001 + "y"]
    ids = r.sample(range(10_000), len(docs))
    return list(zip(ids, docs, strict=True))


@pytest.mark.parametrize("seed,settings", [(1, {}), (2, {"PAIRED": 2}), (3, {"PAIRED": 2, "BLOCK_DOCUMENTS": 7}), (4, {"BLOCK_CHARS": 20_000}),
                                           (5, {"PAIRED": 1, "BLOCK_SIGNATURES": 150})])
def test_groups_equal_brute_force(spark, monkeypatch, seed, settings):
    for name, value in settings.items():
        monkeypatch.setattr(jaccard, name, value)
    docs = corpus(seed)
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, component string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(df).collect()}
    assert found == brute(docs, 4, 85)


def test_odd_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (3, "p q r s t"), (3, "k l m n o"), (4, "k l m n o"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = jaccard_components(df).collect()
    assert sorted((r.doc_id, r.component_id) for r in out if r.doc_id) == [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 3)]
    assert [r.component_id for r in out if not r.doc_id] == [None, None]
    assert jaccard_components(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, "A b c d e", "x"), (None, "a b c d e", "x"), (3, "p q r s t", None), (3, "k l m n o", "y"),
            (4, "k l m n o", "y"), (None, "only here, without id", "z"), (None, "only here, without id", "z"), (None, None, "z"), (5, "", "z"), (5, "", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = drop_near_copies(df)
    assert kept.schema == df.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[4], rows[5], rows[7], *rows[9:]]))
    assert drop_near_copies(df.limit(0)).count() == 0


@pytest.mark.parametrize("own", [200, 870, 5_000])
def test_signatures_separate_texts_that_share_a_passage(own):
    r = np.random.default_rng(own)
    new = lambda n: r.integers(0, 1 << 60, n, np.uint64)
    passage = new(150)
    sets = [np.concatenate([passage, new(own + k)]) for k in range(40)]
    sets += [np.concatenate([s[6:], new(9)]) for s in sets[:5]]
    found = jaccard.sift_signatures(np.arange(45), np.array([len(s) for s in sets]), [jaccard.signature(s) for s in sets], np.zeros(45), 85)
    assert sorted(tuple(sorted(p)) for p in found) == [(k, 40 + k) for k in range(5)]
