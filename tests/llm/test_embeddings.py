"""Embedding groups against brute force over all pairs of a label."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import embeddings
from ledgerline.operators.graph import connected_components


def brute(rows):
    good = {}
    for i, v, label in rows:
        if v is not None and label is not None and None not in v:
            x = np.array(v, float)
            if np.isfinite(x).all() and x.any():
                good[i] = (label, x / np.linalg.norm(x))
    links = {i: set() for i, _, _ in rows}
    for a, (la, x) in good.items():
        for b, (lb, y) in good.items():
            if a != b and la == lb and len(x) == len(y) and x @ y >= 0.93:
                links[a].add(b)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("cell,block", [(5_000, 4_096), (40, 4_096), (60, 25)])
def test_groups_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", cell)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    r = np.random.default_rng(2)
    base = r.normal(size=(90, 8))
    rows = [(1000 - k, [float(x) for x in np.float32(base[k % 90] + r.normal(size=8) * 0.25 * (k > 200))], k % 3 if k % 50 else None) for k in range(420)]
    rows += [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [None] * 8, 1), (2004, [1.0, 2.0], 1), (2005, [1.0, 2.0], 1), (2006, [], 1)]
    df = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<float>, label int, component string")
    assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in embeddings.embedding_groups(df).collect()} == brute(rows)


def test_vectors_are_written_twice_however_many_cells_they_could_link_to(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    written, stored = [], embeddings.stored

    def counted(df, label):
        out = stored(df, label)
        if "embedding" in out.columns:
            written.append(out.count())
        elif "x" in out.columns:
            written.append(sum(len(r.ids) for r in out.select("x.ids").collect()))
        return out

    monkeypatch.setattr(embeddings, "stored", counted)
    x = np.random.default_rng(3).normal(size=(400, 16))
    rows = [(k, [float(v) for v in x[k]], 0) for k in range(400)]
    embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sum(written) == 2 * len(rows)


def test_empty(spark):
    assert embeddings.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(9, k) for k in range(200, 300)] + [(5, 5), (None, 3), (299, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in [9, *range(200, 300)]}}
