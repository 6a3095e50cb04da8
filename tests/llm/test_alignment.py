"""Token alignment against a plain version that walks over each text's tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment, sparse

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]
ODD = [None, "", " ", "  two  spaces\n\n", "the cat sat", "the cat sat", "<|endoftext|> and <s> </s>", "a▁b", "中文字符 und Straße 😀", "x" * 3000,
       "\t\r\n\x00 odd ﻿", "8" * 500 + "é" * 70, " naïve café"]


def test_products_match_dense_ones(monkeypatch):
    rng = np.random.default_rng(1)
    for block in (1, 7, 1 << 20):
        monkeypatch.setattr(sparse, "BLOCK", block)
        for n, k, m in [(5, 4, 6), (1, 1, 1), (9, 3, 2)]:
            a, b = rng.integers(0, 3, (n, k)), rng.integers(0, 2, (k, m))
            made = [sparse.incidence(np.repeat(*np.nonzero(x)[:1], x[np.nonzero(x)]), np.repeat(np.nonzero(x)[1], x[np.nonzero(x)]), *x.shape) for x in (a, b)]
            c = made[0] @ made[1]
            dense = np.zeros((n, m), int)
            dense[np.repeat(np.arange(n), np.diff(c.starts)), c.columns] = c.values
            assert (dense == a @ b).all()


def plain_tokens():
    """Both tokenizers as published, each giving (id, bytes) for a text."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment._byte_letters()

    def encode(text):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        piece = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        return a, [(i, piece(i)) for i in second.encode(text)]

    return encode


def ends(tokens):
    at, out = 0, []
    for _, data in tokens:
        at += len(data)
        out.append(at)
    return out


def plain_report(texts):
    encode, linked, documents = plain_tokens(), [], Counter()
    for text in texts:
        a, b = encode(text) if text else ([], [])
        data = b" " + (text or "").encode()
        groups = []
        if text and b"".join(t for _, t in a) == data == b"".join(t for _, t in b):
            start = 0
            for cut in sorted(set(ends(a)) & set(ends(b))):
                groups.append([[i for (i, _), e in zip(side, ends(side)) if start < e <= cut] for side in (a, b)])
                start = cut
        links = Counter((x, y) for one, two in groups for x in one for y in two)
        documents.update(links.keys())
        linked.append((groups, links))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    rows = []
    for groups, links in linked:
        listing = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
                     sum(n for p, n in links.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links.items()),
                     hashlib.sha256(listing.encode()).hexdigest() if groups else ""))
    return rows, documents, most


@pytest.mark.parametrize("common,size", [(1 << 19, 1 << 19), (5, 40)])
def test_report_matches_a_plain_version(spark, monkeypatch, common, size):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(1, 9))) for _ in range(60)] + ["the", "über", "2024", "!!"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    one, two = alignment.ByteLevel(open(FILES[0], "rb").read()), alignment.Pieces(open(FILES[1], "rb").read())
    monkeypatch.setattr(alignment, "BATCH_BYTES", size)
    expected, documents, most = plain_report(texts)
    in_batches = [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) for r in alignment.aligned(texts, one, two)]
    assert in_batches == [r[:4] for r in expected]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(df, *FILES).collect()}
    assert got == dict(enumerate(expected))
    if size > 40:
        best = {(r.a, r.b): r.documents for r in alignment.equivalent_tokens(df, *FILES).collect()}
        assert best == {p: n for p, n in documents.items() if n == most[p[0]]}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert alignment.token_alignment(spark.createDataFrame([], schema), *FILES).count() == 0
    rows = [(1, "same text"), (1, "same text"), (None, "same text"), (2, None)]
    got = sorted(tuple(r)[1:7] for r in alignment.token_alignment(spark.createDataFrame(rows, schema), *FILES).collect())
    assert got[0] == (0,) * 6 and got[1] == got[3] and got[1][5] == 3 * got[1][3]
