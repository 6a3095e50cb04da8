"""Importance resampling against a plain version, and checksums against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ledgerline.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


ODD = [None, "", " .,", "one", "Two words", "ÄÖ Straße x1 中文", "a" * 63 + " " + "b" * 64 + " " + "c" * 65, "x" * 5000 + " y " + "z" * 300, "a b " * 400]


def test_checksums_match_zlib(monkeypatch):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab1 é.", k=rng.randint(1, 900))) for _ in range(60)]
    for piece in (1 << 20, 50, 1):
        monkeypatch.setattr(resampling, "PIECE", piece)
        for text in texts:
            got = np.concatenate([np.zeros(0, np.uint32), *resampling.feature_checksums(text)])
            assert Counter(got.tolist()) == Counter(zlib.crc32(f.encode()) for f in features(text))


def plain_report(docs, target):
    buckets = lambda text: [zlib.crc32(f.encode()) % 10000 for f in features(text)]
    s, t = Counter(b for _, x in docs for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    big_s, big_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
    rows, long_enough = {}, []
    for doc_id, text in docs:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if (len(found) + 1) // 2 >= 20:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[: 25 * len(long_enough) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


def test_report_matches_a_plain_version(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(1, 8))) for _ in range(300)]
    docs = list(enumerate(ODD + [" ".join(rng.choices(words[: rng.choice([30, 300])], k=rng.randint(1, 80))) for _ in range(500)]))
    target = [" ".join(rng.choices(words[:30], k=200)) for _ in range(5)] + [None]
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, score string, rank int").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampling_report(df, wanted).collect()
    expected = plain_report(docs, target)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    drawn = resampling.resample_to_target(df, wanted)
    assert drawn.columns == df.columns and {r.doc_id for r in drawn.collect()} == {k for k, v in expected.items() if v[3]}
    near = sum(expected[k][1] for k, v in expected.items() if v[3]) / max(1, sum(1 for v in expected.values() if v[3]))
    assert near > sum(v[1] for v in expected.values()) / len(expected)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert resampling.resampling_report(none, none).count() == 0
    text = "word " * 30
    rows = spark.createDataFrame([(1, text)] * 4 + [(None, text), (2, "short"), (None, None)], schema)
    got = resampling.resampling_report(rows, none).collect()
    assert len(got) == 7 and sorted(r.rank for r in got if r.rank) == [1]
    assert resampling.resample_to_target(rows, none).count() in (1, 2, 4)
