"""The length table against sums taken directly, and counts against the encoder itself."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from ledgerline.llm.tokens import VOCABULARY, length_sums, token_count, token_lengths

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_limit_equals_direct_sums(spark):
    r = random.Random(1)
    lengths = [r.choice([0, 1, 5, 900, r.randint(0, 9000)]) for _ in range(500)]
    table = length_sums(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "tokens long")).collect()
    lengths.append(0)
    assert {x.context_limit for x in table} == set(lengths)
    for x in table:
        at = x.context_limit
        assert x.documents == lengths.count(at) and x.reaching == sum(n >= at for n in lengths)
        assert x.truncated_tokens == sum(min(n, at) for n in lengths) and x.total_tokens == sum(lengths)
        assert abs(x.quantile - sum(n <= at for n in lengths) / len(lengths)) < 1e-12


def test_counts_equal_another_encoder(spark):
    texts = ["", None, "Hello, world's  end\n\n", "naïve café 123 🙂", "a" * 30_000, " " * 5_000 + "x", "<|endoftext|>"]
    other = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    path = os.path.join(FOLDER, VOCABULARY)
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, tokens string")
    token_lengths(df, path).collect()
    found = {r.doc_id: r.n for r in df.select("doc_id", token_count("text", path).alias("n")).collect()}
    assert found == {k: len(other.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert token_lengths(df.limit(0), path).count() == 0
