"""Toxicity scores: accuracy on texts that were held out, and defined results for odd rows.
The insults are invented words, made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm.shingles import PIECE, stem_hashes
from ledgerline.llm.toxicity import drop_toxic, held_out, toxicity_scores

INSULTS = ["grubnik", "sloffer", "muckwit", "drabling"]


def tables(spark):
    r = random.Random(3)
    words = ["".join(r.choices("aeiounrst", k=r.randint(2, 8))) for _ in range(800)]
    docs, labels = [], []
    for k in range(900):
        text = r.choices(words, k=r.randint(5, 120))
        toxic = k % 6 == 0
        for _ in range(3 * toxic):
            text.insert(r.randrange(len(text)), r.choice(INSULTS))
        docs.append((k, " ".join(text), "x"))
        labels.append((k, int(toxic)))
    docs += [(1000, None, "x"), (1001, "", None), (1002, "Grubnik! " * 50_000, "x"), (1002, "Grubnik! " * 50_000, "x")]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = tables(spark)
    out = toxicity_scores(docs, labels).cache()
    judged = out.join(labels, "doc_id").where("held_out")
    assert judged.count() > 100
    assert judged.where("predicted = toxic").count() / judged.count() > 0.97
    odd = {r.doc_id: r.predicted for r in out.where("doc_id >= 1000").collect()}
    assert odd == {1000: 0, 1001: 0, 1002: 1} and out.count() == docs.count()
    assert out.where(held_out("doc_id") != F.col("held_out")).isEmpty()
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id = 1002").isEmpty()


def test_without_labels_or_rows(spark):
    docs, labels = tables(spark)
    assert toxicity_scores(docs, labels.limit(0)).where("predicted = 1").isEmpty()
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_texts_without_spaces(spark):
    """Made-up strings of Chinese characters; the insult is one of two characters that never meet otherwise."""
    r = random.Random(4)
    letters = [chr(0x4E00 + 7 * k) for k in range(60)]
    rows = []
    for k in range(600):
        text = r.choices(letters, k=r.randint(30, 150))
        if k % 5 == 0:
            for _ in range(3):
                text.insert(r.randrange(5, len(text)), "\u9f98\u9f99")
        rows.append((k, "".join(text), int(k % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    out = toxicity_scores(df.drop("toxic"), df.drop("text")).join(df, "doc_id").where("held_out")
    assert out.where("predicted = toxic").count() / out.count() > 0.97


def test_stems_are_characters():
    codes = lambda t: stem_hashes(t)[0].tolist()
    assert codes("привет") != codes("приказ") and codes("Приветы") == codes("привет")
    assert codes("running, Runni-x")[0] == codes("running, Runni-x")[1]
    assert len(codes("ก" * 20)) == 17 and stem_hashes("ก" * 20)[1] == 5
    assert len(codes("x" * 31)) == 27 and codes("") == codes(" .") == []
    assert len(codes("ab " * PIECE)) == PIECE
