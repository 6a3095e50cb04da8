"""Draws the documents whose word use comes closest to a target corpus.

Single words and word pairs are counted by the checksum of their bytes.  A text weighs as much as its
features are more common in the target than in the corpus, on average; a random part added to each
weight makes the highest scores a sample without replacement, by weight.

All checksums of a text are taken together.  What a byte adds to a CRC-32 depends only on its value and
its distance from the end of the feature, so these parts come from a table, and one reduction joins
those of each feature.  Features longer than the table are joined block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import surrogate_keys
from ..sources.tables import read_table
from .base import stored, with_workers
from .decontamination import words_of

BUCKETS = 10_000
#: Texts of fewer words are weighed but never drawn.
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
#: Bytes of text whose features are taken at once.
PIECE = 1 << 20
#: Distances from the end that the table covers.
REACH = 64


def _step(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The checksum register after one zero byte."""
    return table[state & 0xFF] ^ (state >> np.uint32(8))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> np.uint32(1)) ^ np.uint32(0xEDB88320), one >> np.uint32(1))
    parts = np.zeros((REACH + 1, 256), np.uint32)  # the last row is for bytes between features
    parts[0] = one
    for d in range(1, REACH):
        parts[d] = _step(parts[d - 1], one)
    # A register moved on by REACH zero bytes, for each of its four bytes.
    moved = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(REACH):
        moved = _step(moved, one)
    constants = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
    return parts.ravel(), moved, constants


_PARTS, _MOVED, _CONSTANTS = _tables()


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span; spans follow each other with one byte between."""
    if not len(start):
        return np.zeros(0, np.uint32)
    length = end - start
    blocks = -(-length // REACH)
    owner = np.repeat(np.arange(len(start)), blocks)
    first = np.cumsum(blocks) - blocks
    later = blocks[owner] - 1 - (np.arange(len(owner)) - first[owner])  # blocks that follow in the span
    block_end = end[owner] - later * REACH
    block_start = np.maximum(start[owner], block_end - REACH)
    low, high = start[0], end[-1]
    size = np.diff(np.append(block_start, high))
    distance = np.repeat(block_end - 1, size) - np.arange(low, high)  # -1 for a byte between spans
    values = np.bitwise_xor.reduceat(_PARTS[distance * 256 + data[low:high]], block_start - low)
    if len(values) == len(start):
        return values ^ _CONSTANTS[length]
    out = values[first]
    for k in range(1, blocks.max()):
        live = np.flatnonzero(blocks > k)
        s = out[live]
        s = _MOVED[0][s & 0xFF] ^ _MOVED[1][s >> 8 & 0xFF] ^ _MOVED[2][s >> 16 & 0xFF] ^ _MOVED[3][s >> 24]
        out[live] = s ^ values[first[live] + k]
    lengths, which = np.unique(length, return_inverse=True)
    return out ^ np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def feature_checksums(text: str | None) -> Iterator[np.ndarray]:
    """Checksums of all words and pairs of neighbouring words, piece by piece."""
    data, at, again = b" ".join(words_of(text)), 0, 0
    while data:
        cut = data.find(b" ", at + again + PIECE)
        end = len(data) if cut < 0 else cut
        piece = np.frombuffer(data, np.uint8, end - at, at)
        gap = np.flatnonzero(piece == 32)
        start, stop = np.append(0, gap + 1), np.append(gap, len(piece))
        yield span_checksums(piece, start, stop)[1 if again else 0 :]
        for odd in (0, 1):
            yield span_checksums(piece, start[odd:-1:2], stop[odd + 1 :: 2])
        if cut < 0:
            return
        # The last word of a piece opens the next one too, for the pair across the cut; it counts once.
        at += int(start[-1])
        again = end - at + 1


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all texts; a task sends one row for each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.text:
                for sums in feature_checksums(text):
                    total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counted.collect():  # one row for each bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the corpus."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)))) for s, t in zip(corpus, target, strict=True)])


def _weights(text: Column, gains: np.ndarray) -> Column:
    """``n_features`` and the floored mean of their gains; a text without words has none and weighs 0."""

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n = total = 0
            for sums in feature_checksums(text):
                n, total = n + len(sums), total + int(gains[sums % len(gains)].sum())
            rows.append((n, total // n if n else 0))
        return pd.DataFrame(rows, columns=["n_features", "weight"])

    return weigh(text)


def _luck(doc_id: Column, seed: int) -> Column:
    """A random part for each id, in thousandths, such that the highest sums are a sample by weight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def _scores(documents: DataFrame, target: DataFrame, seed: int, buckets: int) -> tuple[Column, Column]:
    corpus = _bucket_counts(with_workers(documents), buckets)
    weighed = _weights(F.col("text"), bucket_gains(corpus, _bucket_counts(target, buckets)))
    return weighed, _luck(F.col("doc_id"), seed)


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` from 1 to the rows drawn; equal scores go to the smaller id, others have null."""
    short = F.col("n_features") < 2 * least_words - 1  # n words make 2n - 1 features
    scored = stored(scored.select("*", short.alias("short"), (-F.col("score")).alias("order")), "resampling-scores")
    quota = scored.where("not short").count() * percent // 100
    placed = surrogate_keys(scored, ["short", "order", "doc_id"], "place")
    return placed.withColumn("rank", F.when(F.col("place") <= quota, F.col("place"))).drop("short", "order", "place")


def resampling_report(documents: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
                      seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Per document: its features, weight, score and rank among the ``percent`` drawn of those long enough.

    Null and empty texts have no features and weigh 0.  Repeated rows are drawn one by one.  An
    empty target leaves all weights to the corpus alone.
    """
    weighed, luck = _scores(documents, target, seed, buckets)
    scored = documents.select("doc_id", weighed.alias("w"), luck.alias("luck"))
    scored = scored.select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("luck")).alias("score"))
    return _ranked(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")


def resample_to_target(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn, with their columns as they are.  Texts are joined by id, not sorted.

    Of several rows under one id all stay if one is drawn.
    """
    drawn = resampling_report(documents, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return documents.join(drawn.distinct(), F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def resampling_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return resampling_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
