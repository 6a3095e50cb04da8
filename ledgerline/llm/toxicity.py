"""Scores texts for toxicity by how much better a toxic dictionary compresses their windows.

Two zstandard dictionaries are trained on labelled texts.  The ordinary one holds the most
common word stems; the toxic one holds the same and the stems that toxic texts use far more
often than chance allows.  A text is read in windows of words, each word written as a fixed
eight-byte code of its first letters, so that a match is always a whole stem and always worth
several bytes.  Where words aren't spaced, overlapping pieces of the text take their place.  The bytes that the toxic dictionary saves, at most in one window and in all,
give the score through a logistic calibration on the same labelled texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import stored, with_workers
from .shingles import stem_hashes

WINDOW_WORDS = 16
ORDINARY_STEMS = 3072
TOXIC_STEMS = 1024
#: At most so many labelled rows are learnt from; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
LEVEL = 6


def stem_codes(text: str | None) -> np.ndarray:
    return stem_hashes(text or "")[0]


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("ordinary", "toxic", "weights")}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return made

    def savings(self, text: str | None) -> tuple[float, float]:
        """Bytes saved by the toxic dictionary: most in one window, and in all, as logarithms."""
        codes = stem_codes(text).tobytes()
        if not self.toxic or not codes:
            return 0.0, 0.0
        ordinary, toxic = self._compressors
        size = 8 * WINDOW_WORDS
        windows = [codes[k : k + size] for k in range(0, len(codes), size)]
        saved = [max(0, len(ordinary.compress(w)) - len(toxic.compress(w))) for w in windows]
        return math.log1p(max(saved)), math.log1p(sum(saved))

    def score(self, text: str | None) -> float:
        most, total = self.savings(text)
        a, b, c = self.weights
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * most + c * total))))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge so that separable rows converge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def held_out(doc_id: Column | str) -> Column:
    """Every fifth row by a checksum of its id; such rows are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit dictionaries and calibration on up to ``rows`` labelled, not held-out documents."""
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = with_workers(documents).select("doc_id", "text").join(F.broadcast(known), "doc_id")
    texts = stored(texts.select("text", F.col("toxic").cast("int")), "toxicity-texts")

    @F.pandas_udf("array<long>")
    def stems(column: pd.Series) -> pd.Series:
        return column.map(lambda t: np.unique(stem_codes(t)).view(np.int64))

    n, toxic_n = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic_n < n:
        return ToxicityModel(b"", b"", (20.0 if toxic_n else -20.0, 0.0, 0.0))
    seen = texts.select("toxic", F.explode(stems("text")).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"))
    seen = stored(seen, "toxicity-stems")
    share, q = toxic_n / n, F.col("t") / F.col("n")
    # How unlikely so many toxic texts are by chance, as a Chernoff exponent.
    surprise = F.col("n") * (q * F.log(q / share) + F.when(q < 1, (1 - q) * F.log((1 - q) / (1 - share))).otherwise(0.0))
    chance = math.log(max(1, seen.count())) + 2
    telling = seen.where("2 * t > n").withColumn("surprise", surprise).where(F.col("surprise") > chance)
    pack = lambda df: np.array([r.stem for r in df.collect()][::-1], np.int64).tobytes()
    model = ToxicityModel(
        pack(seen.join(telling, "stem", "left_anti").orderBy(F.desc(F.col("n") - F.col("t")), "stem").limit(ORDINARY_STEMS)),
        pack(telling.orderBy(F.desc("surprise"), "stem").limit(TOXIC_STEMS)),
    )

    @F.pandas_udf("array<double>")
    def savings(column: pd.Series) -> pd.Series:
        return column.map(lambda t: list(model.savings(t)))

    measured = texts.select("toxic", savings("text").alias("x")).toPandas()  # two numbers for each training row
    model.weights = _calibrate(np.array(measured.x.tolist()), measured.toxic.to_numpy(float))
    return model


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return column.map(model.score, na_action=None).astype(float)

    return score(text)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with their columns as they are."""
    model = train(documents, labels)
    return documents.where(toxicity("text", model) < 0.5)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    model = train(documents, labels)
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
