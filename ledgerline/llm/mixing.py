"""Samples a corpus so that its sources, languages and topics get their target shares of tokens.

Tokens are summed by source, language and topic.  Iterative proportional fitting then scales
these sums until all three marginals meet their targets at once, and a document is kept with
the probability of its sum, never above one.  The sums and all groups stay distributed, so
every source and every language has a target of its own, however many there are.

By default a marginal's target grows with its tokens to the power ``ALPHA``, so small groups
gain share, and no target asks for more tokens than there are.  Topics are the nearest of a
few centres of word use, fitted on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import stored, with_workers
from .embeddings import fit_centres
from .shingles import stem_hashes

#: Share of all tokens to keep.
KEEP = 0.8
ALPHA = 0.7
TOPICS = 8
#: The topic centres are fitted on at most so many documents; every document gets a topic.
TRAINING_ROWS = 4_000
#: Fitting ends when a round moves less than this share of all tokens, or after so many rounds.
TOLERANCE = 0.001
ROUNDS = 40
_WIDTH = 256


def _word_use(text: str | None) -> tuple[np.ndarray, int]:
    codes, words = stem_hashes(text or "")
    use = np.log1p(np.bincount((codes >> np.uint64(56)).astype(np.int64), minlength=_WIDTH))
    return use + 1e-9, words


def topic_centres(documents: DataFrame) -> np.ndarray:
    sample = documents.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    @F.pandas_udf("array<double>")
    def use(column: pd.Series) -> pd.Series:
        return column.map(lambda t: _word_use(t)[0], na_action=None)

    rows = sample.select(use("text").alias("use")).toPandas().use
    return fit_centres(rows, TOPICS) if len(rows) else np.ones((1, _WIDTH))


def _measure(text: Column | str, centres: np.ndarray) -> Column:
    """Topic and number of tokens (words) of each text."""

    @F.pandas_udf("topic int, tokens long")
    def measure(column: pd.Series) -> pd.DataFrame:
        found = [_word_use(t) for t in column]
        topics = [int((centres @ use).argmax()) for use, _ in found]
        return pd.DataFrame({"topic": topics, "tokens": [n for _, n in found]})

    return measure(text)


def _target_scale(totals: DataFrame, keep: float) -> float:
    """The factor with which ``least(n, factor * n ** ALPHA)`` sums to the share ``keep`` of all ``n``."""
    total, most = totals.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.max("n"), F.lit(0.0))).first()
    low, high = 0.0, max(1.0, most) ** (1 - ALPHA)
    for _ in range(4):
        steps = np.linspace(low, high, 33)
        sums = totals.agg(*[F.coalesce(F.sum(_wanted(float(x))), F.lit(0.0)) for x in steps]).first()
        k = min(32, max(1, int(np.searchsorted(np.array(sums), keep * total))))
        low, high = steps[k - 1], steps[k]
    return float(high)


def _wanted(scale: float) -> Column:
    return F.least(F.col("n"), F.lit(scale) * F.pow("n", F.lit(ALPHA)))


def _corrected(cells: DataFrame, key: str, scale: float) -> DataFrame:
    """``cells`` with the factors of each group of ``key`` moved towards the group's target."""
    tokens, full = F.col("tokens"), F.col("factor") >= 1
    sums = cells.groupBy(F.col(key).alias("__key")).agg(
        F.sum("tokens").alias("n"), F.sum(F.when(full, tokens).otherwise(0.0)).alias("full"),
        F.sum(F.when(full, 0.0).otherwise(tokens * F.col("factor"))).alias("part"))
    # Only tokens that aren't kept in full follow a larger factor.
    ratio = F.when((_wanted(scale) > F.col("full")) & (F.col("part") > 0), (_wanted(scale) - F.col("full")) / F.col("part")).when(
        F.col("full") + F.col("part") > 0, _wanted(scale) / (F.col("full") + F.col("part"))).otherwise(1.0)
    sums = sums.select("__key", F.greatest(F.lit(0.1), F.least(F.lit(10.0), ratio)).alias("__ratio"))
    cells = cells.join(sums if key == "source" else F.broadcast(sums), F.col(key).eqNullSafe(F.col("__key")))
    factor = F.greatest(F.lit(1e-9), F.least(F.lit(1e9), F.col("factor") * F.col("__ratio")))
    return cells.withColumn("factor", factor).drop("__key", "__ratio")


def rake(counts: DataFrame, keep: float = KEEP) -> DataFrame:
    """``source, lang, topic, probability`` for rows of ``source, lang, topic, tokens``."""
    keys = ("source", "lang", "topic")
    scales = {key: _target_scale(counts.groupBy(key).agg(F.sum("tokens").alias("n")), keep) for key in keys}
    cells = counts.select(*keys, "tokens", F.lit(float(keep)).alias("factor"))
    kept = lambda factor: F.least(F.lit(1.0), F.col(factor))
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("factor"))
        for key in keys:
            cells = stored(_corrected(cells, key, scales[key]), "mix-cells")
        moved = F.sum(F.col("tokens") * F.abs(kept("factor") - kept("before"))) <= TOLERANCE * F.sum("tokens")
        if cells.agg(F.coalesce(moved, F.lit(True))).first()[0]:
            break
    return cells.select(*keys, kept("factor").alias("probability"))


def sampling(documents: DataFrame, keep: float = KEEP) -> DataFrame:
    """All columns of ``documents`` and ``mix``: topic, tokens, probability, and whether it is chosen.

    A null source or language is a group like any other.  Texts without words are kept with the
    probability of their group.  Rows that share a ``doc_id`` are chosen or left out together.
    """
    documents = with_workers(documents)
    centres = topic_centres(documents)
    counts = documents.select("source", "lang", _measure("text", centres).alias("m")).groupBy("source", "lang", "m.topic").agg(
        F.sum("m.tokens").cast("double").alias("tokens"))
    counts = stored(counts, "mix-counts")
    cells = rake(counts, keep).select(*[F.col(c).alias(f"__{c}") for c in ("source", "lang", "topic", "probability")])

    measured = documents.withColumn("mix", _measure("text", centres))
    same = F.col("source").eqNullSafe(F.col("__source")) & F.col("lang").eqNullSafe(F.col("__lang")) & (F.col("mix.topic") == F.col("__topic"))
    measured = measured.join(cells, same, "left")
    probability = F.col("__probability")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))
    mix = F.struct("mix.topic", "mix.tokens", probability.alias("probability"), (draw < probability).alias("chosen"))
    return measured.withColumn("mix", mix).drop("__source", "__lang", "__topic", "__probability")


def sample_to_targets(documents: DataFrame, keep: float = KEEP) -> DataFrame:
    """The chosen documents, with their columns as they are."""
    return sampling(documents.select("doc_id", "text", "lang", "source", F.struct("*").alias("__row")), keep).where("mix.chosen").select("__row.*")


def target_mix(documents: DataFrame) -> DataFrame:
    return sampling(documents.select("doc_id", "text", "lang", "source")).select("doc_id", "source", "lang", "mix.*")


def target_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return target_mix(read_table(spark, folder, "documents"))
