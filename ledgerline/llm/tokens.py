"""Token counts of a corpus for every context limit, from one exact histogram of lengths.

Each document is encoded whole with a given vocabulary and only its length is kept.  Sums over
the histogram from its long end then tell, for every limit, how many documents reach it and
how many tokens remain when texts are cut there.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import stored, with_workers

#: How texts are split before merges, as published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths in one group of the two-level sums.
SPAN = 1024


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Tokens of each text under the rank file ``vocabulary``; none for null and empty texts.

    The file is read here, once, and travels with the plan, so workers need no copy of it.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in column], dtype="int64")

    return count(text)


def length_sums(lengths: DataFrame) -> DataFrame:
    """A row for each length that occurs in column ``tokens`` (null counts as 0).

    ``documents`` have this length and ``reaching`` at least it; ``total_tokens`` are all tokens,
    ``truncated_tokens`` those left when texts are cut at this length; ``quantile`` is the share
    of documents up to it.  Between two rows the truncated total is a straight line.
    """
    length = F.coalesce(F.col("tokens"), F.lit(0)).cast("long")
    counts = lengths.select(length.alias("context_limit")).groupBy("context_limit").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "length-counts")  # read twice below, while texts are encoded once
    counts = counts.withColumn("span", F.floor(F.col("context_limit") / SPAN))
    mass = F.col("context_limit") * F.col("documents")
    spans = counts.groupBy("span").agg(F.sum("documents").alias("n"), F.sum(mass).alias("t"))
    # One row for each SPAN lengths: this order over all rows stays small.
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    none = F.lit(0).cast("long")
    spans = spans.select(
        "span", F.coalesce(F.sum("n").over(longer), none).alias("n_longer"), F.coalesce(F.sum("t").over(longer), none).alias("t_longer"),
        F.sum("n").over(everything).alias("n_all"), F.sum("t").over(everything).alias("t_all"))
    inside = Window.partitionBy("span").orderBy(F.desc("context_limit"))
    reaching = F.sum("documents").over(inside) + F.col("n_longer")
    above = F.sum(mass).over(inside) + F.col("t_longer")
    sums = counts.join(spans, "span").select("*", reaching.alias("reaching"), above.alias("above"))
    return sums.select(
        "context_limit", "documents", "reaching", F.col("t_all").alias("total_tokens"),
        (F.col("t_all") - F.col("above") + F.col("context_limit") * F.col("reaching")).alias("truncated_tokens"),
        ((F.col("n_all") - F.col("reaching") + F.col("documents")) / F.col("n_all")).alias("quantile"),
    )


def token_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    return length_sums(with_workers(documents).select(token_count("text", vocabulary).alias("tokens")))


def token_lengths_query(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """``vocabulary`` is a rank file; by default the byte-level one in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_lengths(read_table(spark, folder, "documents"), vocabulary)
