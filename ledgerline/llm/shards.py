"""Deals documents to shards by descending a weighted tree of regions, racks and shards.

At every level each child of the current node draws a number from the hash of the document's
key and the child's name, scaled by the child's weight, and the smallest draw wins.  A child
wins in proportion to its weight, and a draw depends on no other child.  So when weights
change inside one subtree, documents move only into, out of or inside that subtree.

A new shard opens a region of its own, so it takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import surrogate_keys
from ..sources.tables import read_table

SHARDS = 16
#: A node is (name, weight of a shard or list of nodes).
Tree = list[tuple[str, "float | Tree"]]


def layout(start: int, added: int = 0, racks: int = 2, per_rack: int = 2) -> Tree:
    """A tree over ``start`` shards in regions of ``racks`` racks, and a region for each shard added since."""
    rack = lambda first: [(str(s), 1.0) for s in range(first, min(first + per_rack, start))]
    tree: Tree = [
        (f"region{first}", [(f"rack{r}", rack(r)) for r in range(first, min(first + racks * per_rack, start), per_rack)])
        for first in range(0, start, racks * per_rack)
    ]
    return tree + [(f"region{s}", [(f"rack{s}", [(str(s), 1.0)])]) for s in range(start, start + added)]


def grown_layout(shards: int) -> Tree:
    """The tree of a corpus that began with ``SHARDS`` shards, or with fewer if it has no more."""
    return layout(min(shards, SHARDS), added=max(0, shards - SHARDS))


def _weight(node: "float | Tree") -> float:
    return node if isinstance(node, (int, float)) else sum(_weight(child) for _, child in node)


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins by weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a key descends to; nodes without weight get nothing.  A null key is a key too."""
    if isinstance(tree, (int, float)):
        raise ValueError("a tree has at least one level of named nodes")
    nodes = [(name, node) for name, node in tree if _weight(node) > 0]
    below = [F.lit(int(name)) if isinstance(node, (int, float)) else shard_of(key, node) for name, node in nodes]
    if len(nodes) == 1:
        return below[0]
    draws = F.array(*[_draw(key, name, _weight(node)) for name, node in nodes])
    won = F.array_position(draws, F.array_min(draws))
    return reduce(lambda other, k: F.when(won == k + 1, below[k]).otherwise(other), range(len(nodes) - 1), below[-1])


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``documents`` and ``shard``; a column of that name is replaced."""
    return documents.withColumn("shard", shard_of(F.col("doc_id"), grown_layout(shards)).cast("int"))


def shard_slots(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and its gapless place in it, with the size and checksum of its text.

    A null text counts as empty.  Repeated rows stay, each with a slot of its own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, grown_layout(shards)).cast("int").alias("shard"),
        shard_of(key, layout(min(shards, SHARDS), added=max(0, shards - SHARDS) + 1)).cast("int").alias("grown_shard"),
    )
    numbered = surrogate_keys(placed, ["shard", "doc_id"], "place", start=0)
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    slotted = numbered.join(F.broadcast(first), "shard")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("place") - F.col("first")).alias("slot"), "grown_shard")


def shard_slots_query(spark: SparkSession, folder: str) -> DataFrame:
    return shard_slots(read_table(spark, folder, "documents"))
