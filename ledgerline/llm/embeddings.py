"""Groups embeddings that are nearly the same, within each label, and keeps one of each group.

Spherical k-means cuts the sphere into cells.  A vector lives in the cell of its nearest
centre, and it is compared with the vectors of every other cell that could hold one within the
angle asked for: those whose border is no further from it than that angle.  So no link is lost.
Cells are written once, as packed blocks; each pair of blocks is read and compared by cosine
products where it is needed, so what is written grows with the vectors, not with their pairs.

Equal vectors are compared once and counted with their number.  Vectors that are null or
zero, or hold null, NaN or infinite components, and rows without a label link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .base import stored, with_workers

COSINE = 0.93
#: The centres are fitted on at most so many vectors; every vector is then assigned.
TRAINING_VECTORS = 20_000
CELL_VECTORS = 5_000
MOST_CELLS = 1_024
#: Rows of one block; larger cells are compared block by block.
BLOCK = 4_096


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(vectors: pd.Series, cells: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: centres are unit means of the vectors nearest to them."""
    x = _unit(vectors)
    centres = x[np.random.default_rng(5).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def _home(vector: Column | str, centres: np.ndarray) -> Column:
    """The cell of each vector's nearest centre; 0 for vectors of another width than the centres'."""

    @F.pandas_udf("int")
    def home(column: pd.Series) -> pd.Series:
        out = np.zeros(len(column), np.int32)
        fits = np.flatnonzero(column.map(len) == centres.shape[1])
        for at in range(0, len(fits), BLOCK):
            rows = fits[at : at + BLOCK]
            out[rows] = (_unit(column.iloc[rows]) @ centres.T).argmax(axis=1)
        return pd.Series(out)

    return home(vector)


def link_blocks(x: np.ndarray, y: np.ndarray, a: pd.DataFrame, b: pd.DataFrame, cosine: float) -> tuple[list, list]:
    """Links between two blocks of unit vectors: ``(id, number of links)`` for both, and a spanning forest.

    ``a`` and ``b`` hold the ``id`` and ``copies`` of each vector.  A block may be compared with itself.
    """
    own, own_copies = a.id.to_numpy(), a.copies.to_numpy()
    ids, copies = b.id.to_numpy(), b.copies.to_numpy()
    label = np.arange(len(ids))  # which vectors of the second block are joined so far
    theirs = np.zeros(len(ids), np.int64)
    counts, forest = [], []
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ y.T >= cosine
        for k in np.flatnonzero(near.any(axis=1)):
            me, mine = own[at + k], np.flatnonzero(near[k])
            mine = mine[ids[mine] != me]
            if len(mine):
                counts.append((int(me), int(copies[mine].sum())))
                theirs[mine] += own_copies[at + k]
                joined, first = np.unique(label[mine], return_index=True)
                forest += [(int(me), int(ids[j])) for j in mine[first]]
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    if a is not b:
        counts += [(int(ids[j]), int(theirs[j])) for j in np.flatnonzero(theirs)]
    return counts, forest


def _compare(centres: np.ndarray, cosine: float):
    """Compares the pairs of packed blocks ``x`` and ``y`` that it is given."""
    reach = np.sqrt(1 - cosine * cosine) + 1e-9

    def unpack(block) -> tuple[np.ndarray, pd.DataFrame]:
        rows = pd.DataFrame({"id": block["ids"], "copies": block["copies"]})
        return _unit(pd.Series([*np.asarray(block["vectors"]).reshape(len(rows), -1)])), rows

    def near_border(x: np.ndarray, home: int, other: int) -> np.ndarray:
        apart = centres[home] - centres[other]
        return np.flatnonzero(x @ apart <= reach * np.linalg.norm(apart))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, j in zip(batch.x, batch.y, strict=True):
                x, a = unpack(i)
                y, b = (x, a) if i["block"] == j["block"] and i["cell"] == j["cell"] else unpack(j)
                if i["cell"] != j["cell"]:
                    p, q = near_border(x, i["cell"], j["cell"]), near_border(y, j["cell"], i["cell"])
                    x, a, y, b = x[p], a.iloc[p], y[q], b.iloc[q]
                counts, forest = link_blocks(x, y, a, b, cosine)
                yield pd.DataFrame([(v, n, None) for v, n in counts] + [(v, None, w) for v, w in forest],
                                   columns=["id", "n", "linked"]).astype({"id": "int64", "n": "Int64", "linked": "Int64"})

    return compare


def embedding_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = with_workers(vectors).select("vec_id", "label", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    # Equal vectors are told by 128 bits of hashes, so that the vectors themselves move once.
    rows = rows.select("*", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), F.reverse("embedding")).alias("h2"))
    same = ["label", "h1", "h2"]
    distinct = rows.where("embedding is not null").groupBy(same).agg(
        F.first("embedding").alias("embedding"), F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = distinct.select("embedding").orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).toPandas().embedding
    if most:
        sample = sample[sample.map(len) == sample.map(len).mode()[0]]
    centres = fit_centres(sample, max(1, min(MOST_CELLS, most // CELL_VECTORS))) if most else np.zeros((0, 0))

    placed = distinct.select("label", "id", "copies", "embedding", F.size("embedding").alias("width"), _home("embedding", centres).alias("cell"))
    cell = ["label", "width", "cell"]
    sizes = placed.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(F.broadcast(sizes), cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    packed = placed.groupBy(*cell, "block").agg(F.collect_list(F.struct("id", "copies", "embedding")).alias("v"))
    packed = stored(packed.select("label", "width", F.struct(
        "cell", "block", F.col("v.id").alias("ids"), F.col("v.copies").alias("copies"), F.flatten("v.embedding").alias("vectors")).alias("x")), "vector-blocks")
    # Blocks are read again for each pair instead of being shuffled once per pair.
    order = lambda side: F.struct(f"{side}.cell", f"{side}.block")
    others = packed.withColumnRenamed("x", "y").hint("shuffle_replicate_nl")
    pairs = packed.join(others, ["label", "width"]).where(order("x") <= order("y")).select("x", "y")
    found = stored(pairs.mapInPandas(_compare(centres, cosine), "id long, n long, linked long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = connected_components(found.where("linked is not null"), "id", "linked")
    known = distinct.drop("embedding").join(counts, "id", "left").join(joined, "id", "left")
    out = rows.withColumn("label", F.when(F.col("embedding").isNotNull(), F.col("label"))).drop("embedding").join(known, same, "left")
    n_links = F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "id", "vec_id")
    return out.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_groups(read_table(spark, folder, "embeddings"))
