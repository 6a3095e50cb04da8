"""Links documents whose sets of word shingles are nearly the same, and groups what is linked.

Shingles are ordered from rare to common by a count sketch over all documents.  With overlap
``c = ceil(similarity * size)`` needed, two similar documents share at least ``l`` of their
first ``size - c + l`` shingles.  Each document picks its own ``l``: the more candidates its
prefix seems to bring, the longer the prefix and the more shared shingles are asked for.
Pairs that pass, and whose sizes and bit signatures allow the similarity, are verified on
their whole texts.

Shingles held by very many documents aren't expanded into pairs: their documents meet by sizes
and signatures first, and only those that these can't tell apart stay together.  Candidate
groups are verified in blocks of bounded size that return a spanning forest of the links, so
large groups of copies cost no quadratic output.  Documents with equal sets are compared once.
No link between different texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .base import stored, with_workers
from .shingles import shingle_set

#: Counters of the sketch, as a power of two; its size doesn't depend on the data.
SKETCH_BITS = 21
#: Sums by which the counts of all tasks are first gathered.
SKETCH_SALTS = 64
#: Documents of one shingle that are still paired with each other one by one.
PAIRED = 48
MOST_EXTRA = 7
#: Bits of the shortest signature; longer ones have about as many bits as the set has shingles.
SIGNATURE_BITS = 1024
#: Documents and characters of one block of a candidate group.
BLOCK_DOCUMENTS = 3_000
BLOCK_CHARS = 16_000_000
#: 64-bit numbers in the signatures of one block, when documents of a common shingle meet.
BLOCK_SIGNATURES = 300_000
#: Sets of a block that are compared with all others before the rest.
HUBS = 16
#: Owners of shingles that are counted at once.
POSTINGS = 1 << 19
MARK_BITS = 24
#: Documents whose descriptions a task holds at once.
SLICE = 500
_STEPS = 10  # per doubling of a count


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def frequency_sketch(documents: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each slot are, over all documents, on a logarithmic byte scale."""
    part = 1 << 16

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for text in batch.text:
                np.add.at(total, _slot(shingle_set(text, words)), 1)
        if total.any():
            pack = zstandard.ZstdCompressor(level=1).compress
            salt = TaskContext.get().partitionId() % SKETCH_SALTS
            yield pd.DataFrame({"part": range(len(total) // part), "salt": salt, "counts": [pack(p.tobytes()) for p in total.reshape(-1, part)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, unpack = np.zeros(part, np.int64), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for counts in batch.counts:
                total += np.frombuffer(unpack(counts), np.int64)
        yield pd.DataFrame({"part": batch.part[:1], "salt": 0, "counts": [zstandard.compress(total.tobytes(), 1)]})

    kind = "part int, salt int, counts binary"
    counts = documents.select("text").mapInPandas(count, kind)
    # Every task sends counts, so they are added in two steps, and a few at a time.
    parts = counts.groupBy("part", "salt").applyInPandas(add, kind).groupBy("part").applyInPandas(add, kind).collect()
    sketch = np.zeros(((1 << SKETCH_BITS) // part, part), np.uint8)
    for p in parts:
        total = np.frombuffer(zstandard.decompress(p.counts), np.int64)
        sketch[p.part] = np.minimum(_STEPS * np.log2(total + 1), 255)
    return sketch.ravel()


def _needed(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def prefix(shingles: np.ndarray, sketch: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set that must share ``l`` with a similar set's, and ``l``."""
    n = len(shingles)
    needed = _needed(n, percent)
    level = sketch[_slot(shingles)]
    order = np.lexsort((shingles, level))
    short = n - needed + 1
    # Counts above what chance puts into a slot stand for documents that share the shingle.
    owners = np.exp2(level[order[:short]] / _STEPS) - usual
    extra = min(MOST_EXTRA, int(np.log2(1 + owners[owners > 0].sum())), needed - 1)
    return shingles[order[: short + extra]], 1 + extra


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it."""
    bits = max(SIGNATURE_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _differing_bits(x: str, y: str) -> Column:
    """In how many bits two signatures differ; one of twice the length is folded first."""
    differ = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, n: s + n)
    fold = lambda a, half: F.zip_with(F.slice(a, F.lit(1), half), F.slice(a, half + 1, half), lambda p, q: p.bitwiseXOR(q))
    nx, ny = F.size(x), F.size(y)
    # Sizes further apart tell nothing here.
    return F.when(nx == ny, differ(x, y)).when(nx == 2 * ny, differ(fold(x, ny), y)).when(ny == 2 * nx, differ(x, fold(y, nx))).otherwise(0)


def _describe(documents: DataFrame, sketch: np.ndarray, words: int, percent: int) -> DataFrame:
    seen = sketch[sketch > 0]
    usual = 2 * float(np.exp2(np.median(seen) / _STEPS)) if len(seen) else 1.0

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k : k + SLICE] for b in batches for k in range(0, len(b), SLICE)):
            rows = []
            for i, text in zip(batch.doc_id, batch.text, strict=True):
                s = shingle_set(text, words)
                if not len(s):
                    rows.append((i, 0, 0, 0, 0, 0, [], []))
                    continue
                first, least = prefix(s, sketch, usual, percent)
                mixed = (s ^ (s >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                rows.append((i, len(text), len(s), int(s.sum().view(np.int64)), int(mixed.sum().view(np.int64)), least,
                             first.view(np.int64), signature(s)))
            out = pd.DataFrame(rows, columns=["doc_id", "chars", "n", "sum", "mix", "least", "prefix", "bits"])
            out["doc_id"] = out.doc_id.astype("Int64")
            yield out

    kind = "doc_id long, chars long, n long, sum long, mix long, least int, prefix array<long>, bits array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(describe, kind)


def _dealt(rows: DataFrame) -> DataFrame:
    """Each row with its ``block``, once for every pair of blocks ``(i, j)`` that includes it."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(block, k).alias("i"), F.greatest(block, k).alias("j")))
    return rows.select("*", block.alias("block"), F.explode(meets).alias("pair")).select("*", "pair.*").drop("pair", "blocks")


def _members(ties: DataFrame) -> DataFrame:
    """``(doc_id, component)`` for all that is tied to something."""
    groups = connected_components(ties)
    heads = groups.select(F.col("component").alias("id"), "component").distinct()
    return groups.unionByName(heads).withColumnRenamed("id", "doc_id")


def sift_signatures(ids: np.ndarray, size: np.ndarray, signatures: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose sizes and signatures allow a link, between sides if there are two."""
    shortest = min(map(len, signatures))
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, shortest), axis=0) for s in signatures]).view(np.uint64)
    label, forest = np.arange(len(size)), []
    across = side.min() != side.max()
    for k in range(len(size)):
        open_ = np.flatnonzero((label != label[k]) & (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k])))
        if across:
            open_ = open_[side[open_] != side[k]]
        differ = np.bitwise_count(bits[open_] ^ bits[k]).sum(axis=1, dtype=np.int64)
        near = open_[differ * (100 + percent) <= (100 - percent) * (size[open_] + size[k])]
        joined, first = np.unique(label[near], return_index=True)
        forest += [(int(ids[k]), int(ids[j])) for j in near[first]]
        if len(joined):
            label[np.isin(label, joined)] = label[k]
    return forest


def _sifted(common: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ties ``(a, b)`` between documents that are tied in ``common`` and may be similar."""
    # Sizes of similar sets lie in the same band or in neighbouring ones, so each set enters two.
    band = F.floor(F.log("n") / math.log(100.5 / percent)).cast("int")
    members = _members(common).join(sets.select("doc_id", "n", "bits"), "doc_id")
    members = stored(members.select("*", F.explode(F.array(band, band + 1)).alias("band")), "signatures")
    sizes = members.groupBy("component", "band").agg(
        F.count(F.lit(1)).alias("sets"), F.ceil(F.sum(F.size("bits")) / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    dealt = _dealt(members.join(sizes.where("sets > 1").drop("sets"), ["component", "band"]))

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = pd.concat(batches)
        pairs = sift_signatures(sets.doc_id.to_numpy(), sets.n.to_numpy(), list(sets.bits), sets.block.to_numpy(), percent)
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("component", "band", "i", "j").applyInPandas(sift, "a long, b long")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar, or that lead from one to the other by such pairs."""
    held = Window.partitionBy("shingle")
    entries = sets.select("doc_id", "n", "least", F.explode("prefix").alias("shingle"))
    entries = entries.select("*", F.count(F.lit(1)).over(held).alias("owners"), F.min("doc_id").over(held).alias("first"))
    entries = stored(entries.where("owners > 1"), "shared-shingles")
    common = entries.where((F.col("owners") > PAIRED) & (F.col("doc_id") != F.col("first"))).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    rare = entries.where(F.col("owners") <= PAIRED)
    left = rare.select("shingle", F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("least").alias("la"))
    right = rare.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("least").alias("lb"))
    close = (F.col("a") < F.col("b")) & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    pairs = left.join(right, "shingle").where(close).groupBy("a", "b", "na", "nb", "la", "lb").agg(F.count(F.lit(1)).alias("shared"))
    pairs = pairs.where(F.col("shared") >= F.least("la", "lb"))
    bits = sets.select("doc_id", "bits")
    pairs = pairs.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("x")), "a")
    pairs = pairs.join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("y")), "b")
    # Each bit that differs needs an element of its own that only one of the sets holds.
    near = pairs.where(_differing_bits("x", "y") * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb")))
    return near.select("a", "b").unionByName(_sifted(common, sets, percent))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets of different sides, or of all if there is one side.

    The list ``sets`` is emptied, which frees its memory.
    """
    size = np.array([len(s) for s in sets])
    # The largest arrays of a task: kept short, and dropped as soon as they were used.
    tokens = np.concatenate(sets)
    sets.clear()
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    del tokens
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(new)).astype(np.int32)
    token = np.empty(len(new), np.int32)
    token[order] = np.cumsum(new, dtype=np.int32) - 1
    owner_by_token = np.repeat(np.arange(len(size), dtype=np.int32), size)[order]
    del order, new
    begin = np.concatenate([[0], np.cumsum(size)])
    across = side.min() != side.max()
    label, forest = np.arange(len(size)), []

    def link(k: int) -> None:
        """Compare one set with all that it isn't yet grouped with."""
        open_ = np.flatnonzero((label != label[k]) & (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k])))
        if across:
            open_ = open_[side[open_] != side[k]]
        if not len(open_):
            return
        own = token[begin[k] : begin[k + 1]]
        shared = np.zeros(len(size), np.int64)
        for part in np.array_split(own, 1 + count[own].sum() // POSTINGS):
            lengths = count[part]
            within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            shared += np.bincount(owner_by_token[np.repeat(start[part], lengths) + within], minlength=len(size))
        shared = shared[open_]
        for j in open_[100 * shared >= percent * (size[k] + size[open_] - shared)]:
            if label[j] != label[k]:
                forest.append((int(ids[k]), int(ids[j])))
                label[label == label[k]] = label[j]

    # Sets of widely held shingles come first: they gather most of a large group of copies.
    # Of a pair that isn't in the main group, one set at least still compares itself with all.
    central = np.argsort(-np.add.reduceat(count[token], begin[:-1], dtype=np.int64) / size, kind="stable")
    for k in central[:HUBS]:
        link(k)
    main = np.bincount(label).argmax()
    inside = np.flatnonzero(label == main)[0]
    for k in central[HUBS:]:
        if label[k] != label[inside]:
            link(k)
    return forest


def _marked(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id may be in ``ids``, by a bitmap of fixed size, so that few other texts are shuffled."""
    at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS))
    maps = ids.select((at + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    marks = np.zeros(1 << MARK_BITS, bool)
    for part in maps:
        bits = np.unpackbits(np.frombuffer(part.bits, np.uint8), bitorder="little")
        marks[np.flatnonzero(bits) + (part.part - 1) * len(bits)] = True  # buckets count from 1
    packed = np.packbits(marks)

    @F.pandas_udf("boolean")
    def marked(column: pd.Series) -> pd.Series:
        k = column.to_numpy()
        return pd.Series((packed[k >> 3] >> (7 - (k & 7))) & 1 == 1)

    return documents.where(marked(at))


def _verified(documents: DataFrame, sets: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that span every group of truly similar documents."""
    members = _members(candidates)
    # Blocks are counted on lengths alone, so that the texts of a large group never meet in one task.
    most = F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("chars") / BLOCK_CHARS)
    sizes = members.join(sets.select("doc_id", "chars"), "doc_id").groupBy("component").agg(F.ceil(most).cast("int").alias("blocks"))
    members = stored(members.join(sizes.where("blocks > 1"), "component", "left").fillna(1, "blocks"), "candidates")
    texts = documents.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    texts = _marked(texts, members).join(members, "doc_id")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sides, sets = [], [], []
        for batch in batches:
            ids.append(batch.doc_id.to_numpy())
            sides.append(batch.block.to_numpy())
            sets += [shingle_set(t, words) for t in batch.text]
        yield pd.DataFrame(link_sets(np.concatenate(ids), sets, np.concatenate(sides), percent), columns=["a", "b"], dtype="int64")

    return _dealt(texts).groupBy("component", "i", "j").applyInPandas(verify, "a long, b long")


def jaccard_components(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Texts link when their sets of ``words``-word shingles share at least ``percent`` of a hundred
    of their union.  A text with fewer words is one shingle; null texts and texts without words
    link with nothing.  Rows that share a ``doc_id`` count as one document; a row without one
    links with nothing and has no component.
    """
    documents = with_workers(documents)
    sketch = frequency_sketch(documents, words)
    sets = stored(_describe(documents, sketch, words, percent), "shingle-sets")
    same = ["n", "sum", "mix"]
    known = sets.where("n > 0 and doc_id is not null")
    first = stored(known.groupBy(same).agg(F.min("doc_id").alias("first")), "distinct-sets")
    once = known.join(first, [*(known[c] == first[c] for c in same), known.doc_id == first["first"]], "left_semi").dropDuplicates(["doc_id", *same])
    links = _verified(documents, known, _candidates(once, percent), words, percent)
    # Rows with one id but different sets are one document.
    again = known.join(first, same).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    twice = again.join(first.select(F.col("first").alias("a")), "a", "left_semi")
    groups = connected_components(links.unionByName(twice))
    placed = first.join(groups, F.col("first") == F.col("id"), "left").select(*same, F.coalesce("component", "first").alias("component"))
    out = sets.join(placed, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar texts: that with the smallest id, or any if none has one.

    Rows are told apart by a number of their own, so repeated rows and copies without an id go too,
    while different texts under one id stay.  Texts without words all stay, as do all columns.
    """
    rows = stored(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = jaccard_components(rows.select(F.col("number").alias("doc_id"), "row.text"), words, percent)
    groups = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = groups.groupBy("component_id").agg(F.min(order).getField("number").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = groups.join(first.where("n > 1"), "component_id").where("number != first").select("number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def jaccard_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_components(read_table(spark, folder, "documents"))
