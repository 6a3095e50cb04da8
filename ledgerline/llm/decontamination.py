"""Finds benchmark passages in training documents, and cuts them out.

Each batch of documents becomes a shard with a full-text index of its own; the windows of all
benchmark items are searched in it together, and the word spans of their occurrences are
merged per document.  A stretch of words can hold a window only if all its neighbouring word
pairs stand in some benchmark item, so only such stretches are indexed.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  An item is
cut into windows of ten consecutive words; a shorter one is a single window; an item without
words has none.  Null texts have no words.  Items are read in blocks of bounded size, so the
benchmark may outgrow a task's memory; each block is one more pass over the same batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import with_workers
from .fmindex import FmIndex

WINDOW = 10
#: Characters of benchmark text that one pass looks for.
BLOCK_CHARS = 20_000_000
#: Words of one shard; a longer document is a shard by itself.
SHARD_WORDS = 2_000_000
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_PLAIN = bytes(c if c in _LETTERS else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class Benchmark:
    """The windows of a block of items, by length, as word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.items, self.window = items, window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def _made(self) -> tuple[dict[bytes, int], np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[int]]] = {}
        pairs = np.zeros(1 << 24, bool)
        for k, (_, text) in enumerate(self.items):
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            size = min(self.window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                windows.setdefault(size, {}).setdefault(tuple(ids[at : at + size]), set()).add(k)
            ids = np.array(ids, np.int64)
            pairs[self._pair(ids[:-1], ids[1:])] = True
        phrases = {}
        for size, found in windows.items():
            owners = np.empty(len(found), object)
            owners[:] = [sorted(o) for o in found.values()]
            phrases[size] = np.array(list(found), np.int64), owners
        return numbers, pairs, phrases

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b * 0x85EBCA6B) & 0xFFFFFF

    def hits(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[int]]]:
        """For each text its number of words, which of them are hit, and the items found."""
        numbers, pairs, phrases = self._made
        lists = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in lists])
        begin = np.concatenate([[0], np.cumsum(sizes + 1)])
        ids = np.zeros(begin[-1], np.int64)  # a zero follows each text
        for at, words in zip(begin, lists, strict=False):
            ids[at : at + len(words)] = [numbers.get(w, 0) for w in words]
        del lists
        hit = np.zeros(len(ids) + 1, np.int32)
        items: list[set[int]] = [set() for _ in texts]
        if phrases:
            place, text = self._stretches(ids, pairs, min(phrases))
            index = FmIndex(text, len(numbers) + 1) if len(text) else None
            for size, (rows, owners) in phrases.items() if index else ():
                phrase, at = index.search(rows)
                at = place[at]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + size, -1)
                doc = np.searchsorted(begin, at, side="right") - 1
                for d, p in set(zip(doc.tolist(), phrase.tolist(), strict=True)):
                    items[d].update(owners[p])
        covered = np.cumsum(hit[:-1]) > 0
        return [(int(n), covered[a : a + n], i) for n, a, i in zip(sizes, begin, items, strict=False)]

    def _stretches(self, ids: np.ndarray, pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that may hold a window, each closed by a zero, and where each word came from."""
        known = np.flatnonzero(ids)
        if not len(known):
            return known, known
        joined = (np.diff(known) == 1) & pairs[self._pair(ids[known[:-1]], ids[known[1:]])]
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        length = np.diff(np.append(first, len(known)))
        first, length = first[length >= least], length[length >= least]
        if not len(first):
            return first, first
        total = length + 1
        inside = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
        place = known[np.repeat(first, total)] + inside
        return place, np.where(inside == np.repeat(length, total), 0, ids[np.minimum(place, len(ids) - 1)])


def _shards(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of about SHARD_WORDS words (six bytes a word)."""
    shard, size = [], 0
    for t in texts:
        shard.append(t)
        size += len(t or "")
        if size > 6 * SHARD_WORDS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """Benchmark items in blocks of bounded size, one at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k) if n > 1 else items
        yield Benchmark([tuple(r) for r in block.collect()])


def _find(text: Column, block: Benchmark) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def find(column: pd.Series) -> pd.DataFrame:
        rows = []
        for shard in _shards(column.tolist()):
            for n, covered, items in block.hits(shard):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist()
                ids = {block.items[k][0] for k in items} - {None}
                rows.append((n, [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)], sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return find(text)


def benchmark_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, and which items have windows in it.

    Repeated items count once; an item without an id marks words but isn't counted.
    """
    found = with_workers(documents).select("doc_id", "text")
    blocks = list(_blocks(benchmark))
    for k, block in enumerate(blocks):
        found = found.withColumn(f"found{k}", _find(F.col("text"), block))
    each = [F.col(f"found{k}") for k in range(len(blocks))]

    @F.pandas_udf("long")
    def union_length(spans: pd.Series) -> pd.Series:
        return spans.map(lambda s: len(set().union(*(range(x["start"], x["end"]) for x in s))))

    spans = F.flatten(F.array(*[f["spans"] for f in each]))
    alone = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in each]))))
    n_hit = alone if len(blocks) == 1 else union_length(spans)
    return found.select(
        "doc_id", each[0]["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size(spans) > 0).alias("contaminated"),
    )


def _cut(text: str, covered: np.ndarray) -> str:
    """``text`` without its covered words and what stands between them."""
    data = text.encode("utf-8", "surrogatepass")
    b = np.frombuffer(data.translate(_PLAIN), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (b != 32).astype(np.int8), [0]])))
    start, end = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    out, at = [], 0
    for a, z in zip(runs[::2], runs[1::2], strict=True):
        out.append(data[at : start[a]])
        at = end[z - 1]
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")


def _without(text: Column, block: Benchmark) -> Column:
    @F.pandas_udf("string")
    def cut(column: pd.Series) -> pd.Series:
        texts = column.tolist()
        todo = list(range(len(texts)))
        while todo:
            found = [h for shard in _shards([texts[k] for k in todo]) for h in block.hits(shard)]
            hit = [(k, covered) for k, (_, covered, _) in zip(todo, found, strict=True) if covered.any()]
            for k, covered in hit:
                texts[k] = _cut(texts[k], covered)
            todo = [k for k, _ in hit]
        return pd.Series(texts, dtype=object)

    return cut(text)


def remove_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages; columns stay, ``n_chars`` follows the text.

    Texts are searched again after a cut, as a cut joins words that stood apart.  A document
    that held nothing else leaves.
    """
    out = with_workers(documents)
    clean = F.col("text")
    for block in _blocks(benchmark):
        clean = _without(clean, block)
    # Exploded, so that the filter below reads the result; else Spark would search every text twice, in twice as many Python workers.
    out = out.select("*", F.explode(F.array(clean)).alias("__clean"))
    emptied = (F.length(F.trim("__clean")) == 0) & (F.length(F.trim("text")) > 0)
    out = out.where(~F.coalesce(emptied, F.lit(False)))
    changed = ~F.col("__clean").eqNullSafe(F.col("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(changed, F.length("__clean").cast(kind)).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col("__clean")).select(*documents.columns)


def benchmark_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
