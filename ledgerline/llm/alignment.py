"""Aligns the tokens of two vocabularies over a corpus.

Both tokenizers cut the same bytes.  The tokens of each form a matrix, tokens by bytes; the product of one
with the other's transpose links tokens that overlap.  Where no token reaches across, a group ends;
the product of both vocabularies' group matrices links all tokens of a group.  How many documents
link a pair of ids tells which id of one vocabulary stands for which of the other.

A text is encoded as a space and the text; strings of special tokens inside it are plain text.  Null
and empty texts, and those whose tokens don't give back their bytes, have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import read_table
from .base import stored, with_workers
from .sparse import Rows, incidence
from .tokens import PATTERN

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids whose counts every task keeps in memory: those in most documents.  Others are joined.
COMMON_PAIRS = 1 << 19
#: Text that is aligned at once; a longer text is by itself.
BATCH_BYTES = 1 << 19


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token id, and the id as text for listings."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = np.array(tokens, object)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.names = np.array([str(i) for i in range(len(tokens))], object)
        self.size = len(tokens)

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(self.tokens[ids]) == data


class ByteLevel(Vocabulary):
    """A byte-level vocabulary from its JSON file.  Ids follow the order of merges, so they serve as ranks."""

    def __init__(self, model: bytes) -> None:
        letters = _byte_letters()
        file = json.loads(model)
        special = {t["content"] for t in file["added_tokens"]}
        vocabulary = sorted((i, t) for t, i in file["model"]["vocab"].items())
        ranks = {bytes(letters[c] for c in t): i for i, t in vocabulary if t not in special}
        super().__init__([b"" if t in special else bytes(letters[c] for c in t) for _, t in vocabulary])
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int64)


class Pieces(Vocabulary):
    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        spelled = lambda p: p.replace("▁", " ").encode()
        super().__init__([bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else spelled(self.model.id_to_piece(i)) for i in ids])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


@lru_cache(1)
def _vocabularies(byte_level: bytes, pieces: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(byte_level), Pieces(pieces)


def _bytes_of_tokens(lengths: np.ndarray) -> Rows:
    """Tokens by the bytes that they cover."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64), int(ends[-1]))


def _tokens_of_bytes(lengths: np.ndarray) -> Rows:
    """The transpose: each byte by the one token that covers it."""
    n = int(lengths.sum())
    return Rows(np.arange(n + 1), np.repeat(np.arange(len(lengths)), lengths), np.ones(n, np.int64), len(lengths))


def overlaps(a: np.ndarray, b: np.ndarray) -> Rows:
    """Tokens of A by tokens of B: the bytes that they share, from both texts' token lengths."""
    return _bytes_of_tokens(a) @ _tokens_of_bytes(b)


def groups(shared: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B: a new one starts where no token of B reaches on to the next of A."""
    first, last = shared.columns[shared.starts[:-1]], shared.columns[shared.starts[1:] - 1]
    of_a = np.concatenate([[0], np.cumsum(first[1:] != last[:-1])])
    of_b = np.zeros(shared.width, np.int64)
    of_b[shared.columns] = np.repeat(of_a, np.diff(shared.starts))
    return of_a, of_b


def _listings(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, names_a: np.ndarray, names_b: np.ndarray) -> np.ndarray:
    """The words of ``a1,a2|b1;a3|b2,b3``: each group's ids and the sign after each."""
    after_a = np.where(np.diff(group_a, append=-1) != 0, "|", ",").astype(object)
    after_b = np.where(np.diff(group_b, append=-1) != 0, ";", ",").astype(object)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    words = np.empty((len(order), 2), object)
    words[:, 0] = np.concatenate([names_a[a], names_b[b]])[order]
    words[:, 1] = np.concatenate([after_a, after_b])[order]
    return words


def align(tokens: list[tuple[np.ndarray, np.ndarray]], one: Vocabulary, two: Vocabulary) -> Iterator[dict]:
    """Align the tokens of several texts, none of them empty.

    Both vocabularies' tokens end where a text does, so texts laid end to end share no group.
    """
    n_a, n_b = (np.array([len(t[k]) for t in tokens]) for k in (0, 1))
    a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
    group_a, group_b = groups(overlaps(one.lengths[a], two.lengths[b]))
    n_groups = int(group_a[-1]) + 1
    # Ids by groups times groups by ids.  Each text has rows of its own, for the ids that occur in it.
    ids, row = np.unique(np.repeat(np.arange(len(tokens)), n_a) * one.size + a, return_inverse=True)
    linked = incidence(row, group_a, len(ids), n_groups) @ incidence(group_b, b, n_groups, two.size)
    pairs = np.repeat(ids % one.size, np.diff(linked.starts)) * two.size + linked.columns
    words = _listings(a, b, group_a, group_b, one.names, two.names)
    link = linked.starts[np.searchsorted(ids, np.arange(len(tokens) + 1) * one.size)]
    last_group = group_a[np.cumsum(n_a) - 1]
    word = np.concatenate([[0], np.cumsum(n_a + n_b)])
    for k in range(len(tokens)):
        times = linked.values[link[k] : link[k + 1]]
        yield {"n_a": int(n_a[k]), "n_b": int(n_b[k]), "n_groups": int(last_group[k] - (last_group[k - 1] if k else -1)),
               "n_links": int(times.sum()), "groups": "".join(words[word[k] : word[k + 1]].ravel()[:-1]),
               "pairs": pairs[link[k] : link[k + 1]], "times": times}


_NONE = np.zeros(0, np.int64)
_EMPTY = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "pairs": _NONE, "times": _NONE}


def aligned(texts: list[str | None], one: Vocabulary, two: Vocabulary) -> Iterator[dict]:
    """The alignment of each text, in order; texts are taken together up to BATCH_BYTES."""
    todo, places, size, at = [], [], 0, 0

    def done(until: int) -> Iterator[dict]:
        made = dict(zip(places, align(todo, one, two), strict=True)) if todo else {}
        yield from (made.get(k, _EMPTY) for k in range(at, until))

    for k, text in enumerate(texts):
        if not text:
            continue
        data, a, b = b" " + text.encode("utf-8", "surrogatepass"), one.encode(text), two.encode(text)
        if one.spells(a, data) and two.spells(b, data):
            if todo and size + len(data) > BATCH_BYTES:
                yield from done(k)
                todo, places, size, at = [], [], 0, k
            todo.append((a, b))
            places.append(k)
            size += len(data)
    yield from done(len(texts))


def aligned_tokens(text: Column | str, byte_level: str, pieces: str) -> Column:
    """A struct for each text: token, group and link counts, a digest of its groups and its linked ids.

    ``pairs`` are numbers, the first vocabulary's id times the second's size plus its id; ``times`` tells how
    often each is linked.  The two files are read here and travel with the plan.
    """
    with open(byte_level, "rb") as f, open(pieces, "rb") as g:
        models = f.read(), g.read()

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")
    def made(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(list(aligned(column.tolist(), *_vocabularies(*models))), columns=list(_EMPTY))
        out["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in out.groups]
        return out.rename(columns={"groups": "groups_sha256"})

    return made(text)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``(pair, documents, best)``: in how many texts two ids are linked, and whether that is the first id's most."""
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counted = stored(counted.withColumn("a", F.expr(f"pair div {width}")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    return counted.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def token_alignment(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document: tokens, groups and links, how many links are their first id's most common, and all their counts.

    Repeated rows count as documents of their own.
    """
    with open(pieces, "rb") as f:
        width = SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    found = with_workers(documents).select("doc_id", aligned_tokens("text", byte_level, pieces).alias("t")).select("doc_id", "t.*")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(found, width), "pair-counts")
    common = counts.orderBy(F.desc("documents"), "pair").limit(COMMON_PAIRS)
    common = stored(common.withColumn("common", F.lit(True)), "common-pairs")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), "l.times")
    # Most links are of common pairs, whose counts fit in every task; only the others are shuffled.
    known = links.join(F.broadcast(common), "pair", "left")
    total = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    often = known.where("common").groupBy("row").agg(*total)
    rare = known.where("common is null").select("row", "pair", "times").join(counts, "pair").groupBy("row").agg(*total)
    sums = often.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def equivalent_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``(a, b, documents)``: for each id of the first vocabulary, the ids of the second that most documents link with it."""
    with open(pieces, "rb") as f:
        width = SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    found = stored(with_workers(documents).select(aligned_tokens("text", byte_level, pieces)["pairs"].alias("pairs")), "linked-ids")
    best = pair_counts(found, width).where("best")
    return best.select(F.expr(f"pair div {width}").alias("a"), (F.col("pair") % width).alias("b"), "documents")


def token_alignment_query(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """The vocabularies' files are by default those in the folder TOKENIZER_DIR."""
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL)
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    return token_alignment(read_table(spark, folder, "documents"), byte_level, pieces)
