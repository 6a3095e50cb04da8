"""Finds secrets in whole texts: credentials in assignments, access keys, long hex strings,
private-key headers, signed web tokens and repository tokens.

All rules run as one minimal automaton, one table look-up per UTF-8 byte.  Spans count code
points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .automaton import Scanner
from .base import with_workers

#: kind -> pattern over ASCII, and whether its letters stand for either case.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", True),
    "access": (r"AKIA[A-Z0-9]+", False),
    "hex": (r"[0-9a-f]{16,}", False),
    "key_block": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", False),
    "signed": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", False),
    "repository": (r"gh[pousr]_[A-Za-z0-9]+", False),
}
BASE = ("assign", "access", "hex")
#: Checked on whole matches: counting them in the automaton would multiply its states.
SHORTEST = {"access": 18, "repository": 40}
_HEAD = re.compile(rb"""[A-Za-z_]+["']?\x20*[:=]\x20*["']?""")


@cache
def _scanner() -> Scanner:
    return Scanner(RULES)


def _valid(kind: str, match: bytes) -> bool:
    if kind == "assign":
        return len(match) - _HEAD.match(match).end() >= 12
    if kind == "signed":
        return min(map(len, match.split(b"."))) >= 10
    return len(match) >= SHORTEST.get(kind, 0)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then by the order of RULES."""
    data = (text or "").encode("utf-8", "surrogatepass")
    spans = [s for s in _scanner().spans(data) if _valid(s[0], data[s[1] : s[2]])]
    order = list(RULES)
    spans.sort(key=lambda s: (s[1], order.index(s[0])))
    if len(data) == len(text or ""):
        return spans
    out, at, chars = [], 0, 0
    for kind, start, end in spans:
        chars += sum(b & 0xC0 != 0x80 for b in data[at:start])
        at = start
        out.append((kind, chars, chars + end - start))  # matches are ASCII
    return out


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def secret_spans(text: Column | str) -> Column:
    """A struct for each text: ``spans`` (array of kind, start, end), ``base_sha256``, ``joined``."""

    @F.pandas_udf("spans array<struct<kind:string,start:long,end:long>>, base_sha256 string, joined string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_spans(t) for t in texts]
        return pd.DataFrame({
            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found],
            "base_sha256": [hashlib.sha256(joined([x for x in s if x[0] in BASE]).encode()).hexdigest() for s in found],
            "joined": [joined(s) for s in found],
        })

    return scan(text)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of the base spans, all spans."""
    found = with_workers(documents).select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.col("found.base_sha256"), F.col("found.joined").alias("spans"))


def secret_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return secret_report(read_table(spark, folder, "documents"))
