"""Finds personal data in whole texts: email and IP addresses, payment cards, phone numbers,
bank accounts (IBAN) and social security numbers named as such, contacts behind a scheme
(``tel:``, ``mailto:``), and the user names and passwords that web addresses hold.

An Aho-Corasick automaton finds anchors (at-signs, digits, plus signs, schemes, identifier cues);
small parsers then expand each anchor to its boundaries and validate what they read.  Spans
count code points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .base import with_workers

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "ssn", "contact", "login")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+")
_NAMED = r"[\s:#=]*(?:(?:is|no|nr|number)\b[\s.:#=]*)?"
_IBAN = re.compile(_NAMED + r"([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})")
_SSN = re.compile(_NAMED + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])", re.I)
_NUMBER = re.compile(r" ?([+(]{0,2}[0-9][0-9()./ -]*[0-9])")
_ADDRESS = re.compile(r"""([^\s<>"'?;,&@]{1,254}?(?:@|%40)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*)""")
_LOGIN = re.compile(r"""([^\s<>"'/?#@]+)@""")
#: Cues and schemes in either case, with the kind that they announce.
_CUES = {"iban": "iban", "ssn": "ssn", "social security": "ssn", "://": "login"} | dict.fromkeys(
    ("tel:", "sms:", "fax:", "callto:", "mailto:", "sip:", "sips:", "xmpp:"), "contact")
_NUMBERED = ("tel:", "sms:", "fax:", "callto:")
#: Characters of an account number by country; elsewhere it ends with its run of letters and digits.
_IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for word, kind in (("@", "email"), ("+", "phone")):
        found.add_word(word, kind)
    for cue in _CUES:
        for letters in product(*({c.lower(), c.upper()} for c in cue)):
            found.add_word("".join(letters), cue)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _expand(kind: str, text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """Start, end and validity of the match of ``kind`` at an anchor; none before ``free``."""
    if kind == "email":
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        return m and (start, m.end(), True)
    if kind == "ip":
        m = _IP.match(text, at)
        return m and (at, m.end(), all(map(_byte, m[0].split("."))))
    if kind == "card":
        m = _CARD.match(text, at)
        return m and (at, m.end(), 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d))
    if kind == "phone":
        m = _PHONE.match(text, at)
        end = at + len(m[0].rstrip(" ().-")) if m else 0
        return (at, end, 9 <= len(_digits(text[at:end])) <= 15) if end >= at + 4 else None
    return _named(kind, text, at + 1)


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the account number that starts here ends, if its checksum is right."""
    length = _IBAN_LENGTHS.get(text[start : start + 2].upper())
    ends = [k + 1 for k in range(start, end) if text[k] != " "]
    if length:
        ends = ends[length - 1 : length]
    else:
        ends = [k for k in ends[:13:-1] if not text[k : k + 1].isalnum()]
    for end in ends:
        plain = text[start:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return None


def _named(cue: str, text: str, at: int) -> tuple[int, int, bool] | None:
    """What a cue or scheme that ends before ``at`` announces."""
    kind = _CUES[cue]
    if kind == "contact" and at > len(cue) and text[at - len(cue) - 1].isalnum():
        return None  # the end of a longer word, as in "hotel:"
    how = {"iban": _IBAN, "ssn": _SSN, "login": _LOGIN, "contact": _NUMBER if cue in _NUMBERED else _ADDRESS}[kind]
    m = how.match(text, at)
    if not m:
        return None
    start, end = m.span(1)
    if kind == "iban":
        end = _iban_end(text, start, end)
        return end and (start, end, True)
    return start, end, cue not in _NUMBERED or 5 <= len(_digits(m[1])) <= 15


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by start and then by the order of KINDS."""
    text = text or ""
    free = dict.fromkeys(KINDS, 0)
    run, found = 0, []
    for at, anchor in _anchors().iter(text):
        if anchor != "digit":
            kinds = (anchor,)
        else:
            # Only the first digit of a run can begin an address or a card number.
            kinds = ("ip", "card") if at >= run else ()
            if kinds:
                run = at + 1
                while run < len(text) and text[run] in "0123456789":
                    run += 1
        for anchor in kinds:
            kind = _CUES.get(anchor, anchor)
            if at >= free[kind] and (m := _expand(anchor, text, at, free[kind])):
                free[kind] = m[1]
                if m[2]:
                    found.append((kind, m[0], m[1]))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return found


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_spans(text: Column | str) -> Column:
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


def personal_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of the base spans, all spans."""
    found = with_workers(documents).select("doc_id", personal_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.col("found.base_sha256"), F.col("found.joined").alias("spans"))


def personal_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return personal_report(read_table(spark, folder, "documents"))
