"""Secret and personal-data spans against plain regular expressions over whole texts.
All credentials, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import personal, secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(s):
    return [int(c) for c in s if c.isdigit()]


def luhn(d):
    return sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0


def plain_secrets(t):
    out = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(t) if len(m[2]) >= 12]
    out += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
    out += [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", t) if len(m[0]) >= 16]
    return sorted(out, key=lambda s: (s[1], secrets.BASE.index(s[0])))


def plain_personal(t):
    out = [("email", m.start(), m.end()) for m in EMAIL.finditer(t)]
    out += [("ip", m.start(), m.end()) for m in IP.finditer(t) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", m.start(), m.end()) for m in CARD.finditer(t) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [("phone", m.start(), m.end()) for m in PHONE.finditer(t) if 9 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], personal.KINDS.index(s[0])))


SECRET_PARTS = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api_", "AKIA", "AKIAKIA", "ABCD0123456789XY", "0123456789abcdef",
                "beef", "=", ":", " ", "  ", '"', "'", "é", "ſ", "/x.y=", "Zz", "\n", "🙂", "-", "a" * 12]
PERSONAL_PARTS = ["ann", "@", ".", "mail", "-", "+", "%", "1", "25", "255", "256", "007", "10.0.0.1", "4111 1111 1111 1111", "4111-1111-11111111",
                  " ", "(", ")", "+1 (555) 010-9999", "é", "٣", "🙂", "\n", "a@b.c", "5500005555555559", "+49", "0"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(SECRET_PARTS), max_size=14).map("".join))
def test_base_secrets_equal_plain_expressions(t):
    assert [s for s in secrets.find_spans(t) if s[0] in secrets.BASE] == plain_secrets(t)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PERSONAL_PARTS), max_size=14).map("".join))
def test_base_personal_data_equals_plain_expressions(t):
    assert [s for s in personal.find_spans(t) if s[0] in personal.BASE] == plain_personal(t)


def test_added_kinds():
    web = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0abc.c2lnbmF0dXJlMTIz"
    t = f"é {web} -----BEGIN RSA PRIVATE KEY----- ghp_{'a1B2' * 9}"
    assert [k for k, _, _ in secrets.find_spans(t)] == ["signed", "key_block", "repository"]
    assert t[secrets.find_spans(t)[0][1] :].startswith("eyJ")
    found = personal.find_spans("IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432; SSN 123-45-6789")
    assert [k for k, _, _ in found if k not in personal.BASE] == ["iban", "ssn"]


@pytest.mark.parametrize("text,kind,found", [
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFF", "iban", "DE89 3704 0044 0532 0130 00"),
    ("iban: de89370400440532013000, thanks", "iban", "de89370400440532013000"),
    ("Iban no. GB82WEST12345698765432 2nd account", "iban", "GB82WEST12345698765432"),
    ("ssn 123-45-6789", "ssn", "123-45-6789"),
    ("Social Security number: 123-45-6789.", "ssn", "123-45-6789"),
    ("Tel: 030 1234567, or later", "contact", "030 1234567"),
    ("<a href='MAILTO:ann%40mail.example?subject=x'>", "contact", "ann%40mail.example"),
    ("ftp://ann:pass@files.example/a", "login", "ann:pass"),
    ("Hotel: 030 1234567, https://files.example/a@b", None, None),
])
def test_cues_and_schemes(text, kind, found):
    added = [(k, text[a:b]) for k, a, b in personal.find_spans(text) if k not in personal.BASE]
    assert added == ([(kind, found)] if kind else [])


def test_long_and_empty_texts():
    assert secrets.find_spans(None) == secrets.find_spans("") == personal.find_spans(None) == personal.find_spans("") == []
    assert secrets.find_spans("ab" * 200_000) == [("hex", 0, 400_000)]
    assert personal.find_spans("9" * 200_000) == []


@pytest.mark.parametrize("module,report", [(secrets, "secret_report"), (personal, "personal_report")])
def test_reports(spark, module, report):
    rows = [(1, None, "x"), (2, "", "y"), (3, "token = abcdefghijkl and ann@mail.example", None), (3, "token = abcdefghijkl and ann@mail.example", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = getattr(module, report)(df).orderBy("doc_id", "spans").collect()
    assert [r.spans for r in out][:2] == ["", ""] and out[2] == out[3]
    assert out[2].spans == module.joined(module.find_spans(rows[2][1]))
    assert getattr(module, report)(df.limit(0)).count() == 0


@pytest.mark.parametrize("text", [
    "password=secret:" + "n" * 1_000_000, "password=secret:short secret=" + "n" * 300_000, "token=token:" * 60_000, "secret=secret:\n" * 40_000])
def test_a_cue_inside_a_match_costs_no_time(text):
    # Quadratic time would take hours here.
    assert [s for s in secrets.find_spans(text) if s[0] in secrets.BASE] == plain_secrets(text)
