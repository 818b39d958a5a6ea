"""Find personal data by anchors: characters and words that such data cannot do without.

An Aho-Corasick automaton finds at-signs, plus signs, digits, URL schemes and identifier
cues in one pass. From each anchor a small parser grows the span to its exact bounds and
checks it (domain, number of digits, check digit), so text without anchors costs nothing
more and a span never depends on text far from it.

Base kinds follow fixed patterns, leftmost and without overlap within a kind: email, ip,
card (12 to 19 digits that pass the Luhn check) and phone (9 to 15 digits after a plus
sign). A match that fails its check is passed over whole. Two more kinds are added: url, and
account (the identifier or secret that follows a cue such as "iban" or "password", in any case
and read to its end; account numbers may be printed in groups).

Null and empty text hold nothing. Rows are independent: repeated rows get equal results, an
empty table an empty one, and other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Words before an identifier or a secret.
CUES = (
    "iban", "account", "acct", "passport", "ssn", "social security", "tax id", "licence no", "license no",
    "password", "passwd", "secret", "token", "api_key", "api key", "apikey", "akia",
)

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s<>\"'`]+")
HOST = re.compile(r"(?:[^@/?#\s]*@)?[^\s/?#:@]+\.[^\s/?#:@]+")
IDENTIFIER = re.compile(r"(?:\s*(?:no|nr|number|key|id)\b\.?)?[\s:=#\"']{0,4}([A-Za-z0-9][A-Za-z0-9/+_=.-]{4,}[A-Za-z0-9=])", re.IGNORECASE)
BANK_ACCOUNT = re.compile(r"(?:\s*(?:no|nr|number)\b\.?)?[\s:=#\"']{0,4}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})", re.IGNORECASE)
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def bank_account(text: str) -> int:
    """Length of the international account number at the start of ``text``, spaces included, or 0.

    It is the longest beginning of 15 characters or more whose check digits are right.
    """
    best, plain = 0, ""
    for end, char in enumerate(text, 1):
        plain += char.strip()
        if char != " " and len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            best = end
    return best


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in DIGITS:
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("www.", "www")):
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data, by start, then as ``KINDS`` lists them."""
    out = []
    free = dict.fromkeys(KINDS, 0)  # where the search of each kind goes on

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            out.append((start, end, kind))

    for last, (anchor, size) in _anchors().iter(text.translate(LOWER)):
        at = last + 1 - size
        if anchor == "digit":
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
            if at >= free["ip"] and (not at or text[at - 1] not in DIGITS) and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split(".")))
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif anchor in ("scheme", "www"):
            start = at
            while anchor == "scheme" and start > free["url"] and text[start - 1] in LETTERS:
                start -= 1
            host = at + 3 if anchor == "scheme" else at
            if at >= free["url"] and (start < at or anchor == "www") and HOST.match(text, host):
                end = ADDRESS.match(text, host).end()
                while text[end - 1] in ".,;:!?)]}":
                    end -= 1
                take("url", start, end)
        elif at >= free["account"]:
            key = text[at:last + 1] == "AKIA"  # an access key, which starts with its cue
            account = BANK_ACCOUNT.match(text, last + 1)
            if account and (length := bank_account(account[1])):
                take("account", account.start(1), account.start(1) + length)
            elif (m := IDENTIFIER.match(text, at if key else last + 1)) and not DIGITS.isdisjoint(m[1]):
                take("account", m.start(1), m.end(1))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(found: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base string, spans string"


def _found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            found = spans(text) if text else []
            kinds = [s[2] for s in found]
            rows.append((*map(kinds.count, BASE_KINDS), _listed([s for s in found if s[2] in BASE_KINDS]), _listed(found)))
        yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_pii``: counts of the base kinds, base spans and all spans as text.

    Spans read ``kind:start:end`` in code points, end exclusive, parted by commas.
    """
    return docs.withColumn("_pii", F.pandas_udf(_found, FOUND)("text"))
