"""Finding and masking personal data in texts.

Patterns propose spans, checksums confirm those that carry one (Luhn for cards,
mod-97 for bank accounts), and words nearby raise the score of what is only
plausible.  A span counts from a score of 0.5: e-mail addresses, IP addresses,
cards and international phone numbers reach it alone, local phone numbers and
identity numbers only beside a word that names them.

Spans are in code points, ends exclusive.  Null and empty texts have none, and
repeated rows give equal results.  Each text is read once from left to right,
so a very long one costs in proportion to its length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "bank_account", "local_phone", "identity_number")
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from every other, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BANK_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

_PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|mobile|call|telefon|tél|teléfono)\b", re.IGNORECASE)
_IDENTITY_WORDS = re.compile(r"\b(?:ssn|social security|identity|passport|tax id|steuer|dni)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """True if the last digit checks the others by the Luhn rule."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod97(account: str) -> bool:
    """True if an international bank account number leaves 1 when divided by 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        else:
            last = at + 1
        at = text.find("@", last)


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of the personal data in a text, by start, then kind."""
    if not text:
        return []
    sure = [(s, "email", e, 0.95) for s, e in emails(text)]
    sure += [(m.start(), "ip", m.end(), 0.6) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    sure += [(m.start(), "card", m.end(), 0.9) for m in _CARD.finditer(text) if len(d := _digits(m[0])) <= 19 and luhn(d)]
    sure += [(m.start(), "phone", m.end(), 0.7) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    plausible = [(m.start(), "bank_account", m.end(), 0.9) for m in _BANK_ACCOUNT.finditer(text) if mod97(m[0].replace(" ", ""))]
    for pattern, kind, hints in ((_LOCAL_PHONE, "local_phone", _PHONE_WORDS), (_IDENTITY, "identity_number", _IDENTITY_WORDS)):
        for m in pattern.finditer(text):
            near = text[max(0, m.start() - CONTEXT_CHARS) : m.end() + CONTEXT_CHARS]
            plausible.append((m.start(), kind, m.end(), 0.35 + (0.4 if hints.search(near) else 0)))
    found = list(sure)
    if plausible:
        starts = sorted(s for s, _, _, _ in sure)
        ends = list(accumulate((e for _, _, e, _ in sorted(sure)), max))
        for start, kind, end, score in plausible:
            before = bisect_left(starts, end)  # of these spans, one overlaps if the last end is behind the start
            if score >= LEAST_SCORE and not (before and ends[before - 1] > start):
                found.append((start, kind, end, score))
    found.sort(key=lambda x: (x[0], KINDS.index(x[1])))
    return [(kind, start, end, score) for start, kind, end, score in found]


def mask(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind, as in ``[email]``."""
    found = personal_spans(text)
    if not found:
        return text
    out, last = [], 0
    for kind, start, end, _ in found:
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``, an array of ``kind, start, end, score``.

    An input column of that name is replaced.
    """
    names = ("kind", "start", "end", "score")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s, strict=True)) for s in personal_spans(t)] for t in texts], dtype=object)

    return docs.withColumn("personal_data", spans(text))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return docs.withColumn(text, masked(text))
