"""Finding secrets in texts with column expressions only.

Three patterns name known shapes: assignments of passwords and keys, access
key ids, and long hexadecimal runs.  A fourth search takes every long string of
key characters as a candidate and slides a window over it; the window's Shannon
entropy follows from counts that change by one character at each step.  What
the allow-list describes, such as plain words, is no secret.

Growing arrays are copied at each step, and comparing spans means all with all, so
texts with many spans are handled in about as many parts as each part has spans.

Spans are in code points, ends exclusive.  A null text counts as empty; a text
without secrets has an empty list.  Repeated rows give equal results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.expressions import let

#: kind, pattern, and the group whose length must reach the minimum.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
KINDS = (*(p[0] for p in PATTERNS), "entropy")

CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20


class CharacterClass(NamedTuple):
    """Strings made of ``alphabet`` are suspect from ``bits`` of entropy in a window."""

    pattern: str
    alphabet: str
    bits: float


CLASSES = (
    CharacterClass("^[0-9A-Fa-f]+$", "0123456789abcdefABCDEF", 3.0),
    CharacterClass(
        "^[A-Za-z0-9+/_=-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7
    ),
)

#: Candidates that are no secrets: without a digit, only digits, UUIDs, documented samples, words joined by signs.
ALLOWED = (
    "^[^0-9]+$",
    "^[0-9+/_=-]+$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "(?i)example|sample|placeholder",
    "^([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$",
)


def _parts(items: Column) -> Column:
    """``items`` cut into about as many arrays as each has items."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return let(width, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), w), lambda i: F.slice(items, i, w)))


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, as ``rank, start, end, found``.

    ``split`` yields the text between the matches, so running lengths place
    them.  Matches whose ``group`` is shorter than ``least`` are dropped after
    the search, not searched again.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,found:string>>")
    rank = KINDS.index(kind)
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def place(gap: Column) -> Column:
        pieces = F.zip_with(gap, F.arrays_zip(whole.alias("all"), parts.alias("part")), lambda g, m: F.struct(F.length(g).alias("gap"), m["all"].alias("all"), m["part"].alias("part")))
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def step(state: Column, m: Column) -> Column:
            begin = state["at"] + m["gap"]
            end = begin + F.coalesce(F.length(m["all"]), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m["all"].alias("found"))
            kept = F.length(m["part"]) >= least
            return F.struct(end.alias("at"), F.when(kept, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

        def append(state: Column, part: Column) -> Column:
            at = state["at"]
            moved = F.transform(part["out"], lambda s: F.struct((s["start"] + at).alias("start"), s["rank"].alias("rank"), (s["end"] + at).alias("end"), s["found"].alias("found")))
            return F.struct((at + part["at"]).alias("at"), F.concat(state["out"], moved).alias("out"))

        placed = let(pieces, lambda p: F.transform(_parts(p), lambda part: F.aggregate(part, start, step)))
        return F.aggregate(placed, start, append, lambda s: s["out"])

    return F.when(F.regexp_like(text, F.lit(pattern)), let(between, place)).otherwise(none)


def window_entropy(text: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any ``window`` characters in a row.

    With c the count of each character, a window's entropy is log2(window)
    minus the sum of c * log2(c) over window.  Each step adds one character and
    takes one away, which changes two terms of that sum.
    """
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c))

    def slide(at: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
            F.lit(0.0).alias("sum"),
            F.lit(float(window * window)).alias("least"),
        )

        def step(s: Column, e: Column) -> Column:
            new, old = e["new"], e["old"]
            more = F.get(s["counts"], new)
            less = F.get(s["counts"], old) + F.when(new == old, 1).otherwise(0)
            total = (
                s["sum"] + F.get(weight, more + 1) - F.get(weight, more)
                + F.when(old >= 0, F.get(weight, less - 1) - F.get(weight, less)).otherwise(0.0)
            )
            counts = F.transform(
                s["counts"], lambda c, i: c + F.when(i == new, 1).otherwise(0) - F.when(i == old, 1).otherwise(0)
            )
            return let(
                total,
                lambda t: F.struct(
                    counts.alias("counts"),
                    t.alias("sum"),
                    F.when(e["full"], F.least(s["least"], t)).otherwise(s["least"]).alias("least"),
                ),
            )

        steps = F.transform(
            at,
            lambda c, i: F.struct(
                c.alias("new"),
                F.when(i >= window, F.get(at, i - window)).otherwise(-1).alias("old"),
                (i >= window - 1).alias("full"),
            ),
        )
        return F.aggregate(steps, start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    return let(codes, slide)


def _suspicious(found: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(found, F.lit(pattern))
    verdict = F.lit(False)
    for c in reversed(CLASSES):
        verdict = F.when(F.regexp_like(found, F.lit(c.pattern)), window_entropy(found, c.alphabet) >= c.bits).otherwise(verdict)
    return F.when(allowed, False).otherwise(verdict)


def _apart(found: Column, known: Column) -> Column:
    """Those of the spans ``found``, which are in order, that overlap none of ``known``."""

    def of_part(part: Column) -> Column:
        low, high = F.get(part, F.lit(0))["start"], F.element_at(part, -1)["end"]
        near = F.filter(known, lambda b: (b["start"] < high) & (low < b["end"]))
        return let(near, lambda n: F.filter(part, lambda s: ~F.exists(n, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))

    return F.when((F.size(found) > 0) & (F.size(known) > 0), F.flatten(F.transform(_parts(found), of_part))).otherwise(found)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end`` by start, then kind.

    High-entropy strings are reported where no pattern has matched.  An input
    column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(spans(whole, *p) for p in PATTERNS))

    def with_entropy(base: Column) -> Column:
        loose = F.filter(let(spans(whole, "entropy", CANDIDATE), lambda found: _apart(found, base)), lambda s: _suspicious(s["found"]))
        return F.transform(
            F.array_sort(F.concat(base, loose)),
            lambda s: F.struct(
                F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
            ),
        )

    return docs.withColumn("secrets", let(known, with_entropy))
