"""Quality rules for texts: a table of thresholds compiled into one projection.

Every statistic is a column expression over the whole text and every rule a
comparison of two statistics' ratio with its bounds, so Spark evaluates all of
them in a single pass over the scan, without a shuffle or a user function.

Rules: a text needs ten words; at most a fifth of its words may stand in
passages of five words that occur twice; and each row of ``RULES`` must hold.
A null text counts as empty and is rejected.  Repeated rows are judged alike.

Stop words, in small, capital or mixed letters, are only asked of texts known to be in a language that
has a list: many of their words are on it once marks around them are dropped.
In scripts without spaces, two characters count as a word where the rules of
the table need a number of words; ``good`` is the verdict that counts so for the
ten words too, and does not hold the lack of spaces against a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.expressions import let, total, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PASSAGE_WORDS = 5
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "that", "is", "with", "for", "was", "are", "this", "be", "it", "on",
    "der", "die", "das", "und", "den", "ist", "von", "mit", "ein", "nicht", "im", "zu", "auf", "als",
    "le", "la", "les", "et", "des", "un", "une", "que", "est", "pour", "dans", "du", "en", "qui", "de",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "su", "una", "no",
)


#: Letters that none of these languages use; a text with one in a hundred characters is in another.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZßàâäæçéèêëîïôöœùûüÿáíóúñÀÂÄÆÇÉÈÊËÎÏÔÖŒÙÛÜŸÁÍÓÚÑªº]]"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Marks that may stand at a word, and the least percentage of stop words, marks aside, by which their languages are known.
MARKS = ".,;:!?'\"()[]{}#*$%&|<>"
KNOWN_PERCENT = 12
VOWELS, CONSONANTS = "aeiouyàâäæéèêëîïôöœùûüÿáíóúãõåøıőű", "bcdfghjklmnpqrstvwxzßçñ"


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high``; a bound of None is open.

    Statistics are whole counts, so the bounds are rounded outwards to whole
    counts: a text too short to tell passes.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars", "size", 2.0, 14.0),
    Rule("symbols", "n_symbols", "size", None, 0.1),
    Rule("stop_words", "n_stop_words", "listed_size", 0.05, None),
    Rule("vowels", "n_vowels", "n_latin", 0.2, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.4),
)


def repeated_words(found: Column, width: int = PASSAGE_WORDS) -> Column:
    """How many words stand in a window of ``width`` words that the text holds at least twice.

    Windows are compared by 64-bit hashes.  Sorting them brings equal ones
    together, so the cost grows as n log n with the text's length.
    """

    def windows(h: Column) -> Column:
        return F.when(
            F.size(h) >= width,
            F.transform(
                F.slice(h, 1, F.size(h) - (width - 1)),
                lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, width))),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = let(
            ordered,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda e, i: (F.get(s, i - 1)["hash"] == e["hash"]) | (F.get(s, i + 1)["hash"] == e["hash"]),
                    ),
                    lambda e: e["at"],
                )
            ),
        )
        return let(
            starts,
            lambda p: total(F.transform(p, lambda x, i: F.coalesce(F.least(F.lit(width), x - F.get(p, i - 1)), F.lit(width)))),
        )

    return let(
        let(F.transform(found, lambda x: F.xxhash64(x)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(covered(w)),
    )


def _stop_words(found: Column) -> Column:
    spelled = [f(w) for w in STOP_WORDS for f in (str, str.capitalize, str.upper)]
    return F.size(F.filter(found, lambda x: x.isin(*spelled))).cast("bigint")


def statistics(text: Column) -> Column:
    """All statistics of a text as one struct, each of type long."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\f\r"))) > 0)

    def of(w: Column) -> Column:
        return let(
            lines,
            lambda ls: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                F.size(ls).cast("bigint").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
                _stop_words(w).alias("n_stop_words"),
            ),
        )

    return let(words(text), of)


def holds(rules: Sequence[Rule], stats: Column) -> Column:
    """True where every rule of the table holds; an empty denominator breaks none."""
    verdict = F.lit(True)
    for r in rules:
        top, bottom = stats[r.numerator], stats[r.denominator]
        if r.low is not None:
            verdict = verdict & (top >= F.floor(bottom * F.lit(r.low)))
        if r.high is not None:
            verdict = verdict & (top <= F.ceil(bottom * F.lit(r.high)))
    return verdict


def verdict(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A text's statistics with ``base_failed``, ``kept`` and ``good``, as one struct.

    As one expression it measures each text once, also in a filter that Spark moves into the scan.
    """
    text = F.coalesce(text, F.lit(""))

    def sized(s: Column) -> Column:
        """``s`` with what the rules alone need to know."""

        def of(other: Column) -> Column:
            unspaced = F.when(other > 0, F.regexp_count(text, F.lit(UNSPACED))).otherwise(0)
            half = F.shiftright(unspaced, 1)
            size = F.when(2 * unspaced > s["word_chars"], half).otherwise(F.greatest(s["n_words"], half))
            few = 20 * s["n_stop_words"] < s["n_words"]  # a text with more is in a language with a list
            named = F.when(few, _stop_words(words(F.translate(text, MARKS, "")))).otherwise(0)
            listed = (100 * other < s["word_chars"]) & (100 * named >= KNOWN_PERCENT * s["n_words"])
            plain = F.lower(text)
            vowels, consonants = (F.when(few, F.length(plain) - F.length(F.translate(plain, x, ""))).otherwise(0) for x in (VOWELS, CONSONANTS))
            s_ = s.withField("size", size).withField("listed_size", F.when(listed, s["n_words"]).otherwise(0))
            return s_.withField("n_vowels", vowels).withField("n_latin", vowels + consonants)

        return let(F.regexp_count(text, F.lit(OTHER_LETTERS)), of)

    def decided(s: Column) -> Column:
        repeats = 100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"]
        good = (F.greatest(s["n_words"], s["size"]) >= MIN_WORDS) & ~repeats & holds(rules, s)
        failed = (s["n_words"] < MIN_WORDS) | repeats
        s = s.withField("base_failed", failed).withField("good", good).withField("kept", ~failed & good)
        return s.dropFields("size", "listed_size", "n_vowels", "n_latin")

    return let(let(statistics(text), sized), decided)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the :func:`verdict` on each text.

    An input column named ``quality`` is replaced.
    """
    return docs.withColumn("quality", verdict(F.col(text), rules))
