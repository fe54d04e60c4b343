"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing.

Two cuts divide a text into prefix, middle and suffix.  ``psm`` asks for the middle
after prefix and suffix, ``spm`` after suffix and prefix; other texts stay ``plain``.
A sentinel opens each part, and a text that already holds one stays plain, so every
rearranged text can be restored exactly.

The parts stand in one buffer of UTF-8 bytes.  Two neighbours change places by three
reversals, which need no buffer for the result, and the same rotation backwards
restores them.  Time and memory are in proportion to the text's length.

Forms and cuts come from a hash of a seed and the row's key, so reruns and repeated
rows agree.  A null text counts as empty, an empty text is plain, and a null key is
hashed as an empty one.  Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
PLAIN_PERCENT = 10
SPM_PERCENT = 20


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: str, first: int, second: int, form: str) -> str:
    """``text`` cut before its code points ``first`` and ``second``, in the order of ``form``."""
    if form == PLAIN:
        return text
    head, body = len(text[:first].encode()), len(text[first:second].encode())
    buffer = bytearray(text.encode())
    for at, sentinel in ((head + body, SUFFIX), (head, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle = head + len(PREFIX)
    suffix = middle + body + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer.decode()


def restore(output: str, form: str) -> str:
    """The text that :func:`rearrange` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output.encode())
    if form == PSM:
        start, moved = buffer.index(SUFFIX), buffer.index(MIDDLE)
    else:
        start, moved = 0, buffer.index(PREFIX)
    rotate(buffer, start, moved, len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer.decode()


@F.pandas_udf(StringType())
def _rearranged(texts: pd.Series, firsts: pd.Series, seconds: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([rearrange(*row) for row in zip(texts, firsts, seconds, forms, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([restore(*row) for row in zip(outputs, forms, strict=True)], dtype=object)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    return _restored(output, form)


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """``docs`` with ``fim``: ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the others put the
    suffix first.  The parts' lengths count code points and are null for plain texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        """The ``i``-th group of eight hexadecimal digits of the hash."""
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")

    cuts = [number(i) % (F.length(body) + 1) for i in (0, 1)]
    holds_sentinel = F.lit(False)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        holds_sentinel = holds_sentinel | body.contains(sentinel.decode())
    plain = (body == "") | holds_sentinel | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(number(3) % 100 < spm_percent, SPM).otherwise(PSM)
    cut = docs.withColumn("fim", F.struct(F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), form.alias("form")))
    first, second, form = F.col("fim.first"), F.col("fim.second"), F.col("fim.form")
    return cut.withColumn(
        "fim",
        F.struct(
            form.alias("form"),
            F.when(form != PLAIN, first).alias("prefix_chars"),
            F.when(form != PLAIN, second - first).alias("middle_chars"),
            _rearranged(body, first, second, form).alias("output"),
        ),
    )
