"""Strict, typed reading of JSON text into columns.

Bodies and messages are parsed with ``try_parse_json`` into a variant, which
keeps numbers exact (decimals stay decimals) and tells each member's JSON type
through ``schema_of_variant``.  A member declared as a string must be a JSON
string or null; a numeric member must be a JSON number that fits its decimal
type after rounding half away from zero; an integer member must be a JSON
integer that fits a ``bigint``.  All of it runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON insignificant white space.
JSON_WHITESPACE = " \t\r\n"

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")


def json_object(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one standard JSON object.

    Comments, single quotes, NaN, trailing commas and broken text fail to
    parse, and arrays and scalars are refused by the boundary check.  The parser
    stops after the first value, so the text is read as the only item of an
    array: whatever follows the object breaks the array or adds an item.  Text
    that closes the array itself must also parse as an object's member.
    """
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(items, "$[1]", "variant").isNull()
    closes = text.rlike(r"\}\s*\]")
    whole = ~closes | F.try_parse_json(F.concat(F.lit('{"w":'), text, F.lit("}"))).isNotNull()
    return F.when(trimmed.startswith("{") & trimmed.endswith("}") & alone & whole, F.try_variant_get(items, "$[0]", "variant"))


def member(v: Column, path: str) -> Column:
    """The member at ``path`` as a variant; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(sub: Column) -> Column:
    """JSON type name of a member variant, such as STRING, BIGINT or VOID."""
    return F.schema_of_variant(sub)


def is_object(sub: Column) -> Column:
    return F.coalesce(kind(sub).startswith("OBJECT"), F.lit(False))


@dataclass(frozen=True)
class Member:
    """A typed member: ``kind`` is ``string``, ``number`` or ``integer``."""

    name: str
    kind: str
    sql_type: str = "string"


def typed_member(sub: Column, kind_col: Column, spec: Member) -> tuple[Column, Column]:
    """Return ``(ok, value)`` for one member given its variant and type name."""
    absent = sub.isNull() | (kind_col == "VOID")
    if spec.kind == "string":
        is_kind = kind_col == "STRING"
        value = F.when(is_kind, F.try_variant_get(sub, "$", "string"))
        ok = absent | is_kind
    elif spec.kind == "number":
        is_kind = kind_col.isin(*INTEGER_KINDS, *FLOAT_KINDS) | kind_col.startswith("DECIMAL")
        value = F.when(is_kind, F.try_variant_get(sub, "$", spec.sql_type))
        ok = absent | (is_kind & value.isNotNull())
    elif spec.kind == "integer":
        is_kind = kind_col.isin(*INTEGER_KINDS)
        value = F.when(is_kind, F.try_variant_get(sub, "$", "bigint"))
        ok = absent | (is_kind & value.isNotNull())
    else:
        raise ValueError(f"unknown member kind {spec.kind!r}")
    return F.coalesce(ok, F.lit(False)), value


def read_members(
    df: DataFrame, v_col: str, members: tuple[Member, ...], prefix: str = "$", keep: list[str] | None = None,
    text: str | None = None,
) -> DataFrame:
    """Extract typed ``members`` of the variant ``v_col`` under JSON path ``prefix``.

    Returns ``keep`` columns, the typed members and ``_members_ok``, true when
    every member has its declared type (absent members count as null).  The
    work is staged over three projections so each member is looked up once.

    A variant holds a number with an exponent as a double.  Where the column
    ``text`` with the JSON text is given, such a number is read from it again as
    a decimal, so that it keeps every digit.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in {m.name for m in members}]
    source = [text] if text else []
    staged = df.select(*keep, *source, *[member(F.col(v_col), f"{prefix}.{m.name}").alias(f"_s_{m.name}") for m in members])
    staged = staged.select(
        *keep, *source,
        *[F.col(f"_s_{m.name}") for m in members],
        *[kind(F.col(f"_s_{m.name}")).alias(f"_k_{m.name}") for m in members],
    )
    oks, values = [], []
    for m in members:
        ok, value = typed_member(F.col(f"_s_{m.name}"), F.col(f"_k_{m.name}"), m)
        if text and m.kind == "number":
            floating = F.col(f"_k_{m.name}").isin(*FLOAT_KINDS)
            exact = _number_from_text(F.col(text), prefix, m)
            ok, value = F.when(floating, exact.isNotNull()).otherwise(ok), F.when(floating, exact).otherwise(value)
        oks.append(ok)
        values.append(value.alias(m.name))
    all_ok = F.lit(True)
    for ok in oks:
        all_ok = all_ok & ok
    return staged.select(*keep, *values, all_ok.alias("_members_ok"))


def _number_from_text(text: Column, prefix: str, spec: Member) -> Column:
    """The member's number read from the JSON text as its decimal type."""
    schema, path = f"{spec.name}: {spec.sql_type}", prefix.split(".")[1:]
    for name in reversed(path):
        schema = f"{name}: struct<{schema}>"
    value = F.from_json(text, f"struct<{schema}>")
    for name in (*path, spec.name):
        value = value[name]
    return value


def settle(df: DataFrame, parsed: list[str] | None = None) -> DataFrame:
    """Return ``df`` with its ``parsed`` columns (all by default) computed once, behind a plan barrier.

    The optimizer pushes filters down through projections by substituting
    column definitions, which would copy a costly parse into every predicate
    that reads its result.  Passing the parsed columns through a one-row
    ``inline`` generator keeps filters on them above the parse, so each body is
    parsed once.  The other columns stay beside it: they can still be pruned, and
    filters on them reach the scan.
    """
    parsed = df.columns if parsed is None else parsed
    others = [c for c in df.columns if c not in parsed]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in parsed]))))
