"""Table rules applied to incoming rows: declared types, checks and keys.

Every rule splits its input into ``(ok, rejects)``; a reject carries the first
rule it broke as ``reason``, where a database would abort the statement.
Accepted plus rejected rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.text import (
    PLAIN_DECIMAL,
    date_from_text,
    decimal_from_text,
    fit_length,
    int_from_text,
    strip_ws,
)
from cardflow.functions.json import settle
from cardflow.operators.split import first_failure, split


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: ``kind`` is varchar, date, decimal, int or bigint."""

    name: str
    kind: str
    length: int | None = None
    precision: int = 10
    scale: int = 2


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns, named checks and primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    checks: tuple[tuple[str, Callable[[], Column]], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def convert(c: Column, spec: ColumnSpec) -> tuple[Column, Column]:
    """``(ok, value)`` of one incoming value under its declared type.

    Text bound for a number or a date is read with surrounding white space
    ignored; NULL passes every rule.
    """
    if spec.kind == "varchar":
        return fit_length(c, spec.length)
    text = strip_ws(c.cast("string"))
    if spec.kind == "date":
        value = date_from_text(text)
    elif spec.kind == "decimal":
        value = decimal_from_text(text, f"decimal({spec.precision},{spec.scale})", PLAIN_DECIMAL)
    elif spec.kind in ("int", "bigint"):
        value = int_from_text(text, spec.kind)
    else:
        raise ValueError(f"unknown column kind {spec.kind!r}")
    return c.isNull() | value.isNotNull(), value


def typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows converted to the declared types with ``reason`` for the first failure.

    Converted values are NULL on rejected rows; columns not in the spec pass
    through unchanged.
    """
    rules, values = [], {}
    for col_spec in spec.columns:
        if col_spec.name not in df.columns:
            continue
        ok, value = convert(F.col(col_spec.name), col_spec)
        rules.append((f"{col_spec.name}: does not fit {col_spec.kind}", ok))
        values[col_spec.name] = value
    reason = first_failure(rules)
    staged = df.select(
        *[c for c in df.columns if c not in values],
        *[v.alias(f"_t_{n}") for n, v in values.items()],
        reason.alias("reason"),
    )
    return settle(
        staged.select(
            *[c for c in df.columns if c not in values],
            *[F.when(F.col("reason").isNull(), F.col(f"_t_{n}")).alias(n) for n in values],
            "reason",
        ).select(*df.columns, "reason")
    )


def enforce_types(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)`` under the declared column types of ``spec``."""
    return split(typed_rows(df, spec))


def check_passes(predicate: Column) -> Column:
    """A CHECK passes unless its predicate is false: NULL passes."""
    return F.coalesce(predicate, F.lit(True))


def enforce_check(df: DataFrame, name: str, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)`` under the named CHECK; the reason is the check's name."""
    return split(df.withColumn("reason", F.when(~check_passes(predicate), F.lit(name))))


def first_of_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Add ``kept``: the key is non-null and this row is the first of its key.

    The first position per key is found with a partial aggregation and joined
    back, so a key holding a large share of the rows is combined map side and
    the join is left to adaptive execution's skew handling rather than one
    window task.  ``order_by`` must be unique within a key.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.filter(has_key)
    first = keyed.groupBy(*keys).agg(F.min(order_by).alias("_first"))
    flagged = df.join(first, keys, "left")
    return flagged.withColumn(
        "kept", F.coalesce(has_key & (F.col(order_by) == F.col("_first")), F.lit(False))
    ).drop("_first")


def enforce_primary_key(df: DataFrame, keys: list[str], order_by: str) -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)``: rows with a NULL key part or a repeated key are rejects."""
    flagged = first_of_key(df, keys, order_by)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    reason = F.when(~has_key, F.lit("null key")).when(~F.col("kept"), F.lit("duplicate key"))
    return split(flagged.withColumn("reason", reason).drop("kept"))
