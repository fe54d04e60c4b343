"""Splitting a classified frame into accepted rows and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is false, NULL when all hold."""
    expr = None
    for name, ok in rules:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def split(df: DataFrame, reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(ok, rejects)``: rows without a reason, and rows with one."""
    ok = df.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejects = df.filter(F.col(reason_col).isNotNull())
    return ok, rejects
