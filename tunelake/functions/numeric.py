"""Null/NaN-aware numeric expressions and exact rounding rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor (for floating columns) NaN."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if is_floating(df, name) else c.isNotNull()


def missing(df: DataFrame, name: str) -> Column:
    return ~present(df, name)


def nan_to_null(col) -> Column:
    """NaN becomes null, so that aggregates skip it like a null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def round_half_away(col) -> Column:
    """Nearest integer, halves away from zero; null or NaN gives null.

    Spark rounds doubles through their shortest decimal form with HALF_UP,
    which is away from zero for both signs.
    """
    c = _c(col)
    return F.when(c.isNotNull() & ~F.isnan(c), F.round(c, 0).cast("int"))


def ratio_round2(num, den) -> Column:
    """num / den rounded to 2 decimals, halves up, for integer num >= 0, den > 0.

    Computed in integers so the tie rule holds exactly in any engine.
    """
    n, d = _c(num).cast("long"), _c(den).cast("long")
    return F.floor((n * 200 + d) / (d * 2)).cast("double") / 100.0
