"""Arithmetic and literals that behave the same with and without ANSI mode."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def value_or_null(condition: Column, value: Column | str) -> Column:
    """Return the expression or named column where the condition is true, otherwise null."""
    return F.when(condition, F.col(value) if isinstance(value, str) else value)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def variance(value: Column) -> Column:
    """Return the population variance, forced to 0 for constant input to avoid rounding error."""
    return F.var_pop(value) * (F.min(value) < F.max(value)).cast("double")


def to_fixed_point(value: Column | str) -> Column:
    """Cast an amount below 1e20 to ``decimal(38, 18)`` to avoid floating-point drift in sums."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38, 18)")


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def log_loss(probability: Column, label: Column, eps: float = 1e-15) -> Column:
    """Return the binary negative log-likelihood, clipping the probability to [eps, 1 - eps]."""
    clipped = clip(probability, eps, 1.0 - eps)
    return -F.log(F.when(label == 1, clipped).otherwise(1.0 - clipped))


def clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def typed_literal(value: list | tuple | dict, data_type: DataType | str) -> Column:
    """Build a typed array or map literal, possibly nested or empty, that Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def sql_text(value: str) -> str:
    """Render a string as a SQL literal, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def double_array_expr(expressions: Iterable[str]) -> Column:
    """Build an array of doubles from SQL in a single parse rather than column by column."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array of finite doubles for arguments that Spark requires to be literals."""
    return F.expr(f"array({', '.join(map(sql_double, values))})")
