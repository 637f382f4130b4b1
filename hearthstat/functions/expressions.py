"""Helpers for defining columns as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str
Scalar = str | int | float | bool | None


def to_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Return columns for `select` or `agg`, each aliased to its keyword."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns(
        {name: to_column(value) for name, value in expressions.items()}
    )


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build a null-safe IN predicate. It is never null, so its negation keeps null values."""
    in_list = ", ".join(map(literal, values))
    return (
        f"({expression} IS NOT NULL AND {expression} IN ({in_list}))"
        if in_list
        else "false"
    )


def all_not_null(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when all expressions are non-null."""
    return (
        "("
        + (" AND ".join(f"({expr}) IS NOT NULL" for expr in expressions) or "true")
        + ")"
    )


def case_when(
    selector: str, cases: Mapping[Scalar, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps values of `selector` to the expressions in `cases`."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in cases.items()
    )
    return f"(CASE {selector} {branches} ELSE {otherwise} END)" if cases else otherwise


def first_non_null(expressions: Iterable[str]) -> str:
    """Build an expression that returns the first non-null value."""
    return f"coalesce({', '.join(expressions)})"


def label_of_first_non_null(
    labels: Mapping[str, Scalar], otherwise: Scalar = None
) -> str:
    """Build a CASE expression that returns the label of the first non-null expression."""
    branches = (
        f"WHEN {expr} IS NOT NULL THEN {literal(label)}"
        for expr, label in labels.items()
    )
    return f"(CASE {' '.join(branches)} ELSE {literal(otherwise)} END)"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def explode_cases(
    output_cols: Sequence[str], cases: Mapping[Scalar, str | Sequence[str]]
) -> Column:
    """Build a `stack` generator that repeats each input row once per entry in `cases`.

    The first of `output_cols` holds the entry's key and the rest hold its expressions. This lets
    samples, models and geographic levels be processed as grouping keys instead of in loops.
    """
    stack_args = []
    for label, values in cases.items():
        stack_args += [
            literal(label),
            *([values] if isinstance(values, str) else values),
        ]
    return F.expr(
        f"stack({len(cases)}, {', '.join(stack_args)}) AS ({', '.join(output_cols)})"
    )
