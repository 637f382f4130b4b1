"""Row-wise arithmetic with null handling for survey data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from hearthstat.functions.expressions import Scalar, case_when, literal, is_in

# Floating-point sums depend on summation order. Values within this tolerance are treated as equal,
# so that threshold comparisons do not depend on partitioning.
RELATIVE_TOLERANCE = 1e-9


def exceeds(value: str, bound: str) -> str:
    """Build a predicate for `value` > `bound` beyond the tolerance; false if either is null."""
    tolerance = f"{literal(RELATIVE_TOLERANCE)} * greatest(abs({value}), abs({bound}))"
    return f"coalesce(({value}) - ({bound}) > {tolerance}, false)"


def row_sum(*terms: str, zero_as_null: bool = False) -> Column:
    """Sum across columns, treating nulls as 0."""
    total = " + ".join(f"coalesce({term}, 0)" for term in terms)
    return expr(f"nullif({total}, 0)" if zero_as_null else total)


def array_sum(array: str) -> Column:
    """Sum an array's elements, treating null elements and a null array as 0."""
    return expr(
        f"coalesce(aggregate({array}, 0D, (sum, x) -> sum + coalesce(x, 0)), 0)"
    )


def row_mean(*terms: str) -> Column:
    """Return the mean across columns, ignoring nulls."""
    non_null_count = " + ".join(f"int(({term}) IS NOT NULL)" for term in terms)
    return try_divide(row_sum(*terms), expr(non_null_count))


def row_median(*terms: str) -> Column:
    """Return the median across columns, ignoring nulls."""
    values = f"sort_array(array_compact(array({', '.join(terms)})))"
    lower = f"int((size({values}) - 1) / 2)"
    upper = f"int(size({values}) / 2)"
    return expr(f"(get({values}, {lower}) + get({values}, {upper})) / 2")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide, returning null instead of infinity or an error when the denominator is 0."""
    return expr(f"try_divide({numerator}, {denominator})")


def recode(value: str, mapping: Mapping[Scalar, Scalar]) -> Column:
    """Replace codes using `mapping` in a single pass, leaving unmapped values unchanged."""
    return expr(
        case_when(value, {old: literal(new) for old, new in mapping.items()}, value)
    )


def null_if_in(value: str, sentinels: Iterable[Scalar]) -> Column:
    """Replace sentinel values, such as codes for "unknown" or "other", with null."""
    return expr(f"if({is_in(value, sentinels)}, NULL, {value})")


def null_outside(value: str, low: float, high: float) -> Column:
    """Replace values outside the inclusive range [`low`, `high`] with null."""
    is_out_of_range = (
        f"{exceeds(literal(low), value)} OR {exceeds(value, literal(high))}"
    )
    return expr(f"if({is_out_of_range}, NULL, {value})")


def finite(value: str) -> str:
    """Build an expression that replaces infinity and NaN with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"
