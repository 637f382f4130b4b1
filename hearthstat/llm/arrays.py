"""Row-level array expressions, all subquadratic in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    collect_list,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS = "array<struct<start: int, end: int>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in a logarithmic number of passes over the array."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(steps, values, add_shifted)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(start: str, end: str) -> Column:
    """Aggregate a document's spans into a sorted array, merging overlapping or adjacent ones."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(starts, lambda x, i: (i == 0) | (x > get(ends, i - 1)))
        last_index = size(ends) - 1
        merged_ends = F.filter(
            ends, lambda x, i: (i == last_index) | (x < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts, ends = (sort_array(collect_list(name)) for name in (start, end))
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge)


def spans_or_empty(spans: str) -> Column:
    """Return `spans`, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in [0, `length`) not covered by sorted, disjoint spans. Gaps may be empty."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, span)


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return total(transform(spans, lambda x: x["end"] - x["start"])).cast("long")
