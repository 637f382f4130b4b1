"""Lookups built from the manually maintained code lists.

The lists are incomplete and may have duplicate keys with conflicting values; the earliest entry
takes precedence. The codebook does not grow with the data, so tables derived from it stay under
Spark's auto-broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthstat.functions.expressions import all_not_null, literal, alias_columns
from hearthstat.operators.relational import keep_first


def get_codebook_entries(codebook: DataFrame, kind: str) -> DataFrame:
    """Return all codebook entries of the given `kind`."""
    return codebook.filter(f"kind = {literal(kind)}")


def build_code_lookup(
    codebook: DataFrame,
    kind: str,
    keys: Mapping[str, str],
    order: str = "row_id",
    /,
    **values: str,
) -> DataFrame:
    """Build a lookup deduplicated by key. `keys` and `values` map aliases to codebook columns."""
    entries = get_codebook_entries(codebook, kind).select(
        *alias_columns(**keys, **values, _order=order)
    )
    return keep_first(entries.filter(all_not_null(keys)), list(keys), "_order").drop(
        "_order"
    )
