"""Convert nominal amounts to constant dollars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.measures.codebook import build_code_lookup
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import join_lookup
from hearthstat.operators.variables import divide
from hearthstat.rules import STANDARD, Rules


def deflate(
    df: DataFrame, columns: Sequence[str], rules: Rules = STANDARD
) -> DataFrame:
    """Convert nominal local currency to constant dollars using each wave's price index."""
    return divide(df, columns, rules.deflator)


def with_month_index(
    households: DataFrame, cover: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Add `month_index`, the price index for the month of each household's first interview."""
    visits = cover.selectExpr(
        "row_id", *HOUSEHOLD_KEYS, "visit_year * 100L + visit_month AS month"
    )
    cpi_lookup = build_code_lookup(
        codebook, "cpi", {"month": "bigint(code)"}, month_index="amount"
    )
    household_cpi = join_lookup(
        keep_first(visits, HOUSEHOLD_KEYS), cpi_lookup, ["month"]
    )
    return households.join(
        household_cpi.select(*HOUSEHOLD_KEYS, "month_index"), HOUSEHOLD_KEYS, "left"
    )
