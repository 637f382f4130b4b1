"""Data quality checks on raw survey data: missing values, coverage and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total
from hearthstat.functions.expressions import (
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.units import UNKNOWN_SENTINEL
from hearthstat.operators.relational import complete_grid, union_by_name
from hearthstat.operators.statistics import compare_pairs, summarize_missing_values
from hearthstat.rules import STANDARD, Rules
from hearthstat.sources.schemas import amount_columns

COVERAGE_DIMENSIONS = {
    "district": "string(district_code)",
    "county": "county",
    "subcounty": "upper(subcounty)",
    "parish": "parish",
    "month": "string(visit_year) || '-' || string(visit_month)",
}


def profile_missing_amounts(consumption: DataFrame, harvest: DataFrame) -> DataFrame:
    """Profile missing, unknown, zero and negative amounts in the consumption and harvest tables."""
    tables = {
        "consumption": (consumption, []),
        "harvest": (harvest, [UNKNOWN_SENTINEL]),
    }
    return union_by_name(
        summarize_missing_values(
            df, amount_columns(name), ["wave"], sentinels
        ).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, (df, sentinels) in tables.items()
    )


def compute_sample_coverage(cover: DataFrame) -> DataFrame:
    """Count interviews and households per wave by district, county, subcounty, parish and month."""
    cells = cover.select(
        *HOUSEHOLD_KEYS,
        "urban",
        explode_cases(["breakdown", "cell"], COVERAGE_DIMENSIONS),
    )
    count_exprs = alias_columns(
        interviews="count(*)",
        households="count(DISTINCT hh)",
        urban_known="count(urban)",
    )
    return (
        cells.filter("cell <> ''")
        .groupBy("wave", "breakdown", "cell")
        .agg(*count_exprs)
    )


def count_rows_per_household(
    cover: DataFrame, modules: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per household in the cover table and each module, using a single shuffle."""
    tables = {"cover": cover, **modules}
    tagged = union_by_name(
        df.selectExpr(*HOUSEHOLD_KEYS, f"{source_id} AS source")
        for source_id, df in enumerate(tables.values())
    )
    count_exprs = {
        name: f"count_if(source = {source_id})" for source_id, name in enumerate(tables)
    }
    return tagged.groupBy(*HOUSEHOLD_KEYS).agg(*alias_columns(**count_exprs))


def _unpivot_module_counts(row_counts: DataFrame, modules: Sequence[str]) -> DataFrame:
    unpivot_expr = explode_cases(
        ["table_name", "row_count"], dict(zip(modules, modules))
    )
    return row_counts.select(
        *HOUSEHOLD_KEYS, *alias_columns(cover_rows="cover"), unpivot_expr
    )


def audit_cover_joins(
    row_counts: DataFrame, modules: Sequence[str], rules: Rules = STANDARD
) -> DataFrame:
    """Audit each module's join keys against the cover table, per wave.

    Orphan households have no cover row and would be dropped by an inner join. Ambiguous households
    have several cover rows and would fan out. Absent households are in the cover table but not in
    the module.
    """
    agg_exprs = {
        "row_count": total("row_count"),
        "households": "count_if(row_count > 0)",
    }
    for issue, condition in {
        "orphan": "cover_rows = 0",
        "ambiguous": "cover_rows > 1",
    }.items():
        agg_exprs[f"{issue}_households"] = f"count_if(row_count > 0 AND {condition})"
        agg_exprs[f"{issue}_rows"] = total("row_count", condition)
    agg_exprs["absent_households"] = "count_if(row_count = 0 AND cover_rows > 0)"
    audit = (
        _unpivot_module_counts(row_counts, modules)
        .groupBy("table_name", "wave")
        .agg(*alias_columns(**agg_exprs))
    )
    return complete_grid(
        audit, {"table_name": modules, "wave": rules.years}, counts=list(agg_exprs)
    )


def find_orphan_and_ambiguous_households(
    row_counts: DataFrame, modules: Sequence[str]
) -> DataFrame:
    """Return the households that `audit_cover_joins` counts as orphan or ambiguous."""
    violations = _unpivot_module_counts(row_counts, modules).filter(
        "row_count > 0 AND cover_rows <> 1"
    )
    return with_columns(violations, problem="if(cover_rows = 0, 'orphan', 'ambiguous')")


def reconcile_harvest_totals(
    harvest_kg: DataFrame, tolerance_kg: float = 1e-6
) -> DataFrame:
    """Reconcile reported harvest totals with the sum of their uses, per wave and season."""
    comparison = compare_pairs(
        harvest_kg,
        {"total": "total_kg", "uses": "total2_kg"},
        ["wave", "season"],
        row_count="count(*)",
        uses_exceed=f"count_if(total2_kg - total_kg > {literal(tolerance_kg)})",
    )
    return comparison.selectExpr(
        "wave", "season", "row_count", "* EXCEPT (wave, season, row_count)"
    )
