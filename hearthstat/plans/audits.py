"""Data quality jobs that check the survey modules before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import quality, sketches
from hearthstat.plans.study import Study
from hearthstat.runtime import materialize
from hearthstat.sources.schemas import MODULES
from hearthstat.sources.tables import read_table


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unknown, zero and negative values for each consumption and harvest amount.

    Returns one row per table, wave and column. A jump between waves usually means that a survey
    question changed.
    """
    study = Study(spark, data_dir)
    return quality.profile_missing_amounts(
        study.input("consumption"), study.input("harvest")
    )


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interviews and households by location and month to identify low sample coverage.

    Returns one row per wave, breakdown and cell.
    """
    return quality.compute_sample_coverage(read_table(spark, data_dir, "cover"))


def module_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each module's join to the cover for row loss and fan-out, and write the affected IDs.

    Returns one row per module and wave, with zero counts where there are no issues.
    """
    study = Study(spark, data_dir, output_dir)
    modules = {name: study.input(name) for name in MODULES if name != "cover"}
    counts_df = materialize(
        quality.count_rows_per_household(study.input("cover"), modules)
    )
    problems_df = quality.find_orphan_and_ambiguous_households(counts_df, list(modules))
    study.store.write("module_link_problems", problems_df)
    return quality.audit_cover_joins(counts_df, list(modules))


def harvest_balance_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each season's harvest totals against the sums of their reported uses.

    Returns one row per wave and season. Large discrepancies suggest a misread unit or question.
    """
    return quality.reconcile_harvest_totals(
        Study(spark, data_dir, output_dir).harvest_kg
    )


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trimming bounds for item spending in a single pass over the largest module.

    Returns six quantiles per wave and basket, each with a rank error of at most 0.02%.
    """
    return sketches.approx_trim_bounds(read_table(spark, data_dir, "consumption"))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct households that consume each item.

    Returns one row per basket, item and wave, plus a rollup over all waves. Line counts are exact.
    """
    return sketches.approx_item_reach(read_table(spark, data_dir, "consumption"))
