"""Jobs that describe the distributions in the companion panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import decomposition, inequality, samples, sketches
from hearthstat.measures.assembly import TOTALS
from hearthstat.measures.panels import deduplicate_panel
from hearthstat.operators import statistics
from hearthstat.operators.relational import drop_non_unique_keys
from hearthstat.plans.panel_study import CompanionPanel
from hearthstat.sources.schemas import amount_columns


def inequality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and Gini of consumption, income and wealth by area and wave.

    Always returns 108 rows: three areas (national, rural and urban), six measures, and five waves
    plus their average.
    """
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(
        "urban", "familysize", *TOTALS
    )
    return inequality.inequality_table(panel_df)


def composition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down consumption, income and wealth by component, with household participation in each.

    Returns one row per area, wave and component, with per-household and per-capita values.
    """
    return inequality.composition_table(
        deduplicate_panel(CompanionPanel(spark, data_dir).delivered)
    )


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion, exact percentiles and Gini of each amount by wave.

    Zeros and negative values are included, making this a useful first check on a new wave.
    """
    amounts = amount_columns("companion_panel")
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(*amounts)
    return statistics.distribution_profile(panel_df, amounts, ["wave"])


def district_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by per-capita consumption inequality within each wave.

    Rank 1 is the most unequal district in its wave. Households are not weighted by size.
    """
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(
        "district_code", "ctotal", "familysize"
    )
    return inequality.compute_district_inequality(panel_df)


def quintile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quintile shares of consumption, income and wealth, ranking by each measure in turn.

    Returns one row per wave, ranking and quintile. Under risk sharing, the lowest-income
    households have a much larger share of consumption than of income.
    """
    return decomposition.compute_quintile_shares(
        CompanionPanel(spark, data_dir).narrow_panel(*TOTALS)
    )


def inequality_between_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the Theil index of per-capita consumption into between- and within-area terms.

    Returns one row per wave and geographic level: urban/rural, region and district.
    """
    columns = (*decomposition.GEOGRAPHY_LEVELS, "ctotal", "familysize")
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(*columns)
    return decomposition.decompose_theil_by_geography(panel_df)


def income_source_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the income Gini into contributions from wages, business, crops and livestock.

    Returns one row per wave and source. A source whose concentration coefficient is below the Gini
    reduces inequality.
    """
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(
        *decomposition.INCOME_SOURCES
    )
    return decomposition.decompose_gini_by_income_source(panel_df)


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gini and top-decile share to within 0.005, without sorting.

    Returns one row per wave and total.
    """
    return sketches.approx_gini(CompanionPanel(spark, data_dir).narrow_panel(*TOTALS))


def gini_bootstrap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Ginis with bootstrap standard errors, to distinguish changes from sampling noise.

    Returns one row per wave and total. The errors are deterministic regardless of row order.
    """
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(*TOTALS)
    return inequality.compute_gini_with_bootstrap_se(panel_df)


def quintile_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household quintile transitions between consecutive waves.

    Returns one row per measure, starting wave and quintile pair. The shares for each origin
    quintile sum to 1.
    """
    return samples.compute_quintile_transitions(
        CompanionPanel(spark, data_dir).narrow_panel(*TOTALS)
    )


def long_run_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in consumption, income and wealth from the first two waves to the last two.

    Returns one row per household and total. Using two waves at each end smooths single-year shocks.
    Only households observed in every wave, with no conflicting duplicate records, are included.
    """
    source_df = CompanionPanel(spark, data_dir).delivered.select(
        "hh", "wave", "urban", *TOTALS
    )
    return samples.compute_long_run_growth(
        drop_non_unique_keys(source_df.distinct(), ["hh", "wave"])
    )


def sequential_value_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set outliers in holdings and livestock profit to null, applying the bounds sequentially.

    No rows are dropped; two flag columns mark the affected rows.
    """
    panel_df = CompanionPanel(spark, data_dir).narrow_panel(
        *inequality.HOLDING_COLUMNS, "profit_lvstk"
    )
    return inequality.nullify_outlier_holdings(panel_df)


def trim_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals before and after removing households that are outliers in any wave.

    Returns one row per stage, wave and total, showing how sensitive the results are to trimming.
    """
    return inequality.compute_trim_effect(
        CompanionPanel(spark, data_dir).narrow_panel(*TOTALS)
    )
