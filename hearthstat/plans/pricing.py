"""Jobs that compute median prices and use them to value harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import farming, price_levels, sketches
from hearthstat.measures import prices
from hearthstat.measures.units import HARVEST_QUANTITIES
from hearthstat.plans.study import Study


def consumer_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the median price per kilogram of each food item, from county to national level.

    Returns one row per wave, item and location. These prices are used to value production for own
    consumption.
    """
    return Study(spark, data_dir, output_dir).consumer_prices


def approx_consumer_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate `consumer_prices` with quantile sketches in a single pass over the food records.

    Counts are exact; prices may have a rank error of 0.2% of the cell's observation count.
    """
    food, geography = Study(spark, data_dir, output_dir).build("food_kg", "geography")
    return sketches.approx_consumer_prices(
        prices.get_food_prices_with_geography(food, geography)
    )


def food_price_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the national food basket's cost by region, district and county (national = 1).

    Returns one row per wave and location. The accounts are deflated by a single national index, and
    this shows where that overstates or understates purchasing power.
    """
    study = Study(spark, data_dir, output_dir)
    budget_shares = price_levels.compute_food_budget_shares(study.input("consumption"))
    return price_levels.compute_food_price_index(study.consumer_prices, budget_shares)


def producer_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the median sale price per kilogram by crop and season, at all four geographic levels.

    Medians that can only be unit errors are set to null, so lookups fall back to a coarser level.
    """
    return Study(spark, data_dir, output_dir).producer_prices


def crop_price_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write consumer and producer prices, filling gaps from each other, donor crops and patches.

    Returns one row per wave, season, crop and location that has a price after imputation.
    """
    return Study(spark, data_dir, output_dir).crop_prices


def harvest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each harvest record's eight prices and the finest geographic level with a price.

    Missing prices fall back to the next coarser level.
    """
    priced = Study(spark, data_dir, output_dir).priced_harvest
    return priced.select("row_id", *prices.PRICE_BASES, "finest_level")


def harvest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the value of each harvest and each of its uses under all eight price bases.

    Returns one row per harvest record and basis, in nominal terms. Most of a harvest is never sold,
    so its valuation depends on these prices.
    """
    valued = prices.value_harvest(Study(spark, data_dir, output_dir).priced_harvest)
    value_columns = [
        f"{name}_value" for name in (*HARVEST_QUANTITIES, "total2", "total3")
    ]
    return valued.select("row_id", "basis", *value_columns, "revenue")


def price_basis_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the sensitivity of household crop revenue to price type and geographic level.

    Returns one row per wave and basis, summarizing household revenue in constant dollars.
    """
    valued = prices.value_harvest(Study(spark, data_dir, output_dir).priced_harvest)
    return farming.compute_price_basis_sensitivity(valued)


def crop_profit_by_price_basis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each household's crop revenue and profit under all eight price bases.

    Returns one row per wave, harvesting household and basis, in nominal terms.
    """
    priced, income = Study(spark, data_dir, output_dir).build(
        "priced_harvest", "farm_income"
    )
    return farming.compute_profit_by_price_basis(prices.value_harvest(priced), income)


def livestock_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the median purchase and sale price per animal for each species.

    Returns one row per wave and species. Herds are valued at the sale price.
    """
    return Study(spark, data_dir, output_dir).livestock_prices
