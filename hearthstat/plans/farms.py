"""Jobs that compute farm inputs, output and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import farming
from hearthstat.measures import farm
from hearthstat.plans.study import Study
from hearthstat.sources.tables import read_table


def plot_input_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plot's labour days and its fertiliser and pesticide value at median prices.

    Valuing quantities used rather than purchased also captures home-made and left-over inputs.
    """
    return Study(spark, data_dir).plot_inputs


def crop_input_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each plot's area, inputs and labour across the crops planted on it.

    Returns one row per planting record. Inputs are reported per plot and harvests per crop, so this
    brings them to the same grain.
    """
    return Study(spark, data_dir).allocated_inputs


def household_crop_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's cropped area and six crop costs, with outlier costs set to null.

    Returns one row per wave and harvesting household, in current prices.
    """
    return Study(spark, data_dir).household_inputs


def land_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's rent received as an owner and net rent as a tenant.

    Returns one row per wave and household with parcels. Amounts are annual, in current prices.
    """
    return farm.compute_land_rents(read_table(spark, data_dir, "parcels"))


def livestock_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each household's annual livestock revenue, cost and profit, and its herd value.

    Returns one row per wave and household that reports livestock, livestock products, livestock
    costs or extension advice.
    """
    return Study(spark, data_dir, output_dir).livestock_account


def farm_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each household's farm income and farm wealth, and the prices used to value them.

    Returns one row per wave and household with a harvest, livestock or tools. Amounts are annual,
    in current prices. Crop revenue includes output retained by the household.
    """
    study = Study(spark, data_dir, output_dir)
    is_resumed = study.store.has("farm_income")
    income_df, wealth_df = study.build("farm_income", "farm_wealth")
    # A fresh run already has the full account; a resumed run rebuilds it from the two stored tables.
    account_df = (
        income_df.join(wealth_df, ["wave", "hh"]) if is_resumed else study.farm_account
    )
    return account_df.drop("stored_crops")


def plot_crop_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each harvest's output, area, intermediate inputs and labour, plus a trimming report.

    Amounts are in constant dollars. Households with an outlier total are removed. The job fails if
    join fan-out has duplicated harvest records.
    """
    return Study(spark, data_dir, output_dir).build(
        "plot_crop_table", "plot_crop_trim_report"
    )[0]


def plot_crop_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plot-crop panel with linked IDs, yields and log values, plus counts per crop.

    All waves are read together from the stored plot-crop table, with columns matched by name.
    Non-crop records such as fallow and pasture are dropped.
    """
    return Study(spark, data_dir, output_dir).build(
        "plot_crop_panel", "plot_crop_counts"
    )[0]


def crop_production_functions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each crop's output elasticities for land, labour and intermediate inputs.

    Returns one row per crop: a Cobb-Douglas fit pooled over all waves and seasons, with robust
    standard errors.
    """
    return farming.fit_production_functions(
        Study(spark, data_dir, output_dir).plot_crop_panel
    )


def crop_yields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each crop's yield per acre by season.

    Returns one row per crop and period, using only records with both a harvest weight and an area.
    """
    return farming.summarize_crop_yields(
        Study(spark, data_dir, output_dir).plot_crop_panel
    )


def farm_size_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the long-run distribution of farm output, land, intermediate inputs and labour.

    Returns one row per measure, with exact percentiles and the Gini.
    """
    return farming.summarize_farm_sizes(
        Study(spark, data_dir, output_dir).plot_crop_panel
    )


def crop_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harvest records and growers per crop, ranked within each wave and region.

    Shows which crops have enough records to be priced and modelled individually.
    """
    return farming.compute_crop_frequency(
        *Study(spark, data_dir).build("named_harvest", "geography")
    )


def harvest_disposition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down each household's harvest by use, to distinguish subsistence from market farms.

    Returns one row per wave and household. Shares are of the reported total and may not sum to 1.
    """
    return farming.compute_harvest_disposition(
        Study(spark, data_dir, output_dir).harvest_kg
    )


def farm_output_by_wave(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each linked household's harvest by wave.

    A null means there is no harvest record for that wave, so the table also shows entry into and
    exit from farming.
    """
    study = Study(spark, data_dir, output_dir)
    return farming.pivot_farm_output_by_wave(*study.build("harvest_kg", "crosswalk"))


def hired_labor_day_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median daily wage of hired farm labour in constant dollars.

    Returns one row per wave plus an overall row. The wage is a shadow price for family labour.
    """
    return farming.compute_median_daily_wage(read_table(spark, data_dir, "plot_inputs"))
