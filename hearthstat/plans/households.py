"""Jobs that build the household accounts, the per-wave datasets and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.measures import consumption, income, people
from hearthstat.measures.assembly import COMPONENTS, RESERVES, TOTALS
from hearthstat.plans.study import Study
from hearthstat.sources.tables import read_table


def consumption_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write annual household consumption, home-produced animal products and food prices.

    Returns one row per wave and household, with nominal consumption broken down by basket and by
    source (purchased, home-produced or gift).
    """
    study = Study(spark, data_dir, output_dir)
    return study.build("consumption_account", "animal_produce", "consumer_prices")[0]


def monthly_deflated_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate consumption to constant dollars using the interview-month and wave price indexes.

    Fieldwork lasts about a year, so the two results differ by within-wave inflation.
    """
    study = Study(spark, data_dir)
    account = consumption.consumption_account(study.input("consumption"))
    return consumption.deflate_consumption(
        account, study.input("cover"), study.codebook
    )


def job_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize each job's wage from hourly, daily, weekly or monthly pay.

    Returns two rows per jobs form: the main job and the second job.
    """
    return income.compute_job_wages(read_table(spark, data_dir, "person_records"))


def nonfarm_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each household's annual wage, business and other income.

    Returns one row per wave and household with any of these income sources, in nominal terms.
    """
    return Study(spark, data_dir, output_dir).nonfarm_income


def household_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate illness and days lost per household, in total and for children and adults.

    Returns one row per wave and household with a health form. Illness is one of the shocks that
    households need to insure against.
    """
    return people.compute_household_health(
        people.merge_person_forms(read_table(spark, data_dir, "person_records"))
    )


def household_demographics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write household head characteristics, household size and health measures.

    Returns one row per wave and household whose head has all forms. Only the stored table breaks
    health down by age. Household size is the denominator for per capita amounts.
    """
    return Study(spark, data_dir, output_dir).demographics.drop(
        "ill_children", "ill_adults", "child_ill_days", "adult_ill_days", "stopped_days"
    )


def wealth_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each household's assets, farm wealth and land value, and their liquid portion.

    Returns one row per wave and household that has any of the three.
    """
    return Study(spark, data_dir, output_dir).wealth_account


def wave_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the trimmed components of consumption, income and wealth, in nominal terms.

    Returns one row per remaining wave and household. Trimming the components first prevents a
    single outlier from dominating a total.
    """
    components = Study(spark, data_dir, output_dir).wave_components
    return components.select("wave", "hh", "region", "urban", "cover_rows", *COMPONENTS)


def wave_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the household dataset and a profile of its totals, and return the main columns.

    The dataset is partitioned by wave, with amounts in constant dollars. The stored table also
    includes the components and dummy variables.
    """
    waves, _ = Study(spark, data_dir, output_dir).build(
        "household_waves", "totals_profile"
    )
    return waves.select(
        "wave",
        "hh",
        "region",
        "urban",
        "sex",
        "age",
        "classeduc",
        "familysize",
        "cfood",
        *TOTALS,
        *(f"{name}_cap" for name in TOTALS),
        "lnc",
        "lncfood",
        "lny",
    )


def household_reserves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reserves available to absorb a shock for each household in the wave datasets.

    Amounts are in constant dollars. `months_covered` is the number of months of current consumption
    that liquid wealth would cover.
    """
    waves = Study(spark, data_dir, output_dir).household_waves
    months_covered_expr = "try_divide(12 * liquid_wealth, ctotal) AS months_covered"
    return waves.selectExpr(
        "wave", "hh", *RESERVES, "liquid_wealth", months_covered_expr
    )


def household_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel as Parquet and CSV, along with a report of ID linkage problems.

    Returns the main columns, with one row per linked household and wave. The wave datasets are
    combined by column name, and households observed only once are retained.
    """
    panel, _ = Study(spark, data_dir, output_dir).build(
        "exported_panel", "panel_link_problems"
    )
    return panel.select(
        "hh",
        "wave",
        "source_hh",
        "waves_seen",
        "region",
        "urban",
        "familysize",
        "cfood",
        *TOTALS,
        "lnc",
        "lncfood",
        "lny",
    )
