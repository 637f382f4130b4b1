"""Jobs that resolve locations, household IDs, crop names and units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.expressions import literal
from hearthstat.measures import crops, geography, panels
from hearthstat.operators.relational import union_by_name
from hearthstat.plans.study import Study
from hearthstat.sources.tables import read_table


def household_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve district, county and region from each household's first cover row and the codebook.

    Returns one row per wave and household, excluding households in unlisted districts. These
    locations are the join keys for local price lookups.
    """
    study = Study(spark, data_dir)
    return geography.resolve_geography(study.input("cover"), study.codebook)


def household_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each household to a numeric ID that is stable across waves and ID format changes.

    Returns one row per wave and household, with the linkage method. Both panels are keyed by this
    ID.
    """
    return panels.build_id_crosswalk(read_table(spark, data_dir, "cover")).drop(
        "first_row"
    )


def subcounty_lookup_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subcounty-to-county lookup used for waves that did not collect the county.

    Returns one row per upper-cased subcounty name, with the evidence for its county and the later
    cover sheets that depend on it.
    """
    return Study(spark, data_dir, output_dir).subcounty_lookup


def crop_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each crop alias chain to its final name, leaving cycles unresolved.

    Returns one row per alias, so maintainers can find cycles and entries shadowed by an earlier
    one.
    """
    study = Study(spark, data_dir)
    return crops.build_alias_report(study.crop_aliases, study.codebook)


def clean_crop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical crop name for every planting and harvest record.

    Prices and unit weights are aggregated by crop, so a misspelt name would otherwise form a
    separate group with too few observations.
    """
    study = Study(spark, data_dir)
    tables = {"planting": study.named_planting, "harvest": study.named_harvest}
    return union_by_name(
        records.selectExpr(
            f"{literal(name)} AS table_name", "row_id", "title_name", "crop"
        )
        for name, records in tables.items()
    )


def crop_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest listed crop name for each unmapped spelling.

    Returns one row per spelling with its record count, for review before it is added to the
    codebook.
    """
    codebook = read_table(spark, data_dir, "codebook")
    return crops.suggest_aliases(clean_crop_names(spark, data_dir), codebook)


def reported_unit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return farmer-reported kilogram conversion factors by local unit, crop and wave.

    Individual reports are often wrong, so each factor is the mean of the seasonal medians.
    """
    return Study(spark, data_dir).reported_factors


def unit_factor_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reconciled kilogram conversion factors and each unit's fallback factor.

    Returns one row per usable unit, crop and wave. These factors are used to convert all harvest
    and food quantities.
    """
    return Study(spark, data_dir, output_dir).build("unit_factors", "unit_fallbacks")[0]


def unit_fallback_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fallback conversion factors for foods with no item-specific factor.

    Returns one row per listed unit, with the source of its factor.
    """
    return Study(spark, data_dir, output_dir).unit_fallbacks


def food_in_kg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each food record to kilograms and compute the price paid per kilogram.

    Records whose unit has no conversion factor are retained with nulls.
    """
    return Study(spark, data_dir, output_dir).food_kg


def harvest_in_kg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each harvest and its uses to kilograms, capping each use at the total.

    Returns one row per harvest record. `total2_kg`, the sum of the uses, is an alternative measure
    of the total.
    """
    return Study(spark, data_dir, output_dir).harvest_kg.drop("sell_units")
