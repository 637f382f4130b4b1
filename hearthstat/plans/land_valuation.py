"""Jobs that impute land prices and validate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import imputation, land_prices
from hearthstat.measures import land
from hearthstat.plans.study import Study
from hearthstat.runtime import materialize


def land_parcel_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each parcel's size, price per acre, cleaned categories, location and outlier flag.

    Returns one row per owned parcel. Self-reported valuations are noisy, and all land pricing
    starts from this table.
    """
    return Study(spark, data_dir).screened_parcels


def land_price_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the median price per acre for each cell of comparable parcels and each location.

    Covers only the waves in which owners reported values.
    """
    return Study(spark, data_dir, output_dir).land_prices


def parcel_price_forward_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute parcel prices from cell medians, falling back to forward fill, then location medians.

    Returns one row per non-outlier parcel. The forward fill runs within progressively coarser
    groups, so the result depends on input row order.
    """
    priced = Study(spark, data_dir, output_dir).priced_parcels
    return priced.select("row_id", "wave", "hh", "land_size", "price_hat", "origin")


def parcel_price_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute parcel prices from base-wave medians of progressively coarser groups.

    Returns one row per parcel from the base wave onward, with the grouping level that supplied its
    price and the donor count at that level. The result is independent of row order.
    """
    study = Study(spark, data_dir, output_dir)
    parcels = land.select_parcels_to_price(study.screened_parcels)
    priced = land.impute_prices_by_median(
        parcels.filter(f"price_wave = {land_prices.BASE_WAVE}"), study.land_group_prices
    )
    return priced.selectExpr(
        "row_id", "wave", "price_hat", "fill_step + 1 AS fill_level", "donors"
    )


def land_value_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write household land values and the count of unpriced parcels after each imputation step.

    Returns one row per wave and landowning household. Land is a large share of rural wealth, but
    only the first two waves collected its value.
    """
    return Study(spark, data_dir, output_dir).build("land_values", "land_fill_report")[
        0
    ]


def land_imputation_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare imputed and reported prices and values, in sample and out of sample.

    Returns one row per trial and measure. The out-of-sample trial indicates how reliable the
    imputation is for later waves.
    """
    study = Study(spark, data_dir, output_dir)
    return land_prices.validate_imputation(study.screened_parcels, study.land_prices)


def hedonic_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 30 hedonic price regressions to select the parcel attributes that define a cell.

    Returns one row per wave and model, with R-squared and adjusted R-squared.
    """
    return land_prices.compare_hedonic_models(Study(spark, data_dir).screened_parcels)


def hedonic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate county and parcel attribute effects on price per acre, with robust standard errors.

    Returns one row per factor level, excluding each factor's reference (lowest) level, plus the
    intercept.
    """
    return land_prices.fit_hedonic_model(Study(spark, data_dir).screened_parcels)


def hedonic_coefficient_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all 30 regressions with robust standard errors to assess coefficient stability.

    Returns one row per wave, model and factor level, excluding each factor's reference (lowest)
    level, plus one row per intercept.
    """
    return land_prices.fit_hedonic_grid(Study(spark, data_dir).screened_parcels)


def land_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices per acre, and save the model and its test error alongside a baseline's.

    Returns one row per owned parcel outside the base wave. Unlike a cell median, the model also
    uses parcels that match on only some attributes.
    """
    study = Study(spark, data_dir, output_dir)
    parcels = study.screened_parcels
    model_path = study.store.claim("land_price_model")
    predictions = materialize(imputation.predict_land_prices(parcels, model_path))
    study.store.write(
        "land_price_errors", imputation.land_price_errors(predictions, parcels)
    )
    return predictions.select("row_id", "wave", "price_hat")
