"""Jobs that prepare the companion panel and run risk-sharing (consumption insurance) tests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import imputation, insurance, samples
from hearthstat.measures.assembly import LOG_COLUMNS, TOTALS
from hearthstat.measures.panels import deduplicate_panel
from hearthstat.plans.panel_study import CompanionPanel
from hearthstat.rules import STANDARD


def panel_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entry, gaps and attrition by counting households per combination of observed waves.

    Shows how much of the panel a balanced design excludes.
    """
    return samples.build_balance_report(CompanionPanel(spark, data_dir).delivered)


def panel_attrition_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether households missing from the next wave differ from those that remain.

    Returns one row per wave and term, excluding the last wave. A significant coefficient on
    consumption, income or wealth suggests selection bias in the balanced design.
    """
    return insurance.fit_attrition_model(CompanionPanel(spark, data_dir).variables)


def location_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the panel that stay rural, stay urban or migrate.

    Returns one row per design and class. Migrants are excluded from the rural and urban samples.
    """
    return samples.compute_location_shares(
        deduplicate_panel(CompanionPanel(spark, data_dir).delivered)
    )


def panel_model_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita amounts, shifted logs, age squared, and dummies for sex and region.

    Returns one row per household and wave, deduplicated by keeping the first delivered row.
    """
    return CompanionPanel(spark, data_dir).variables.select(
        "hh",
        "wave",
        *(f"{name}_cap" for name in TOTALS),
        *LOG_COLUMNS,
        "age_sq",
        "female",
        "region2",
        "region3",
        "region4",
    )


def risk_sharing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the estimation samples, with regional mean consumption and differences between waves.

    Returns one row per design, subsample, household and wave with both consumption and income.
    """
    sample = samples.build_estimation_sample(CompanionPanel(spark, data_dir).variables)
    return sample.select(
        *samples.SAMPLE_KEYS,
        "hh",
        "wave",
        *samples.LEVEL_COLUMNS,
        *samples.DIFF_COLUMNS,
    )


def permanent_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's long-run consumption, income and wealth quintiles in each sample.

    Ranking by the mean across waves keeps a transitory shock from moving a household between
    quintiles.
    """
    return samples.get_household_quintiles(
        CompanionPanel(spark, data_dir).ranked_sample
    )


def quintile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the consumption, income and wealth quintile rankings.

    Returns nine rows per sample, one for each ordered pair of rankings.
    """
    return samples.compute_quintile_correlations(
        CompanionPanel(spark, data_dir).ranked_sample
    )


def risk_sharing_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the income coefficients and sample sizes for all 360 risk-sharing tests.

    Returns one row per model, subsample, ranking and quintile. A coefficient of 0 indicates full
    insurance. Estimates are null for groups with too few observations.
    """
    study = CompanionPanel(spark, data_dir, output_dir)
    return study.build("insurance_coefficients", "sample_sizes")[0]


def risk_sharing_early_waves(
    spark: SparkSession, data_dir: str, last: int = 2011
) -> DataFrame:
    """Run the 360 risk-sharing tests on waves up to and including `last`.

    The early waves are one year apart and share an ID format. A balanced design over fewer waves
    retains more households, so this shows how attrition affects the results.
    """
    rules = replace(
        STANDARD, waves=tuple(wave for wave in STANDARD.waves if wave.year <= last)
    )
    variables = CompanionPanel(spark, data_dir, rules=rules, last_wave=last).variables
    return insurance.run_risk_sharing_tests(variables, rules)


def risk_sharing_on_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 360 risk-sharing tests on log variables with household controls partialled out.

    This avoids treating ageing or a birth as a shock. Rows with a missing control have no residual
    and are excluded.
    """
    variables = CompanionPanel(spark, data_dir).variables
    return insurance.run_risk_sharing_tests(insurance.partial_out_controls(variables))


def risk_sharing_with_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled risk-sharing model with household controls and robust standard errors.

    Always returns 495 rows: all 11 coefficients for each subsample, ranking and quintile of the
    balanced design.
    """
    study = CompanionPanel(spark, data_dir)
    return insurance.fit_risk_sharing_with_controls(
        study.ranked_sample, study.variables
    )


def risk_sharing_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of consumption to income in each district.

    Returns one row per district, from a model with household fixed effects and standard errors
    clustered by household.
    """
    study = CompanionPanel(spark, data_dir)
    sample = samples.build_estimation_sample(study.variables)
    return insurance.fit_risk_sharing_by_district(sample, study.panel)


def risk_sharing_two_way_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the risk-sharing model with household and district-by-wave fixed effects.

    Returns two rows, for total and food consumption; the stored table also includes convergence
    diagnostics. The fixed effects absorb district-wide shocks, leaving only idiosyncratic shocks.
    """
    study = CompanionPanel(spark, data_dir, output_dir)
    estimates = study.store.write(
        "two_way_effects", insurance.fit_risk_sharing_two_way(study.variables)
    )
    return estimates.drop("converged", "iterations")


def household_trait_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log consumption, food consumption and income on household characteristics.

    Always returns 27 rows (three outcomes by nine terms), with goodness-of-fit statistics.
    """
    return insurance.fit_control_regressions(CompanionPanel(spark, data_dir).variables)


def household_trait_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals from regressing the log outcomes on household characteristics.

    Returns one row per household and wave, with nulls where a control or the outcome is missing.
    """
    return insurance.compute_control_residuals(
        CompanionPanel(spark, data_dir).variables
    )


def consumption_gap_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict consumption in the last wave, and save the model and its test error.

    Returns one row per household in that wave. `is_gap` flags households that did not report
    consumption and need an imputed value.
    """
    study = CompanionPanel(spark, data_dir, output_dir)
    predictions = imputation.predict_consumption(
        study.panel, study.store.claim("consumption_model")
    )
    study.store.write(
        "consumption_errors", imputation.consumption_errors(predictions, study.panel)
    )
    return predictions.select("hh", "ctotal_hat", "is_gap")
