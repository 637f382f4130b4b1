"""Job that runs the study pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans.panel_study import BuiltPanel
from hearthstat.plans.study import INPUT_TABLES, Study
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import run_concurrently
from hearthstat.sources.tables import validate_inputs

MEASUREMENT_TABLES = (
    "unit_factors",
    "unit_fallbacks",
    "land_values",
    "land_fill_report",
    "consumer_prices",
    "consumption_account",
    "animal_produce",
    "producer_prices",
    "crop_prices",
    "livestock_prices",
    "farm_income",
    "farm_wealth",
    "plot_crop_table",
    "plot_crop_trim_report",
    "nonfarm_income",
    "demographics",
    "wealth_account",
    "household_waves",
    "totals_profile",
    "exported_panel",
    "panel_link_problems",
)
RESULT_TABLES = (
    "insurance_coefficients",
    "sample_sizes",
    "inequality_table",
    "composition_table",
)


def survey_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Build the panel, inequality tables and risk-sharing results from the raw survey modules.

    Inputs are validated first. Each stage writes its output for downstream stages to read, and
    independent stages run concurrently. A rerun with the same output directory reuses completed
    tables and builds the rest. Returns the insurance coefficients.
    """
    validate_inputs(spark, data_dir, INPUT_TABLES)
    study = Study(spark, data_dir, output_dir, rules)
    results = BuiltPanel(study)
    run_concurrently(
        spark,
        lambda: study.build(*MEASUREMENT_TABLES),
        lambda: results.build(*RESULT_TABLES),
    )
    return results.insurance_coefficients
