"""Analysis tables for a household panel, either built by this pipeline or delivered prebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.analysis import inequality, insurance, samples
from hearthstat.measures.assembly import (
    HEAD_CHARACTERISTICS,
    TOTALS,
    add_model_variables,
)
from hearthstat.measures.panels import deduplicate_panel
from hearthstat.plans.study import Study, open_store
from hearthstat.plans.tables import Tables, stored, view
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize
from hearthstat.sources.tables import read_table


class PanelStudy(Tables):
    """Base class for panel analyses.

    Subclasses supply `panel`, with one row per household and wave, and its model `variables`.
    """

    rules: Rules
    panel: DataFrame
    variables: DataFrame

    @view
    def sample(self) -> DataFrame:
        """The rows of each estimation sample."""
        return samples.build_estimation_sample(self.variables, self.rules)

    @view
    def ranked_sample(self) -> DataFrame:
        """`sample` with each household's long-run quintiles."""
        return samples.with_permanent_quintiles(self.sample)

    @stored()
    def sample_sizes(self) -> DataFrame:
        """Household counts per sample and row counts per quintile."""
        return samples.sample_sizes(self.ranked_sample)

    @stored()
    def insurance_coefficients(self) -> DataFrame:
        """The income coefficient from each risk-sharing test."""
        return insurance.fit_risk_sharing_grid(self.ranked_sample)


class BuiltPanel(PanelStudy):
    """Analysis of the panel built by a `Study`, written to the same store."""

    def __init__(self, study: Study):
        super().__init__(study.store)
        self.study = study
        self.rules = study.rules

    @property
    def panel(self) -> DataFrame:
        """The stored household panel, which already includes the model variables."""
        return self.study.household_panel

    variables = panel

    @stored()
    def inequality_table(self) -> DataFrame:
        """Means and Gini coefficients."""
        return inequality.inequality_table(self.panel, self.rules)

    @stored()
    def composition_table(self) -> DataFrame:
        """The mean and participation rate of each component."""
        return inequality.composition_table(self.panel)


class CompanionPanel(PanelStudy):
    """Analysis of the separate sample delivered with precomputed annual amounts.

    Waves after `last_wave` are filtered out at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        rules: Rules = STANDARD,
        last_wave: int | None = None,
    ):
        companion_dir = output_dir and f"{output_dir}/companion"
        super().__init__(
            open_store(spark, data_dir, companion_dir, ("companion_panel",), rules)
        )
        raw_panel = read_table(spark, data_dir, "companion_panel")
        self.delivered = (
            raw_panel.filter(f"wave <= {last_wave}") if last_wave else raw_panel
        )
        self.rules = rules

    @view
    def panel(self) -> DataFrame:
        """Model inputs per household and wave: location, characteristics, food and totals."""
        return self.narrow_panel(
            "region", "district_code", "urban", *HEAD_CHARACTERISTICS, "cfood", *TOTALS
        )

    def narrow_panel(self, *columns: str) -> DataFrame:
        """Select `columns` and deduplicate by household and wave, keeping the first delivered row.

        Selecting first avoids shuffling unused columns.
        """
        projected = self.delivered.select("row_id", "hh", "wave", *columns)
        return materialize(deduplicate_panel(projected))

    @view
    def variables(self) -> DataFrame:
        """`panel` with its model variables."""
        return add_model_variables(self.panel)
