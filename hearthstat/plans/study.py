"""Table definitions and dependencies, from the raw survey modules to the panel datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat import __version__
from hearthstat.analysis import farming
from hearthstat.measures import (
    assembly,
    consumption,
    crops,
    farm,
    geography,
    income,
    inputs,
    land,
    livestock,
    panels,
    people,
    prices,
    units,
    wealth,
)
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.statistics import distribution_profile, value_counts
from hearthstat.plans.tables import Tables, shared, stored, view
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize
from hearthstat.sources.schemas import MODULES
from hearthstat.sources.store import Store
from hearthstat.sources.tables import fingerprint_inputs, read_table

INPUT_TABLES = (*MODULES, "codebook")


def open_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    input_tables: tuple[str, ...] = (),
    rules: Rules = STANDARD,
) -> Store:
    """Open the output store, reusing tables only if the package version, inputs and rules match."""
    if output_dir is None:
        return Store(spark)
    version = (
        f"{__version__} {fingerprint_inputs(spark, data_dir, input_tables)} {rules}"
    )
    return Store(spark, output_dir, version)


class Study(Tables):
    """Tables derived from the survey modules in `data_dir`, with results saved to `output_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        rules: Rules = STANDARD,
    ):
        super().__init__(open_store(spark, data_dir, output_dir, INPUT_TABLES, rules))
        self.data_dir = data_dir
        self.rules = rules

    def input(self, name: str) -> DataFrame:
        """Read an input table using its declared schema."""
        return self._table(
            f"input {name}", lambda _: read_table(self.spark, self.data_dir, name)
        )

    @property
    def codebook(self) -> DataFrame:
        """Manually maintained code lists."""
        return self.input("codebook")

    # Geography, household IDs and crop names.

    @shared
    def geography(self) -> DataFrame:
        """Geographic location of each household."""
        return geography.resolve_geography(
            self.input("cover"), self.codebook, self.rules
        )

    @shared
    def crosswalk(self) -> DataFrame:
        """Mapping of household IDs across waves."""
        return panels.build_id_crosswalk(self.input("cover"), self.rules)

    @stored()
    def subcounty_lookup(self) -> DataFrame:
        """Subcounty-to-county lookup, sorted by county and subcounty for manual review."""
        lookup = geography.subcounty_lookup(self.input("cover"), self.rules)
        return lookup.orderBy(lookup["county"].asc_nulls_last(), "subcounty")

    @view
    def crop_aliases(self) -> DataFrame:
        """Mapping from each crop alias to its canonical name."""
        return crops.compute_alias_closure(self.codebook)

    @view
    def named_planting(self) -> DataFrame:
        """Planting records with standardized crop names."""
        return crops.standardize_crop_names(
            self.input("planting"), self.codebook, self.crop_aliases
        )

    @view
    def named_harvest(self) -> DataFrame:
        """Harvest records with standardized crop names and "unknown" sentinels set to null."""
        cleaned_df = units.nullify_unknown_amounts(
            self.input("harvest").drop("recorded_at")
        )
        return crops.standardize_crop_names(
            cleaned_df, self.codebook, self.crop_aliases
        )

    @shared
    def clean_harvest(self) -> DataFrame:
        """`named_harvest` without unused columns, materialized for reuse by downstream stages."""
        return self.named_harvest.drop("title_name", "crop_code")

    # Units and prices.

    @view
    def reported_factors(self) -> DataFrame:
        """Unit-to-kilogram conversion factors estimated from farmers' reports."""
        return units.estimate_unit_factors(self.clean_harvest)

    @stored("wave")
    def unit_factors(self) -> DataFrame:
        """Kilogram conversion factors by unit, crop and wave."""
        factors = units.reconcile_unit_factors(
            self.reported_factors, self.codebook, self.rules
        )
        return factors.orderBy("wave", "unit", "crop")

    @stored()
    def unit_fallbacks(self) -> DataFrame:
        """Fallback kilogram conversion factors for food items with no matching crop."""
        return units.unit_fallbacks(self.unit_factors, self.codebook, self.rules)

    @view
    def consumption_lines(self) -> DataFrame:
        """Consumption records, expanded to one row per crop entry if the rules require it."""
        lines = self.input("consumption")
        if self.rules.food_line_per_crop_entry:
            return units.expand_by_crop_entry(lines, self.unit_factors, self.codebook)
        return lines

    @view
    def food_kg(self) -> DataFrame:
        """Food consumption records converted to kilograms."""
        factors = (self.unit_factors, self.unit_fallbacks)
        return units.food_in_kg(
            self.consumption_lines, *factors, self.codebook, self.rules
        )

    @view
    def harvest_kg(self) -> DataFrame:
        """Harvest records converted to kilograms."""
        return units.harvest_in_kg(self.clean_harvest, self.unit_factors, self.rules)

    @shared
    def placed_harvest(self) -> DataFrame:
        """`harvest_kg` joined with household geography."""
        return geography.with_geography(*self.build("harvest_kg", "geography"))

    @stored("wave")
    def consumer_prices(self) -> DataFrame:
        """Median food prices at four geographic levels."""
        return prices.consumer_prices(*self.build("food_kg", "geography"))

    @stored("wave")
    def producer_prices(self) -> DataFrame:
        """Median crop sale prices at four geographic levels."""
        return prices.producer_prices(self.placed_harvest, self.rules)

    @stored("geo_level")
    def crop_prices(self) -> DataFrame:
        """Producer and consumer prices, partitioned by level so Spark knows each level's size."""
        price_dfs = self.build("producer_prices", "consumer_prices")
        return prices.build_crop_price_table(*price_dfs, self.codebook, self.rules)

    @view
    def priced_harvest(self) -> DataFrame:
        """Harvest records with producer and consumer prices at all four geographic levels."""
        return prices.resolve_prices(*self.build("placed_harvest", "crop_prices"))

    @view
    def valued_harvest(self) -> DataFrame:
        """Harvest records valued at the price basis set by `rules.revenue_basis`."""
        return prices.value_harvest(
            self.priced_harvest, [self.rules.revenue_basis], self.rules
        )

    # Farm accounts.

    @view
    def plot_inputs(self) -> DataFrame:
        """Input costs and labor days per plot."""
        return inputs.value_inputs(self.input("plot_inputs"), self.rules)

    @shared
    def allocated_inputs(self) -> DataFrame:
        """Plot inputs allocated to each planted crop."""
        return inputs.allocate_inputs(*self.build("named_planting", "plot_inputs"))

    @view
    def household_inputs(self) -> DataFrame:
        """Cropped area and crop costs per household."""
        source_dfs = self.build("clean_harvest", "allocated_inputs")
        records = inputs.with_charged_inputs(*source_dfs, self.rules)
        return inputs.household_inputs(records, self.rules)

    @shared
    def crop_revenue(self) -> DataFrame:
        """Crop revenue per household."""
        return farm.crop_revenue(self.valued_harvest, self.named_planting, self.rules)

    @stored("wave")
    def livestock_prices(self) -> DataFrame:
        """Median prices per animal."""
        return livestock.livestock_prices(self.input("herds"), self.rules)

    @shared
    def livestock_account(self) -> DataFrame:
        """Livestock income and wealth per household."""
        animal_prices, own_consumption = self.build(
            "livestock_prices", "animal_produce"
        )
        herds = livestock.value_herds(self.input("herds"), animal_prices, self.rules)
        return livestock.livestock_account(
            herds, self.input("hh_records"), own_consumption, self.rules
        )

    @view
    def farm_tools(self) -> DataFrame:
        """Farm tools per household."""
        return farm.farm_tools(self.input("hh_records"))

    @shared
    def farm_account(self) -> DataFrame:
        """Farm income and wealth per household."""
        *components, costs = self.build(
            "crop_revenue", "livestock_account", "farm_tools", "household_inputs"
        )
        rents = farm.compute_land_rents(self.input("parcels"))
        return farm.farm_account(
            farm.compute_farm_holdings(*components), costs, rents, self.rules
        )

    @stored("wave")
    def farm_income(self) -> DataFrame:
        """Income columns of the farm account."""
        return self.farm_account.select(
            *HOUSEHOLD_KEYS, *farm.FARM_INCOME, "stored_crops"
        )

    @stored("wave")
    def farm_wealth(self) -> DataFrame:
        """Wealth columns of the farm account, built separately to avoid waiting for crop prices."""
        growers = self.input("harvest").select(HOUSEHOLD_KEYS).distinct()
        holdings = farm.compute_farm_holdings(
            growers, *self.build("livestock_account", "farm_tools")
        )
        return holdings.select(*HOUSEHOLD_KEYS, *farm.FARM_WEALTH)

    @view
    def plot_crop_records(self) -> DataFrame:
        """Harvest records joined with their inputs. Raises if the joins change the row count."""
        joined_df = inputs.with_inputs(
            *self.build("valued_harvest", "allocated_inputs")
        )
        records = materialize(farm.plot_crop_records(joined_df, self.rules))
        actual_count = records.count()
        expected_count = self.input("harvest").count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"joins turned {expected_count} harvest records into {actual_count}"
            )
        return records

    @stored("wave")
    def plot_crop_table(self) -> DataFrame:
        """`plot_crop_records` with outlier households removed."""
        return farm.drop_outlier_farms(self.plot_crop_records, self.rules)

    @stored()
    def plot_crop_trim_report(self) -> DataFrame:
        """Household totals before and after outlier removal."""
        return farming.build_farm_trim_report(
            self.plot_crop_records, self.plot_crop_table
        )

    # Land.

    @shared
    def screened_parcels(self) -> DataFrame:
        """Owned parcels, screened for price estimation."""
        return land.screen_parcels(self.input("parcels"), self.geography, self.rules)

    @stored()
    def land_prices(self) -> DataFrame:
        """Median prices per acre."""
        return land.fit_land_prices(self.screened_parcels, self.rules)

    @stored()
    def land_group_prices(self) -> DataFrame:
        """Median prices per acre, including coarser groups of similar parcels."""
        return land.fit_group_prices(self.screened_parcels, self.rules)

    @shared
    def priced_parcels(self) -> DataFrame:
        """Imputed price per acre for each parcel."""
        parcels = land.select_parcels_to_price(self.screened_parcels, self.rules)
        if self.rules.land_fill == "median":
            return land.impute_prices_by_median(
                parcels, self.land_group_prices, self.rules
            )
        return land.impute_prices_by_forward_fill(parcels, self.land_prices, self.rules)

    @stored()
    def land_fill_report(self) -> DataFrame:
        """Report of parcels still missing a price after each imputation step."""
        return land.build_fill_report(self.priced_parcels, self.rules)

    @stored("wave")
    def land_values(self) -> DataFrame:
        """Land value per household."""
        return land.impute_land_value(self.priced_parcels, self.rules)

    # Other household accounts.

    @stored("wave")
    def consumption_account(self) -> DataFrame:
        """Annual consumption per household."""
        return consumption.consumption_account(self.consumption_lines, self.rules)

    @stored("wave")
    def animal_produce(self) -> DataFrame:
        """Value of the animal products each household produced for its own consumption."""
        return consumption.value_own_animal_produce(self.consumption_lines, self.rules)

    @stored("wave")
    def nonfarm_income(self) -> DataFrame:
        """Nonfarm income per household."""
        modules = self.input("person_records"), self.input("hh_records")
        return income.nonfarm_income(*modules, self.rules)

    @stored("wave")
    def demographics(self) -> DataFrame:
        """Household head characteristics, household size and health indicators."""
        return people.compute_household_demographics(
            self.input("person_records"), self.rules
        )

    @view
    def health(self) -> DataFrame:
        """Illness indicators per household, including households with no recorded head."""
        return people.compute_household_health(
            people.merge_person_forms(self.input("person_records")), self.rules
        )

    @view
    def assets(self) -> DataFrame:
        """Assets per household."""
        return wealth.compute_household_assets(self.input("hh_records"), self.rules)

    @stored("wave")
    def wealth_account(self) -> DataFrame:
        """Wealth per household."""
        return wealth.wealth_account(
            *self.build("assets", "farm_wealth", "land_values")
        )

    # Household datasets and panels.

    @view
    def wave_components(self) -> DataFrame:
        """All household accounts joined into one table, with outliers trimmed."""
        geography_df, *accounts = self.build(
            "geography",
            "consumption_account",
            "nonfarm_income",
            "farm_income",
            "wealth_account",
        )
        return assembly.trim_components(
            assembly.join_accounts(geography_df, accounts), self.rules
        )

    @stored("wave")
    def household_waves(self) -> DataFrame:
        """Household-level dataset for each wave."""
        return assembly.assemble_waves(
            *self.build("wave_components", "demographics"), self.rules
        )

    @stored()
    def totals_profile(self) -> DataFrame:
        """Distribution and Gini coefficient of consumption, income and wealth by wave."""
        return distribution_profile(
            self.household_waves, list(assembly.TOTALS), ["wave"]
        )

    @stored("wave")
    def household_panel(self) -> DataFrame:
        """Household records with IDs linked across waves."""
        return panels.household_panel(*self.build("household_waves", "crosswalk"))

    @view
    def exported_panel(self) -> DataFrame:
        """`household_panel`, exported to CSV on first access."""
        self.store.export_csv("household_panel_csv", self.household_panel)
        return self.household_panel

    @stored()
    def panel_link_problems(self) -> DataFrame:
        """Households with a missing or duplicate linked ID."""
        return panels.find_linkage_errors(*self.build("household_waves", "crosswalk"))

    @stored("wave")
    def plot_crop_panel(self) -> DataFrame:
        """Plot-crop records with household IDs linked across waves."""
        return panels.plot_crop_panel(
            *self.build("plot_crop_table", "crosswalk"), self.rules
        )

    @stored()
    def plot_crop_counts(self) -> DataFrame:
        """Number of records with non-null output by crop, wave and region."""
        return value_counts(
            self.plot_crop_panel.filter("y IS NOT NULL"), "crop", ["wave", "region"]
        )
