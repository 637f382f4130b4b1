"""Per-wave settings and configurable measurement options for a study.

Jobs never loop over waves or hard-code years. Instead, `Rules` generates SQL expressions on the
`wave` column. To add a wave, add an entry to `Rules.waves`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Literal

from hearthstat.functions.expressions import Scalar, case_when, literal, is_in

SEASONS = (1, 2)
Seasons = tuple[int, ...]


@dataclass(frozen=True)
class LandCells:
    """Grouping columns for comparable parcels in a wave with owner-reported land values."""

    traits: tuple[str, ...]
    # Progressively coarser groups, within county and soil quality, used to forward-fill prices.
    carry_groups: tuple[tuple[str, ...], ...]


@dataclass(frozen=True)
class Wave:
    """Questionnaire and processing settings for one survey wave.

    Each `_cut` field is an upper quantile for trimming outliers; None disables trimming.
    """

    year: int
    price_index: float

    # Identifiers and geography.
    id_format: Literal["number", "long", "short"] = "number"
    asks_county: bool = True
    capital_is_region_zero: bool = False

    # Consumption.
    quoted_price_fallback: bool = False
    durables_bought_only: bool = False

    # Crops.
    own_factor_seasons: Seasons = SEASONS
    total_from_uses_seasons: Seasons = (2,)
    trimmed_price_seasons: Seasons = ()
    price_per_local_unit_seasons: Seasons = ()
    value_from_total_seasons: Seasons = ()
    harvest_per_planting_seasons: Seasons = ()
    pesticide_as_paid_seasons: Seasons = (1,)
    fertiliser_as_bought_seasons: Seasons = ()
    producer_prices_from: int | None = None
    sales_at_median_price: bool = False
    charges_hired_services: bool = True
    crop_cost_cut: float | None = None
    plot_output_cut: float | None = 0.99
    plot_area_cut: float | None = None
    plot_cuts_skip_zeros: bool = False

    # Livestock. Recall factors annualize the sales reported for the recall period.
    prices_per_animal: bool = True
    small_stock_recall: int = 1
    poultry_recall: int = 1
    monthly_animal_products: bool = False
    own_animal_use: Literal["none", "products", "food"] = "food"

    # Other income. Assumed weeks and months (job 1, job 2) apply where the survey omitted them.
    assumed_weeks: tuple[float | None, float | None] = (None, None)
    assumed_months: tuple[float | None, float | None] = (None, None)
    zero_wage_is_missing: bool = True
    excluded_income_codes: tuple[int, ...] = ()
    asks_remittances: bool = False

    # Land.
    land_cells: LandCells | None = None
    land_prices_from: int | None = None
    parcel_places_from: int | None = None

    # Household dataset.
    wealth_parts_cut: float | None = None
    reserves_cut: float | None = None
    reserves_are_liquid: bool = False
    other_income_cut: float | None = 0.99
    earnings_cut: float | None = 0.975
    crop_revenue_cut: float | None = None
    income_cut: float | None = None
    last_filter: Literal["incomplete", "repeated_cover"] = "incomplete"


WAVES = (
    Wave(
        2009,
        price_index=0.709890102,
        capital_is_region_zero=True,
        durables_bought_only=True,
        total_from_uses_seasons=(),
        trimmed_price_seasons=(1,),
        pesticide_as_paid_seasons=(),
        plot_cuts_skip_zeros=True,
        prices_per_animal=False,
        small_stock_recall=2,
        poultry_recall=4,
        monthly_animal_products=True,
        own_animal_use="none",
        assumed_weeks=(3.72, 3.72),
        excluded_income_codes=(11, 12, 13),
        land_cells=LandCells(
            (
                "district",
                "county",
                "quality",
                "usage_a",
                "tenure",
                "topography",
                "certificate",
            ),
            (
                ("usage_b", "tenure", "topography"),
                ("usage_b", "tenure"),
                ("usage_b",),
                (),
            ),
        ),
        wealth_parts_cut=0.99,
        income_cut=0.995,
    ),
    Wave(
        2010,
        price_index=0.77845969,
        capital_is_region_zero=True,
        quoted_price_fallback=True,
        durables_bought_only=True,
        total_from_uses_seasons=(1, 2),
        pesticide_as_paid_seasons=(),
        plot_area_cut=0.999,
        plot_cuts_skip_zeros=True,
        prices_per_animal=False,
        small_stock_recall=2,
        poultry_recall=4,
        monthly_animal_products=True,
        own_animal_use="products",
        excluded_income_codes=(11, 12, 13),
        land_cells=LandCells(
            (
                "county",
                "quality",
                "distance",
                "usage_a",
                "tenure",
                "water_source",
                "topography",
            ),
            (
                ("distance", "tenure", "water_source", "topography"),
                ("distance", "tenure", "topography"),
                ("usage_a",),
                (),
            ),
        ),
        earnings_cut=0.98,
    ),
    Wave(
        2011,
        price_index=0.886005638,
        trimmed_price_seasons=(1,),
        charges_hired_services=False,
        crop_cost_cut=0.99,
        small_stock_recall=2,
        assumed_weeks=(3.72, None),
        assumed_months=(9.75, None),
        excluded_income_codes=(11, 12, 13),
        land_prices_from=2010,
        reserves_cut=0.995,
        other_income_cut=None,
    ),
    Wave(
        2013,
        price_index=1.0,
        id_format="long",
        asks_county=False,
        quoted_price_fallback=True,
        sales_at_median_price=True,
        charges_hired_services=False,
        plot_area_cut=0.999,
        asks_remittances=True,
        land_prices_from=2010,
        earnings_cut=0.98,
        income_cut=0.995,
    ),
    Wave(
        2015,
        price_index=1.099176036,
        id_format="short",
        asks_county=False,
        producer_prices_from=2013,
        sales_at_median_price=True,
        crop_cost_cut=0.99,
        zero_wage_is_missing=False,
        asks_remittances=True,
        land_prices_from=2010,
        reserves_cut=0.995,
        reserves_are_liquid=True,
        crop_revenue_cut=0.99,
        income_cut=0.99,
        last_filter="repeated_cover",
    ),
)


@dataclass(frozen=True)
class Rules:
    """Study configuration: the ordered survey waves and the settings shared by all of them."""

    waves: tuple[Wave, ...] = WAVES
    # Local currency per dollar in the base year (price index = 1).
    exchange_rate: float = 2586.89
    revenue_basis: str = "p_c_district"
    land_fill: Literal["carry", "median"] = "carry"
    pay_period_columns: tuple[str, str] = ("period1", "period2")
    remittance_codes: tuple[int, ...] = (42, 43)
    child_below_age: int = 16
    adult_from_age: int = 16
    last_food_entry_wins: bool = False
    food_line_per_crop_entry: bool = False
    land_items_in_assets: tuple[str, ...] = ()
    illiquid_land_items: tuple[str, ...] = ()
    complete_livestock_only: bool = False
    link_needs_both_id_formats: bool = False
    local_samples_keep_gaps: bool = False
    gini_negatives: Literal["subtract_min", "add_min"] = "subtract_min"

    @property
    def years(self) -> list[int]:
        """Survey years, in wave order."""
        return [wave.year for wave in self.waves]

    @property
    def next_wave(self) -> str:
        """SQL expression for the year of the next wave, or null for the last wave."""
        return case_when(
            "wave", {year: str(next_year) for year, next_year in pairwise(self.years)}
        )

    def per_wave(
        self, get_setting: Callable[[Wave], Scalar], column: str = "wave"
    ) -> str:
        """Return a SQL expression that looks up a setting for the row's wave."""
        return case_when(
            column, {wave.year: literal(get_setting(wave)) for wave in self.waves}
        )

    def in_waves(self, predicate: Callable[[Wave], object]) -> str:
        """Return a SQL condition matching rows whose wave satisfies `predicate`."""
        return is_in("wave", [wave.year for wave in self.waves if predicate(wave)])

    def in_seasons(self, get_seasons: Callable[[Wave], Seasons]) -> str:
        """Return a SQL condition matching rows whose season is listed for their wave."""
        cases = {
            wave.year: is_in("season", get_seasons(wave))
            for wave in self.waves
            if get_seasons(wave)
        }
        return case_when("wave", cases, "false")

    def cut_waves(self, get_cutoff: Callable[[Wave], float | None]) -> dict[float, str]:
        """Map each cutoff quantile to a SQL condition matching the waves that use it."""
        quantiles = sorted({get_cutoff(wave) for wave in self.waves} - {None})
        return {
            p: is_in("wave", [w.year for w in self.waves if get_cutoff(w) == p])
            for p in quantiles
        }

    @property
    def deflator(self) -> str:
        """SQL expression for nominal local currency per constant dollar."""
        return self.per_wave(lambda wave: wave.price_index * self.exchange_rate)

    def with_wave(self, year: int, **overrides: object) -> Rules:
        """Return a copy of these rules with `overrides` applied to one wave."""
        waves = tuple(
            replace(w, **overrides) if w.year == year else w for w in self.waves
        )
        return replace(self, waves=waves)


STANDARD = Rules()
