"""Household-level farm accounts and harvest-level records with their inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total, totals
from hearthstat.functions.arithmetic import row_sum
from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.inputs import CROP_COSTS, PLOT_KEYS
from hearthstat.measures.money import deflate
from hearthstat.operators.relational import join_modules
from hearthstat.operators.skew import join_ids_first, join_many_to_one
from hearthstat.operators.trimming import QuantileCutoff, trim_entities
from hearthstat.operators.variables import scale
from hearthstat.rules import STANDARD, Rules

FARM_INCOME = [
    "area",
    "crop_revenue",
    "crop_cost",
    "crop_profit",
    "profit_lvstk",
    "rent_owner",
    "rent_tenant",
]
FARM_WEALTH = ["wealth_lvstk", "farm_capital", "wealth_agrls"]
_HIRED_SERVICES = ("labor_payment", "trans_cost")


def compute_land_rents(parcels: DataFrame) -> DataFrame:
    """Sum each household's rent received on owned land and net rent received on other land."""
    net_rent = "sum(coalesce(rent_received, 0) - coalesce(rent_paid, 0)) FILTER (WHERE NOT owned)"
    return parcels.groupBy(*HOUSEHOLD_KEYS).agg(
        *alias_columns(
            rent_owner="sum(coalesce(rent_received, 0)) FILTER (WHERE owned)",
            rent_tenant=f"nullif({net_rent}, 0)",
        )
    )


def crop_revenue(
    valued_harvest: DataFrame, planting: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Sum crop revenue, and the portion in storage, over both seasons per harvesting household.

    `planting` is only used when the rules count a harvest once per matching planting record.
    """
    if any(wave.harvest_per_planting_seasons for wave in rules.waves):
        eligible_plantings = planting.filter(
            rules.in_seasons(lambda wave: wave.harvest_per_planting_seasons)
        )
        planting_counts = eligible_plantings.groupBy(*PLOT_KEYS, "crop").agg(
            *alias_columns(copies="count(*)")
        )
        joined = join_many_to_one(valued_harvest, planting_counts, [*PLOT_KEYS, "crop"])
        valued_harvest = scale(
            joined, ["revenue", "store_value"], "coalesce(copies, 1)"
        )
    agg_exprs = alias_columns(
        crop_revenue=total("revenue"), stored_crops=total("store_value")
    )
    return valued_harvest.groupBy(*HOUSEHOLD_KEYS).agg(*agg_exprs)


def farm_tools(hh_records: DataFrame) -> DataFrame:
    """Sum the value of owned tools and the cost of rented tools per household."""
    by_household = hh_records.filter("form = 'tool'").groupBy(*HOUSEHOLD_KEYS)
    return by_household.agg(*totals("farm_capital", "rent_tools_cost"))


def compute_farm_holdings(
    revenue: DataFrame,
    livestock: DataFrame,
    tools: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Outer-join crop revenue, livestock and tools by household, and add farm wealth."""
    keys = [*scope, *HOUSEHOLD_KEYS]
    modules = [revenue, livestock.select(*keys, "profit_lvstk", "wealth_lvstk"), tools]
    wealth = row_sum("wealth_lvstk", "farm_capital", zero_as_null=True)
    return with_columns(join_modules(modules, keys), wealth_agrls=wealth)


def farm_account(
    holdings: DataFrame, inputs: DataFrame, rents: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add cropped area, crop cost, crop profit and land rents to `compute_farm_holdings` output."""
    charges_services = rules.in_waves(lambda wave: wave.charges_hired_services)
    cost_exprs = [
        f"if({charges_services}, {c}, NULL)" if c in _HIRED_SERVICES else c
        for c in CROP_COSTS
    ]
    with_inputs = join_ids_first(holdings, inputs, HOUSEHOLD_KEYS, "left")
    farms = join_ids_first(with_inputs, rents, HOUSEHOLD_KEYS, "left")
    with_cost = with_columns(farms, crop_cost=row_sum(*cost_exprs, "rent_tools_cost"))
    with_profit = with_columns(
        with_cost, crop_profit="coalesce(crop_revenue, 0) - crop_cost"
    )
    return with_profit.select(
        *HOUSEHOLD_KEYS, *FARM_INCOME, *FARM_WEALTH, "stored_crops"
    )


def plot_crop_records(
    valued_with_inputs: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return output `y`, intermediate inputs `m`, `area` and labour `l` for each harvest.

    `y` and `m` are in constant dollars.
    """
    records = valued_with_inputs.select(
        "row_id",
        *PLOT_KEYS,
        "crop",
        "region",
        "urban",
        "total2_kg",
        *alias_columns(
            y="revenue",
            area="nullif(area, 0)",
            m=row_sum(*CROP_COSTS),
            l=row_sum("hhlabor", "hired_labor"),
        ),
    )
    return deflate(records, ["y", "m"], rules)


def drop_outlier_farms(records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Drop all records of households whose total output or area is an outlier in their wave."""
    skip_zeros = rules.in_waves(lambda wave: wave.plot_cuts_skip_zeros)
    quantiles = {
        "y": rules.cut_waves(lambda wave: wave.plot_output_cut),
        "area": rules.cut_waves(lambda wave: wave.plot_area_cut),
    }
    cutoffs = [
        QuantileCutoff(
            column,
            high=p,
            where=f"{wave_filter} AND NOT ({skip_zeros} AND {column} = 0)",
        )
        for column, by_quantile in quantiles.items()
        for p, wave_filter in by_quantile.items()
    ]
    return trim_entities(records, ["hh"], list(quantiles), cutoffs, ["wave"]).select(
        records.columns
    )
