"""Value farm inputs per plot, allocate them to crops and aggregate them per household."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import totals
from hearthstat.functions.arithmetic import array_sum, row_sum
from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.quantiles import median, summarize
from hearthstat.operators.relational import (
    join_group_stats,
    lookup_first,
    union_by_name,
)
from hearthstat.operators.trimming import QuantileCutoff, trim_values
from hearthstat.operators.variables import scale
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

PLOT_KEYS = ["wave", "season", "hh", "plot"]
HIRED_DAYS = ("hired_men", "hired_women", "hired_children")
PLOT_INPUTS = (
    "org_fert",
    "chem_fert",
    "pesticides",
    "hhlabor",
    "hired_labor",
    "labor_payment",
)
# Listed in trimming order.
CROP_COSTS = (
    "org_fert",
    "chem_fert",
    "pesticides",
    "labor_payment",
    "sowing_cost",
    "trans_cost",
)


def value_inputs(plot_inputs: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Value fertiliser and pesticide at the season's median purchase price, and sum labour days."""
    season_keys = ["wave", "season"]
    price_exprs = {
        f"{name}_price": median(f"try_divide({name}_paid, {name}_bought)")
        for name in ("org", "chem", "pest")
    }
    use_quantity_bought = rules.in_seasons(
        lambda wave: wave.fertiliser_as_bought_seasons
    )
    use_amount_paid = rules.in_seasons(lambda wave: wave.pesticide_as_paid_seasons)
    return join_group_stats(
        plot_inputs, summarize(plot_inputs, season_keys, price_exprs), season_keys
    ).select(
        "row_id",
        *PLOT_KEYS,
        *alias_columns(
            org_fert="org_used * org_price",
            chem_fert=f"if({use_quantity_bought}, chem_bought, chem_used) * chem_price",
            pesticides=f"if({use_amount_paid}, pest_paid, pest_used * pest_price)",
            hhlabor=array_sum("family_days"),
            hired_labor=row_sum(*HIRED_DAYS),
        ),
        "labor_payment",
    )


def allocate_inputs(planting: DataFrame, inputs: DataFrame) -> DataFrame:
    """Allocate each plot's area, inputs and labour to its crops by planted share.

    A missing share defaults to 100%. Shares are used as reported, even if they exceed 100%.
    """
    crops = lookup_first(planting, inputs, PLOT_KEYS).withColumnRenamed(
        "total_area", "area"
    )
    allocated = scale(crops, ["area", *PLOT_INPUTS], "coalesce(share_pct / 100, 1)")
    return allocated.select(
        "row_id", *PLOT_KEYS, "crop", "area", "sowing_cost", *PLOT_INPUTS
    )


def with_inputs(harvest: DataFrame, allocated: DataFrame) -> DataFrame:
    """Join each harvest to the inputs allocated to the first planting of its plot and crop."""
    return lookup_first(harvest, allocated, [*PLOT_KEYS, "crop"])


def with_charged_inputs(
    harvest: DataFrame, allocated: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Like `with_inputs`, but sum all plantings where the rules count a harvest per planting."""
    if not any(wave.harvest_per_planting_seasons for wave in rules.waves):
        return with_inputs(harvest, allocated)
    is_per_planting = rules.in_seasons(lambda wave: wave.harvest_per_planting_seasons)
    by_plot_crop = allocated.filter(is_per_planting).groupBy(*PLOT_KEYS, "crop")
    agg_exprs = totals("area", "sowing_cost", *PLOT_INPUTS)
    aggregated = by_plot_crop.agg(
        *alias_columns(row_id="min(row_id)", copies="count(*)"), *agg_exprs
    )
    joined = with_inputs(
        harvest, union_by_name([aggregated, allocated.filter(f"NOT {is_per_planting}")])
    )
    return scale(joined, ["trans_cost"], "coalesce(copies, 1)")


def household_inputs(
    harvest_with_inputs: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Aggregate cropped area (averaged over two seasons) and the six crop costs per household.

    In waves with a cutoff, an outlier in any one cost sets all six to null for that household.
    """
    household_totals = harvest_with_inputs.groupBy(*HOUSEHOLD_KEYS).agg(
        *totals("area", *CROP_COSTS)
    )
    cutoffs = [
        QuantileCutoff(cost, high=p, where=wave_filter)
        for cost in CROP_COSTS
        for p, wave_filter in rules.cut_waves(lambda wave: wave.crop_cost_cut).items()
    ]
    households = materialize(with_columns(household_totals, area="area / 2"))
    return trim_values(households, ["wave"], blanked=cutoffs).drop("blanked")
