"""Reports on crop production, harvest use and farm inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.estimation.least_squares import ols_robust
from hearthstat.functions.aggregates import total, totals
from hearthstat.functions.arithmetic import row_sum
from hearthstat.functions.expressions import all_not_null, with_columns, alias_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.inputs import HIRED_DAYS
from hearthstat.measures.money import deflate
from hearthstat.measures.panels import apply_id_crosswalk
from hearthstat.measures.units import HARVEST_QUANTITIES
from hearthstat.operators.quantiles import Quantile, median, summarize
from hearthstat.operators.relational import union_by_name
from hearthstat.operators.statistics import describe, distribution_profile, melt
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

MAIN_HARVEST_USES = ("sell", "cons", "store", "gift")
# A household is flagged for a harvest use when the quantity exceeds this threshold.
SIGNIFICANT_QUANTITY_KG = 10
# Output, land, intermediate inputs and labour.
FARM_SIZE_MEASURES = ("y", "area", "m", "l")
PRODUCTION_FACTORS = {"area": "lnarea", "labor": "lnl", "inputs": "lnm"}


def compute_crop_frequency(harvest: DataFrame, geography: DataFrame) -> DataFrame:
    """Count harvest records and growers per crop, and rank crops within each wave and region."""
    keys = ["wave", "region", "crop"]
    by_household_crop = harvest.groupBy(*HOUSEHOLD_KEYS, "crop")
    growers = by_household_crop.agg(
        *alias_columns(records="count(*)", with_total="count(total)")
    )
    by_region_crop = (
        growers.join(geography, HOUSEHOLD_KEYS)
        .filter(all_not_null(keys))
        .groupBy(*keys)
    )
    counts = by_region_crop.agg(
        *totals("records", "with_total"), *alias_columns(growers="count(*)")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY wave, region ORDER BY records DESC, crop)"
    )
    return with_columns(counts, crop_rank=rank_expr)


def compute_harvest_disposition(harvest_kg: DataFrame) -> DataFrame:
    """Compute the shares of each household's harvest sold, consumed, stored, gifted and reused."""
    sums = harvest_kg.groupBy(*HOUSEHOLD_KEYS).agg(
        *totals(*(f"{q}_kg" for q in HARVEST_QUANTITIES))
    )
    return sums.selectExpr(
        *HOUSEHOLD_KEYS,
        "nullif(total_kg, 0) AS total_kg",
        *(
            f"try_divide({use}_kg, total_kg) AS {use}_share"
            for use in MAIN_HARVEST_USES
        ),
        "try_divide(animal_kg + food_prod_kg + sowing_kg, total_kg) AS reuse_share",
        *(
            f"round({use}_kg, 6) > {SIGNIFICANT_QUANTITY_KG} AS {use}_yes"
            for use in MAIN_HARVEST_USES
        ),
    )


def compute_median_daily_wage(
    plot_inputs: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the median daily wage of hired labour in constant dollars.

    Returns one row per wave, plus a pooled row labelled `all`.
    """
    hired_labor = with_columns(plot_inputs, days=row_sum(*HIRED_DAYS))
    wages = hired_labor.selectExpr(
        "wave",
        "try_divide(labor_payment, days) AS wage",
        "explode(array(string(wave), 'all')) AS wave_label",
    ).filter("wage IS NOT NULL")
    agg_exprs = {"plots": "count(*)", "day_wage": median("wage")}
    return summarize(deflate(wages, ["wage"], rules), ["wave_label"], agg_exprs)


def pivot_farm_output_by_wave(
    harvest_kg: DataFrame, crosswalk: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Pivot harvest totals in kilograms to one row per linked household and one column per wave."""
    harvests = materialize(
        harvest_kg.groupBy(*HOUSEHOLD_KEYS).agg(*alias_columns(kg=total("total_kg")))
    )
    pivot_exprs = {
        f"kg_{year}": f"sum(kg) FILTER (WHERE wave = {year})" for year in rules.years
    }
    farms = (
        apply_id_crosswalk(harvests, crosswalk)
        .groupBy("hh")
        .agg(*alias_columns(**pivot_exprs))
    )
    return with_columns(
        farms,
        waves_farmed=" + ".join(f"int({name} IS NOT NULL)" for name in pivot_exprs),
    )


def compute_price_basis_sensitivity(
    valued_harvest: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Summarize non-zero household crop revenue in constant dollars by wave and price basis."""
    revenue = (
        valued_harvest.groupBy(*HOUSEHOLD_KEYS, "basis")
        .agg(*totals("revenue"))
        .filter("revenue <> 0")
    )
    real_revenue = materialize(deflate(revenue, ["revenue"], rules))
    return describe(real_revenue, "revenue", ["wave", "basis"]).selectExpr(
        "wave",
        "basis",
        "n AS households",
        "mean_value",
        "sd",
        "median_value",
        "max_value",
    )


def compute_profit_by_price_basis(
    valued_harvest: DataFrame, farm_income: DataFrame
) -> DataFrame:
    """Compute crop revenue, cost and profit per harvesting household and price basis."""
    revenue = valued_harvest.groupBy(*HOUSEHOLD_KEYS, "basis").agg(
        *alias_columns(crop_revenue=total("revenue"))
    )
    with_costs = revenue.join(
        farm_income.select(*HOUSEHOLD_KEYS, "crop_cost"), HOUSEHOLD_KEYS
    )
    return with_columns(with_costs, crop_profit="crop_revenue - crop_cost")


def summarize_farm_sizes(plot_panel: DataFrame) -> DataFrame:
    """Summarize long-run farm size, measured as annual totals averaged over each farm's waves.

    Area is averaged over the two seasons rather than summed. Annual totals of 0 are excluded.
    """
    sum_exprs = {name: f"nullif(sum({name}), 0)" for name in FARM_SIZE_MEASURES}
    annual_totals = plot_panel.groupBy(*HOUSEHOLD_KEYS).agg(*alias_columns(**sum_exprs))
    mean_exprs = {name: f"avg({name})" for name in FARM_SIZE_MEASURES} | {
        "area": "avg(area) / 2"
    }
    return distribution_profile(
        materialize(annual_totals.groupBy("hh").agg(*alias_columns(**mean_exprs))),
        FARM_SIZE_MEASURES,
    )


def summarize_crop_yields(plot_panel: DataFrame) -> DataFrame:
    """Compute yield quartiles (kg per acre) and median dollars per acre by crop and period."""
    agg_exprs = {
        "records": "count(*)",
        **{
            f"kg_per_acre_p{p}": Quantile("kg_over_area", p / 100) for p in (25, 50, 75)
        },
        "output_per_acre": median("y_over_area"),
    }
    plots_with_yield = plot_panel.filter("kg_over_area IS NOT NULL")
    return summarize(plots_with_yield, ["crop", "wave", "season", "t"], agg_exprs)


def build_farm_trim_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize household output, area, inputs and labour before and after outlier trimming."""
    stages = union_by_name(
        [with_columns(before, stage="'before'"), with_columns(after, stage="'after'")]
    )
    sums = materialize(
        stages.groupBy("stage", *HOUSEHOLD_KEYS).agg(*totals(*FARM_SIZE_MEASURES))
    )
    keys = ["stage", "wave"]
    return describe(melt(sums, FARM_SIZE_MEASURES, keys), "value", [*keys, "measure"])


def fit_production_functions(plot_panel: DataFrame) -> DataFrame:
    """Estimate per-crop output elasticities of land, labour and inputs, with robust errors."""
    fits = ols_robust(plot_panel, "lny", list(PRODUCTION_FACTORS.values()), ["crop"])
    agg_exprs = {
        f"{stat}_{factor}": f"max({stat}) FILTER (WHERE term = '{term}' AND r2 IS NOT NULL)"
        for stat in ("coef", "se")
        for factor, term in PRODUCTION_FACTORS.items()
    }
    return fits.groupBy("crop", "n").agg(*alias_columns(**agg_exprs, r2="max(r2)"))
