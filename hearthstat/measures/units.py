"""Derive conversion factors for local units and convert food and harvests to kilograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from hearthstat.functions.arithmetic import ratio, row_median, row_sum
from hearthstat.functions.expressions import (
    case_when,
    with_columns,
    explode_cases,
    first_non_null,
    label_of_first_non_null,
    literal,
    alias_columns,
    is_in,
)
from hearthstat.measures.codebook import build_code_lookup, get_codebook_entries
from hearthstat.operators.quantiles import median, summarize
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import join_lookup
from hearthstat.operators.variables import cap_to_total, scale, sentinels_to_null
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import prepare_lookup
from hearthstat.sources.schemas import amount_columns

# Encodes "unknown" in any harvest amount column.
UNKNOWN_SENTINEL = 99999
KILOGRAM = 1
MAX_UNIT_KG = 160
# Loosely defined units for which only the farmer's self-reported factor is meaningful.
SELF_REPORTED_UNITS = (80, 87, 99)
# Weights in kilograms for food units with large, medium and small sizes.
FOOD_UNIT_OVERRIDES = {
    **dict.fromkeys((96, 123, 127), 6.0),
    **dict.fromkeys((97, 124, 128), 3.0),
    **dict.fromkeys((98, 125, 129), 1.0),
}
FOOD_SOURCES = ("purch", "away", "own", "gift")
HARVEST_USES = ("sell", "gift", "cons", "food_prod", "animal", "sowing", "store")
HARVEST_QUANTITIES = ("total", *HARVEST_USES)

_REPORTED_FACTOR_EXPR = f"if(unit = {KILOGRAM}, 1D, tokg)"


def nullify_unknown_amounts(harvest: DataFrame) -> DataFrame:
    """Replace the "unknown" sentinel with null in every harvest amount column."""
    return sentinels_to_null(
        harvest, dict.fromkeys(amount_columns("harvest"), [UNKNOWN_SENTINEL])
    )


def estimate_unit_factors(harvest: DataFrame) -> DataFrame:
    """Average the seasonal medians of reported conversion factors per wave, unit and crop."""
    keys = ["wave", "unit", "crop"]
    reports = with_columns(harvest, factor=_REPORTED_FACTOR_EXPR).filter(
        "factor IS NOT NULL"
    )
    season_medians = summarize(
        reports, [*keys, "season"], {"kg": median("factor"), "reports": "count(*)"}
    )
    return season_medians.groupBy(*keys).agg(
        *alias_columns(kg="avg(kg)", reports="sum(reports)")
    )


def reconcile_unit_factors(
    reported_factors: DataFrame, codebook: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return a conversion factor `kg` for every valid unit and crop in every wave.

    A wave without reports defaults to the unit's codebook weight. The median across waves,
    `kg_median`, replaces factors that are null, zero, above `MAX_UNIT_KG` or more than a factor of
    two away from the median. Manual patches take precedence.
    """
    keys = ["unit", "crop"]
    kg_by_wave = {
        f"kg_{year}": f"max(kg) FILTER (WHERE wave = {year})" for year in rules.years
    }
    codebook_keys = ["code AS listed_unit", "term AS listed_crop"]
    join_condition = expr("unit = listed_unit AND coalesce(crop = listed_crop, true)")
    invalid_units = get_codebook_entries(codebook, "bad_unit").selectExpr(
        *codebook_keys
    )
    patches = get_codebook_entries(codebook, "unit_patch").selectExpr(
        *codebook_keys, "row_id AS patch", "amount"
    )
    with_patches = (
        reported_factors.groupBy(*keys)
        .agg(*alias_columns(**kg_by_wave))
        .join(invalid_units, join_condition, "left_anti")
        .join(patches, join_condition, "left")
    )
    weights = build_code_lookup(codebook, "unit", {"unit": "code"}, direct="amount")
    unit_crops = keep_first(with_patches, keys, "coalesce(patch, 0)").join(
        weights, "unit", "left"
    )

    filled = with_columns(
        unit_crops, **{name: f"coalesce({name}, direct)" for name in kg_by_wave}
    )
    wave_factors = with_columns(filled, kg_median=row_median(*kg_by_wave)).select(
        *keys,
        "patch",
        "amount",
        *alias_columns(kg_median=f"if(kg_median > {MAX_UNIT_KG}, direct, kg_median)"),
        explode_cases(["wave", "kg"], dict(zip(rules.years, kg_by_wave))),
    )
    is_implausible = (
        f"kg IS NULL OR kg = 0 OR kg > {MAX_UNIT_KG} "
        "OR kg > 2 * kg_median OR kg < kg_median / 2"
    )
    return wave_factors.selectExpr(
        *keys,
        "wave",
        f"if(patch IS NULL, if({is_implausible}, kg_median, kg), amount) AS kg",
        "if(patch IS NULL, kg_median, amount) AS kg_median",
    )


def unit_fallbacks(
    factors: DataFrame, codebook: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return one fallback weight per codebook unit.

    The order of precedence is manual patch, codebook weight, then the median across crops.
    """
    first_wave_factors = factors.filter(f"wave = {rules.years[0]}")
    medians = summarize(first_wave_factors, ["unit"], {"median": median("kg_median")})
    units = build_code_lookup(
        codebook, "unit", {"unit": "code"}, unit_name="term", direct="amount"
    )
    patch = case_when(
        "unit", {unit: literal(kg) for unit, kg in FOOD_UNIT_OVERRIDES.items()}
    )
    origins = {name: name for name in ("patch", "direct", "median")}
    return with_columns(units.join(medians, "unit", "left"), patch=patch).select(
        "unit",
        "unit_name",
        *alias_columns(
            kg=first_non_null(origins), origin=label_of_first_non_null(origins, "none")
        ),
    )


def _with_crop_factor(records: DataFrame, factors: DataFrame) -> DataFrame:
    keys = ["wave", "unit", "crop"]
    return join_lookup(records, factors.selectExpr(*keys, "kg AS crop_factor"), keys)


def expand_by_crop_entry(
    consumption: DataFrame, factors: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Add `crop`, repeating each food record per matching codebook entry whose crop has a factor.

    This reproduces the fan-out of joining to the factors without deduplication. Unmatched records
    appear once.
    """
    items = get_codebook_entries(codebook, "food").selectExpr(
        "code", "maps_to AS crop", "kind AS basket"
    )
    crop_lookup = prepare_lookup(
        items.join(factors.select("wave", "unit", "crop"), "crop")
    )
    return join_lookup(consumption, crop_lookup, ["basket", "code", "wave", "unit"])


def food_in_kg(
    consumption: DataFrame,
    factors: DataFrame,
    fallbacks: DataFrame,
    codebook: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Convert food quantities to kilograms and compute the price per kilogram.

    Uses the crop's factor, falling back to the unit's. If the input has no `crop` column, each item
    is mapped to its first crop in the codebook.
    """
    food = consumption.filter("basket = 'food'")
    if "crop" not in food.columns:
        item_crops = build_code_lookup(
            codebook, "food", {"code": "code"}, crop="maps_to"
        )
        food = join_lookup(food, item_crops, ["code"])
    unit_factors = fallbacks.selectExpr("unit", "kg AS unit_factor")
    with_factors = join_lookup(_with_crop_factor(food, factors), unit_factors, ["unit"])
    quoted_price = f"if({rules.in_waves(lambda wave: wave.quoted_price_fallback)}, market_price, NULL)"
    return with_columns(
        with_factors, to_kg="coalesce(crop_factor, unit_factor)"
    ).select(
        "row_id",
        "wave",
        "hh",
        "code",
        "to_kg",
        *alias_columns(
            **{f"{source}_kg": f"{source}_quant * to_kg" for source in FOOD_SOURCES},
            price=ratio(
                f"coalesce(purch_value, {quoted_price})", "purch_quant * to_kg"
            ),
        ),
    )


def harvest_in_kg(
    harvest: DataFrame, factors: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Convert each harvest total and its uses to kilograms.

    Each use is capped at the total. `total2_kg` is the sum of the uses and, in configured seasons,
    the fallback for a missing total. Quantities that cannot be converted are assumed to be in
    kilograms.
    """
    is_own_factor_season = rules.in_seasons(lambda wave: wave.own_factor_seasons)
    use_reported_factor = (
        f"{is_in('unit', SELF_REPORTED_UNITS)} AND {is_own_factor_season}"
    )
    records = with_columns(
        _with_crop_factor(harvest, factors),
        to_kg=f"coalesce(if({use_reported_factor}, NULL, crop_factor), {_REPORTED_FACTOR_EXPR})",
    )
    use_columns = [f"{use}_kg" for use in HARVEST_USES]
    capped = cap_to_total(
        scale(records, HARVEST_QUANTITIES, "to_kg", "_kg"), use_columns, "total_kg"
    )
    with_totals = with_columns(
        capped, total2_kg=coalesce(row_sum(*use_columns, zero_as_null=True), "total_kg")
    )
    fallback_total = (
        f"if({rules.in_seasons(lambda w: w.total_from_uses_seasons)}, total2_kg, NULL)"
    )
    return with_totals.selectExpr(
        "row_id",
        "wave",
        "season",
        "hh",
        "plot",
        "crop",
        "to_kg",
        f"coalesce(total_kg, {fallback_total}, total) AS total_kg",
        *(f"coalesce({use}_kg, {use}) AS {use}_kg" for use in HARVEST_USES),
        "total2_kg",
        "value_sells",
        "trans_cost",
        "sell AS sell_units",
    )
