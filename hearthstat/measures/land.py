"""Impute land values for all waves from the waves with owner-reported values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total
from hearthstat.functions.arithmetic import ratio, recode
from hearthstat.functions.expressions import (
    case_when,
    with_columns,
    explode_cases,
    first_non_null,
    label_of_first_non_null,
    literal,
    alias_columns,
)
from hearthstat.functions.text import cell_label
from hearthstat.measures.geography import HOUSEHOLD_KEYS, with_geography
from hearthstat.operators.ordered import forward_fill
from hearthstat.operators.quantiles import median, summarize
from hearthstat.operators.relational import (
    lookup_at_levels,
    copy_donor_rows,
    constant_table,
)
from hearthstat.operators.trimming import QuantileCutoff, flag_outliers
from hearthstat.rules import STANDARD, LandCells, Rules

ATTRIBUTES = (
    "distance",
    "tenure",
    "usage_a",
    "usage_b",
    "quality",
    "water_source",
    "topography",
    "certificate",
)
# "Other" is uninformative, so it maps to null. Two topography codes are merged into one category.
ATTRIBUTE_RECODES = {
    "usage_a": {96: None},
    "usage_b": {96: None},
    "tenure": {6: None},
    "topography": {6: None, 4: 3},
}
SIZE_TRIM_QUANTILE = 0.99
PRICE_TRIM_QUANTILES = (0.05, 0.95)
# Geographic levels, in fallback order, whose median price is used when no similar parcel exists.
GEO_LEVELS = {"county": "county", "district": "district", "nation": "'all'"}
VALID_PRICE_PREDICATE = "NOT outlier AND p_acre IS NOT NULL"

_FORWARD_FILL_KEYS = ("county", "quality")
_PRICE_CELL_KEYS = ("geo_level", "cell")


def _cells_by_wave(rules: Rules) -> dict[int, LandCells]:
    return {wave.year: wave.land_cells for wave in rules.waves if wave.land_cells}


def _attribute_cell_expr(wave_column: str, rules: Rules) -> str:
    return case_when(
        wave_column, {y: cell_label(c.traits) for y, c in _cells_by_wave(rules).items()}
    )


def _fallback_cell_exprs(wave_column: str, rules: Rules) -> dict[str, str]:
    """Build expressions for progressively coarser parcel groups, named `group1`, `group2`, ..."""
    labels_by_group: dict[str, dict[int, str]] = {}
    for year, cells in _cells_by_wave(rules).items():
        for index, group in enumerate(cells.carry_groups, start=1):
            labels_by_group.setdefault(f"group{index}", {})[year] = cell_label(
                [*_FORWARD_FILL_KEYS, *group]
            )
    return {
        name: case_when(wave_column, labels) for name, labels in labels_by_group.items()
    }


def _all_level_exprs(wave_column: str, rules: Rules) -> dict[str, str]:
    return {
        "traits": _attribute_cell_expr(wave_column, rules),
        **_fallback_cell_exprs(wave_column, rules),
        **GEO_LEVELS,
    }


def screen_parcels(
    parcels: DataFrame, geography: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return owned parcels with size, price per acre, recoded attributes, location and `outlier`.

    In waves with reported values, parcels are flagged as outliers based on size, price per acre
    or value-to-rent ratio.
    """
    size = "coalesce(size_gps, size_reported)"
    owned = with_columns(
        parcels.filter("owned"),
        land_size=size,
        p_acre=ratio("nullif(sell_value, 0)", size),
        value_to_rent=ratio("nullif(sell_value, 0)", "rent_1year"),
        **{name: recode(name, codes) for name, codes in ATTRIBUTE_RECODES.items()},
    )
    has_reported_values = rules.in_waves(lambda wave: wave.land_cells)
    cutoffs = [
        QuantileCutoff("land_size", high=SIZE_TRIM_QUANTILE, where=has_reported_values),
        QuantileCutoff("p_acre", *PRICE_TRIM_QUANTILES, where=has_reported_values),
        QuantileCutoff(
            "value_to_rent", *PRICE_TRIM_QUANTILES, where=has_reported_values
        ),
    ]
    if any(wave.parcel_places_from for wave in rules.waves):
        wave_pairs = [
            (wave.year, wave.parcel_places_from or wave.year) for wave in rules.waves
        ]
        donors = constant_table(parcels.sparkSession, ["target", "donor"], wave_pairs)
        geography = copy_donor_rows(geography, donors, "wave")
    return with_geography(
        flag_outliers(owned, ["wave"], outlier=cutoffs), geography
    ).select(
        "row_id",
        *HOUSEHOLD_KEYS,
        "district",
        "county",
        "land_size",
        "sell_value",
        "p_acre",
        "value_to_rent",
        "outlier",
        *ATTRIBUTES,
    )


def _median_prices(
    screened: DataFrame, levels: Mapping[str, str], rules: Rules
) -> DataFrame:
    valid_parcels = screened.filter(
        f"{VALID_PRICE_PREDICATE} AND {rules.in_waves(lambda w: w.land_cells)}"
    )
    observations = valid_parcels.select(
        "wave", "p_acre", explode_cases(_PRICE_CELL_KEYS, levels)
    )
    agg_exprs = {"price": median("p_acre"), "reports": "count(*)"}
    return summarize(observations, ["wave", *_PRICE_CELL_KEYS], agg_exprs)


def fit_land_prices(screened: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute the median price per acre for each attribute cell and geographic area."""
    return _median_prices(
        screened, {"traits": _attribute_cell_expr("wave", rules), **GEO_LEVELS}, rules
    )


def fit_group_prices(screened: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Like `fit_land_prices`, but also include the fallback groups between cell and county."""
    return _median_prices(screened, _all_level_exprs("wave", rules), rules)


def select_parcels_to_price(screened: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Drop outlier parcels and add `price_wave`, the wave whose median prices apply."""
    price_wave = rules.per_wave(lambda wave: wave.land_prices_from or wave.year)
    return with_columns(screened.filter("NOT outlier"), price_wave=price_wave)


def impute_prices_by_forward_fill(
    parcels: DataFrame, prices: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Impute `price_hat` from the cell median, forward-filling gaps from similar parcels.

    Remaining gaps fall back to the geographic median. `origin` records the source of the price,
    and `fill_step` is the zero-based index of the step that supplied it.
    """
    levels = {"traits": _attribute_cell_expr("price_wave", rules), **GEO_LEVELS}
    medians = prices.withColumnRenamed("wave", "price_wave")
    with_medians = lookup_at_levels(
        parcels, medians, ["price_wave"], levels, ["price"], _PRICE_CELL_KEYS
    )
    group_exprs = _fallback_cell_exprs("price_wave", rules)
    partition_key_sets = [
        ["wave", "price_wave", *_FORWARD_FILL_KEYS, group] for group in group_exprs
    ]
    filled = forward_fill(
        with_columns(with_medians, **group_exprs), "price_traits", partition_key_sets
    )

    geo_price_columns = {f"price_{level}": level for level in GEO_LEVELS}
    steps = {
        column: step
        for step, column in enumerate(
            geo_price_columns, start=len(partition_key_sets) + 1
        )
    }
    return with_columns(
        filled,
        price_hat=first_non_null(["price_traits", *geo_price_columns]),
        origin="CASE WHEN filled_by = 0 THEN 'traits' WHEN filled_by > 0 THEN 'carried' "
        f"ELSE {label_of_first_non_null(geo_price_columns)} END",
        fill_step=first_non_null(["filled_by", label_of_first_non_null(steps)]),
    ).select(*parcels.columns, "price_hat", "origin", "fill_step")


def impute_prices_by_median(
    parcels: DataFrame, prices: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Impute `price_hat` from the median of the most granular parcel group that has `donors`.

    `prices` comes from `fit_group_prices`. Unlike forward fill, this is independent of row order.
    """
    levels = _all_level_exprs("price_wave", rules)
    medians = prices.withColumnRenamed("wave", "price_wave")
    value_columns = ["price", "reports"]
    with_medians = lookup_at_levels(
        parcels, medians, ["price_wave"], levels, value_columns, _PRICE_CELL_KEYS
    )
    steps = {f"price_{level}": step for step, level in enumerate(levels)}
    return with_medians.select(
        *parcels.columns,
        *alias_columns(
            price_hat=first_non_null(steps),
            donors=first_non_null(f"reports_{level}" for level in levels),
            fill_step=label_of_first_non_null(steps),
        ),
    )


def build_fill_report(priced: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Count the parcels that remain `unpriced` after each imputation step, per wave."""
    steps = list(_all_level_exprs("price_wave", rules))
    unpriced_exprs = {
        step: f"count(*) - count_if(fill_step <= {i})" for i, step in enumerate(steps)
    }
    counts = priced.groupBy("wave").agg(
        *alias_columns(parcels="count(*)", **unpriced_exprs)
    )
    rows = {index: (literal(step), step) for index, step in enumerate(steps)}
    return counts.select(
        "wave", "parcels", explode_cases(["fill_step", "step_name", "unpriced"], rows)
    )


def price_growth_expr(rules: Rules = STANDARD) -> str:
    """Build an expression for the inflation factor from a parcel's `price_wave` to its `wave`."""
    current_index, base_index = (
        rules.per_wave(lambda w: w.price_index, column)
        for column in ("wave", "price_wave")
    )
    return f"({current_index} / {base_index})"


def impute_land_value(priced: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Total each household's parcels, acres, reported value and imputed value at current prices."""
    return priced.groupBy(*HOUSEHOLD_KEYS).agg(
        *alias_columns(
            parcel_count="count(*)",
            acres=total("land_size"),
            reported_value=total("sell_value"),
            land_value_hat=total(f"land_size * price_hat * {price_growth_expr(rules)}"),
        )
    )
