"""Approximate statistics with documented error, for exploring very large survey modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.analysis.inequality import WAVE_MEASURE_KEYS, shift_to_positive
from hearthstat.functions.expressions import (
    array_of,
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.measures.assembly import TOTALS
from hearthstat.measures.geography import explode_geo_levels
from hearthstat.measures.prices import FOOD_PRICE_KEYS
from hearthstat.operators.statistics import melt

TRIM_PERMILLES = (10, 25, 500, 975, 990, 995)


def approx_trim_bounds(
    consumption: DataFrame,
    permilles: Sequence[int] = TRIM_PERMILLES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate purchase quantiles per wave and basket, with rank error at most 1 / `accuracy`."""
    probabilities = array_of(literal(permille / 1000) for permille in permilles)
    purchases = consumption.filter("purch_value IS NOT NULL").groupBy("wave", "basket")
    quantiles = purchases.agg(
        *alias_columns(
            n="count(*)",
            bounds=f"percentile_approx(purch_value, {probabilities}, {accuracy})",
        )
    )
    bounds = {permille: ("n", f"bounds[{i}]") for i, permille in enumerate(permilles)}
    return quantiles.select(
        "wave", "basket", explode_cases(["permille", "n", "bound"], bounds)
    )


def approx_consumer_prices(
    prices_with_geo: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate median food prices per geographic level in one pass (rank error 1 / `accuracy`)."""
    agg_exprs = alias_columns(
        price=f"percentile_approx(price, 0.5, {accuracy})", reports="count(*)"
    )
    return explode_geo_levels(prices_with_geo).groupBy(*FOOD_PRICE_KEYS).agg(*agg_exprs)


def approx_gini(panel: DataFrame, bin_width: float = 0.005) -> DataFrame:
    """Estimate Gini and top-decile share from a histogram, without sorting or shuffling raw values.

    Bins have relative width `bin_width` and hold exact counts and sums. Only within-bin variation
    is lost, so the error in both estimates is less than half of `bin_width`.
    """
    values = melt(panel, list(TOTALS), ["wave"]).filter("value IS NOT NULL")
    bins = (
        shift_to_positive(values, WAVE_MEASURE_KEYS)
        .groupBy(
            *WAVE_MEASURE_KEYS,
            *alias_columns(bin=f"floor(ln(value) / {literal(bin_width)})"),
        )
        .agg(*alias_columns(size="count(*)", amount="sum(value)"))
    )
    partition_clause = "PARTITION BY wave, measure"
    ranked = with_columns(
        bins,
        n=f"sum(size) OVER ({partition_clause})",
        above=f"sum(size) OVER ({partition_clause} ORDER BY bin DESC) - size",
    )
    top_decile_count = "greatest(least((n + 9) DIV 10 - above, size), 0)"
    return ranked.groupBy(*WAVE_MEASURE_KEYS, "n").agg(
        *alias_columns(
            gini="greatest(sum(amount * (n - 2 * above - size)) / (n * sum(amount)), 0)",
            top_share=f"least(sum(amount * ({top_decile_count} / size)) / sum(amount), 1)",
        )
    )


def approx_item_reach(consumption: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct households per item and wave with HyperLogLog (about 1% error).

    A household counts once per wave, so the `all` row is the sum of the per-wave estimates.
    """
    distinct_households = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(hh), {precision}))"
    )
    grouped = consumption.filter("code IS NOT NULL").groupBy("basket", "code", "wave")
    wave_counts = grouped.agg(
        *alias_columns(line_count="count(*)", households=distinct_households)
    )
    labelled = with_columns(
        wave_counts, wave_label="explode(array(string(wave), 'all'))"
    )
    return labelled.groupBy("basket", "code", "wave_label").agg(
        *alias_columns(line_count="sum(line_count)", households="sum(households)")
    )
