"""Median prices by location, and harvest valuation at those prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.arithmetic import null_outside, ratio, row_sum
from hearthstat.functions.expressions import (
    all_not_null,
    with_columns,
    explode_cases,
    first_non_null,
    label_of_first_non_null,
    alias_columns,
)
from hearthstat.measures.codebook import build_code_lookup
from hearthstat.measures.geography import (
    PRICE_LEVELS,
    explode_geo_levels,
    with_geography,
)
from hearthstat.measures.units import HARVEST_QUANTITIES
from hearthstat.operators.quantiles import median, summarize
from hearthstat.operators.relational import (
    lookup_at_levels,
    copy_donor_rows,
    constant_table,
    coalesce_tables,
    join_modules,
)
from hearthstat.operators.trimming import QuantileCutoff, trim_rows
from hearthstat.rules import SEASONS, STANDARD, Rules
from hearthstat.runtime import materialize

# A median sale price per kilogram outside this range is treated as a unit error.
PLAUSIBLE_PRICE_RANGE = (50, 10_000)
UNIT_PRICE_TRIM_QUANTILE = 0.975
PATCHED_SEASON = 2
# Producer and consumer prices; crossed with the four geographic levels they give eight price bases.
PRICE_KINDS = ("p_sell", "p_c")
PRICE_BASES = tuple(f"{kind}_{level}" for kind in PRICE_KINDS for level in PRICE_LEVELS)
# Harvest retained for sowing is excluded because it is an input, not revenue.
UNSOLD_USES = ("gift", "cons", "food_prod", "animal", "store")

FOOD_PRICE_KEYS = ["wave", "code", "geo_level", "place"]
CROP_PRICE_KEYS = ["wave", "season", "crop", "geo_level", "place"]


def get_food_prices_with_geography(food: DataFrame, geography: DataFrame) -> DataFrame:
    """Return non-null food prices joined to the purchasing household's geography."""
    prices = food.select("wave", "hh", "code", "price").filter(
        all_not_null(["code", "price"])
    )
    return with_geography(prices, geography).drop("hh", "region", "urban")


def consumer_prices(food: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute the exact median price per kilogram by item, wave, geographic level and location.

    Prices cluster on a few values, so identical reports from one location are pre-aggregated into
    counts before the rows are exploded to the four levels.
    """
    reports = get_food_prices_with_geography(food, geography)
    report_counts = materialize(
        reports.groupBy(reports.columns).agg(*alias_columns(copies="count(*)"))
    )
    aggregations = {"price": median("price"), "reports": "sum(copies)"}
    return summarize(
        explode_geo_levels(report_counts),
        FOOD_PRICE_KEYS,
        aggregations,
        copies="copies",
    )


def producer_prices(harvest_with_geo: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute the exact median sale price per kilogram by crop, season and location.

    In configured seasons, each crop's highest unit prices are trimmed first. Implausible medians
    are set to null.
    """
    per_local_unit = rules.in_seasons(lambda wave: wave.price_per_local_unit_seasons)
    unit_price = ratio("value_sells", f"if({per_local_unit}, sell_units, sell_kg)")
    sales = with_columns(harvest_with_geo, price=unit_price).filter(
        "crop IS NOT NULL AND price IS NOT NULL"
    )
    should_trim = rules.in_seasons(lambda wave: wave.trimmed_price_seasons)
    cutoff = QuantileCutoff("price", high=UNIT_PRICE_TRIM_QUANTILE, where=should_trim)
    trimmed_sales = trim_rows(sales, [cutoff], ["wave", "season", "crop"])
    aggregations = {"price": median("price"), "reports": "count(*)"}
    medians = summarize(
        explode_geo_levels(trimmed_sales), CROP_PRICE_KEYS, aggregations
    )
    return with_columns(medians, price=null_outside("price", *PLAUSIBLE_PRICE_RANGE))


def build_crop_price_table(
    producer: DataFrame,
    consumer: DataFrame,
    codebook: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Join producer (`p_sell`) and consumer (`p_c`) prices, filling nulls in each from the other.

    National prices are then overridden by donor crop prices, and finally by manual patches.
    """
    wave_sources = [(w.year, w.producer_prices_from or w.year) for w in rules.waves]
    donor_waves = constant_table(
        producer.sparkSession, ["target", "donor"], wave_sources
    )
    sale_prices = copy_donor_rows(
        producer.filter("price IS NOT NULL"), donor_waves, "wave"
    )
    purchase_prices = with_columns(
        consumer.join(_map_crops_to_food_items(codebook, rules), "code"),
        season=f"explode(array{SEASONS})",
    )
    price_tables = [
        df.selectExpr(*CROP_PRICE_KEYS, f"price AS {kind}")
        for kind, df in zip(PRICE_KINDS, (sale_prices, purchase_prices))
    ]
    prices = with_columns(
        join_modules(price_tables, CROP_PRICE_KEYS),
        p_sell="coalesce(p_sell, p_c)",
        p_c="coalesce(p_c, p_sell)",
    )

    donor_crops = build_code_lookup(
        codebook, "donor", {"target": "term"}, donor="maps_to"
    )
    donor_prices = copy_donor_rows(
        prices.filter("geo_level = 'nation'"), donor_crops, "crop"
    )
    patches = build_code_lookup(
        codebook, "price_patch", {"wave": "code", "crop": "term"}, price="amount"
    )
    patch_prices = patches.dropna().selectExpr(
        "wave",
        f"{PATCHED_SEASON} AS season",
        "crop",
        "'nation' AS geo_level",
        "'all' AS place",
        *(f"price AS {kind}" for kind in PRICE_KINDS),
    )
    return coalesce_tables([patch_prices, donor_prices, prices], CROP_PRICE_KEYS)


def _map_crops_to_food_items(codebook: DataFrame, rules: Rules) -> DataFrame:
    """Map each crop to the food item used as its price proxy."""
    if rules.last_food_entry_wins:
        passthrough_columns = {name: name for name in ("row_id", "kind", "maps_to")}
        codebook = build_code_lookup(
            codebook, "food", {"code": "code"}, "-row_id", **passthrough_columns
        )
    return build_code_lookup(codebook, "food", {"crop": "maps_to"}, code="code")


def resolve_prices(harvest_with_geo: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `finest_level` and the eight `PRICE_BASES`, falling back to coarser geographic levels."""
    join_keys = ["wave", "season", "crop"]
    joined = lookup_at_levels(
        harvest_with_geo,
        prices,
        join_keys,
        PRICE_LEVELS,
        PRICE_KINDS,
        ("geo_level", "place"),
    )
    fine_to_coarse = list(reversed(PRICE_LEVELS))
    fallbacks = {
        f"{kind}_{level}": first_non_null(
            f"{kind}_{fallback}" for fallback in fine_to_coarse[i:]
        )
        for kind in PRICE_KINDS
        for i, level in enumerate(fine_to_coarse)
    }
    finest_level = label_of_first_non_null(
        {f"p_sell_{level}": level for level in fine_to_coarse}
    )
    return with_columns(joined, **fallbacks, finest_level=finest_level)


def value_harvest(
    priced_harvest: DataFrame,
    bases: Sequence[str] = PRICE_BASES,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Value the total harvest and each use, returning one row per record and price `basis`.

    `total2_value` is the unsold value plus reported sales; `total3_value` is the unsold value plus
    sales at the median producer price. `revenue` is whichever is configured for the record's wave.
    """
    price_columns = {
        basis: (basis, f"p_sell_{basis.rpartition('_')[2]}") for basis in bases
    }
    exploded = priced_harvest.select(
        "*", explode_cases(["basis", "price", "sale_price"], price_columns)
    )
    valued = with_columns(
        exploded,
        **{f"{name}_value": f"{name}_kg * price" for name in HARVEST_QUANTITIES},
    )
    unsold_columns = [f"{use}_value" for use in UNSOLD_USES]
    with_totals = with_columns(
        valued,
        total2_value=row_sum(*unsold_columns, "value_sells", zero_as_null=True),
        total3_value=row_sum(
            *unsold_columns, "sell_kg * sale_price", zero_as_null=True
        ),
    )
    use_median_price = rules.in_waves(lambda wave: wave.sales_at_median_price)
    fallback_value = f"if({rules.in_seasons(lambda w: w.value_from_total_seasons)}, total_value, NULL)"
    revenue = f"coalesce(if({use_median_price}, total3_value, total2_value), {fallback_value})"
    return with_columns(with_totals, revenue=revenue).drop("price", "sale_price")
