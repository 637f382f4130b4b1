"""Livestock prices, income and wealth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import totals
from hearthstat.functions.arithmetic import array_sum, row_sum
from hearthstat.functions.expressions import case_when, alias_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.quantiles import median, summarize
from hearthstat.operators.relational import union_by_name
from hearthstat.operators.skew import join_lookup
from hearthstat.operators.variables import fill_with_mean
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

SPECIES_KEYS = ["wave", "size_class", "species"]
_TRADES = ("bought", "sold")


def livestock_prices(herds: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute median purchase and sale prices per animal for each species.

    Prices for untraded species are imputed with the mean of their size class.
    """
    is_unit_price = rules.in_waves(lambda wave: wave.prices_per_animal)
    price_exprs = {
        t: f"if({is_unit_price}, {t}_value, try_divide({t}_value, {t}))"
        for t in _TRADES
    }
    median_exprs = {f"p_{trade}": median(price) for trade, price in price_exprs.items()}
    count_exprs = {
        f"{trade}_reports": f"count({price})" for trade, price in price_exprs.items()
    }
    species_prices = materialize(
        summarize(herds, SPECIES_KEYS, median_exprs | count_exprs)
    )
    return fill_with_mean(species_prices, list(median_exprs), ["wave", "size_class"])


def value_herds(
    herds: DataFrame, prices: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each herd's annual sales (`revenue`) and its value at the sale price (`wealth`)."""
    annualization_factors = {
        "small": rules.per_wave(lambda wave: wave.small_stock_recall),
        "poultry": rules.per_wave(lambda wave: wave.poultry_recall),
    }
    sales = f"if({rules.in_waves(lambda w: w.prices_per_animal)}, sold * p_sold, sold_value)"
    return join_lookup(herds, prices, SPECIES_KEYS).selectExpr(
        *HOUSEHOLD_KEYS,
        f"{sales} * {case_when('size_class', annualization_factors, '1')} AS revenue",
        "head * p_sold AS wealth",
    )


def livestock_account(
    valued_herds: DataFrame,
    hh_records: DataFrame,
    animal_produce: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute livestock revenue, cost, profit and wealth per household; zero amounts become null.

    Revenue includes animals sold, products sold and products consumed at home. Extension fees are
    reported, with duplicate records for an adviser averaged, but are not included in cost.
    """
    own_consumption = animal_produce.filter(
        rules.in_waves(lambda wave: wave.own_animal_use == "food")
    )
    costs = hh_records.filter("form = 'animal_cost'")
    by_adviser = hh_records.filter("form = 'extension'").groupBy(
        *HOUSEHOLD_KEYS, "code"
    )
    components = [
        valued_herds,
        _product_revenue(hh_records, rules),
        own_consumption.selectExpr(*HOUSEHOLD_KEYS, "animal_own AS revenue"),
        costs.select(*HOUSEHOLD_KEYS, *alias_columns(cost=array_sum("costs"))),
        by_adviser.agg(*alias_columns(fees="avg(fee) FILTER (WHERE code IS NOT NULL)")),
    ]
    household_totals = (
        union_by_name(components)
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(*totals("revenue", "cost", "wealth", "fees"))
    )
    if rules.complete_livestock_only:
        household_totals = household_totals.filter(
            "revenue <> 0 AND cost <> 0 AND wealth <> 0"
        )
    return household_totals.selectExpr(
        *HOUSEHOLD_KEYS,
        "nullif(revenue, 0) AS revenue_lvstk",
        "nullif(cost, 0) AS cost_lvstk",
        "if(revenue = 0 AND cost = 0, NULL, revenue - cost) AS profit_lvstk",
        "nullif(wealth, 0) AS wealth_lvstk",
        "fees AS extension_fees",
    )


def _product_revenue(hh_records: DataFrame, rules: Rules) -> DataFrame:
    is_monthly = rules.in_waves(lambda wave: wave.monthly_animal_products)
    includes_own_use = rules.in_waves(lambda wave: wave.own_animal_use == "products")
    revenue = row_sum(
        f"if({is_monthly}, 12 * month_sales, NULL)",
        *(
            f"if({is_monthly}, NULL, {sales})"
            for sales in ("meat_sold", "milk_sold", "4 * egg_sold")
        ),
        f"if({includes_own_use}, 12 * month_c, NULL)",
    )
    return hh_records.filter("form = 'animal_product'").select(
        *HOUSEHOLD_KEYS, *alias_columns(revenue=revenue)
    )
