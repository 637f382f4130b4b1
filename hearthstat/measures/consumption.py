"""Annual consumption from item-level spending."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total
from hearthstat.functions.arithmetic import ratio, row_sum
from hearthstat.functions.expressions import (
    case_when,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.money import with_month_index
from hearthstat.rules import STANDARD, Rules

# The recall period is a week for food, a month for non-durables and a year for durables.
PERIODS_PER_YEAR = {"food": 52, "nondurable": 12, "durable": 1}
BASKET_COLUMNS = {"food": "cfood", "nondurable": "cnodur", "durable": "cdur"}
# Inclusive range of food codes for meat, fish, eggs and milk.
ANIMAL_PRODUCE = (117, 125)


def annualize_spending(consumption: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add each item's annual value purchased (`purch`), produced (`own`) and received (`gift`)."""
    periods = case_when(
        "basket", {basket: str(n) for basket, n in PERIODS_PER_YEAR.items()}
    )
    purchases_only = (
        f"basket = 'durable' AND {rules.in_waves(lambda w: w.durables_bought_only)}"
    )
    food_away_value = "if(basket = 'food', coalesce(away_value, 0), 0)"
    return with_columns(
        consumption,
        purch=f"(coalesce(purch_value, 0) + {food_away_value}) * {periods}",
        own=f"if({purchases_only}, 0, coalesce(own_value, 0)) * {periods}",
        gift=f"if({purchases_only}, 0, coalesce(gift_value, 0)) * {periods}",
    )


def _animal_produce_predicate() -> str:
    min_code, max_code = ANIMAL_PRODUCE
    return f"basket = 'food' AND code BETWEEN {min_code} AND {max_code}"


def consumption_account(consumption: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute annual household consumption by basket and source in a single aggregation.

    A basket with no line items for the household is null rather than 0.
    """
    exprs_by_suffix = {
        "": "purch + own + gift",
        "_purch": "purch",
        "_own": "own",
        "_gift": "gift",
        "_nogift": "purch + own",
    }
    agg_exprs = {
        column + suffix: f"sum({expr}) FILTER (WHERE basket = {literal(basket)})"
        for basket, column in BASKET_COLUMNS.items()
        for suffix, expr in exprs_by_suffix.items()
    }
    by_household = annualize_spending(consumption, rules).groupBy(*HOUSEHOLD_KEYS)
    return by_household.agg(
        *alias_columns(
            **agg_exprs,
            animal_own=f"sum(own) FILTER (WHERE {_animal_produce_predicate()})",
        )
    )


def value_own_animal_produce(
    consumption: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """For each household that consumes animal products, sum the annual home-produced value."""
    line_items = annualize_spending(
        consumption.filter(_animal_produce_predicate()), rules
    )
    return line_items.groupBy(*HOUSEHOLD_KEYS).agg(
        *alias_columns(animal_own=total("own"))
    )


def deflate_consumption(
    account: DataFrame, cover: DataFrame, codebook: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Convert food plus non-durables to constant dollars by both wave and monthly price index."""
    nominal = account.select(
        *HOUSEHOLD_KEYS,
        *alias_columns(nominal=row_sum("cfood", "cnodur", zero_as_null=True)),
    )
    return with_month_index(nominal, cover, codebook).select(
        *HOUSEHOLD_KEYS,
        "nominal",
        *alias_columns(usd_by_wave=ratio("nominal", rules.deflator)),
        "month_index",
        *alias_columns(
            usd_by_month=ratio(
                f"nominal / {literal(rules.exchange_rate)}", "month_index"
            )
        ),
    )
