"""Spatial food price indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, log

from hearthstat.measures.consumption import annualize_spending
from hearthstat.operators.relational import join_group_stats
from hearthstat.operators.variables import share_of_total
from hearthstat.rules import STANDARD, Rules

_ITEM_KEYS = ["wave", "code"]


def compute_food_budget_shares(
    consumption: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each item's share (`weight`) of total food consumption per wave.

    Consumption includes purchases, own production and gifts.
    """
    food = annualize_spending(
        consumption.filter("basket = 'food' AND code IS NOT NULL"), rules
    )
    item_totals = (
        food.groupBy(_ITEM_KEYS)
        .agg(expr("sum(purch + own + gift) AS spent"))
        .filter("spent > 0")
    )
    return share_of_total(item_totals, "spent", "weight", ["wave"]).drop("spent")


def compute_food_price_index(prices: DataFrame, budget_shares: DataFrame) -> DataFrame:
    """Compute each location's weighted geometric mean of local-to-national median price ratios.

    Only items with positive local and national prices are included. `items` is their count and
    `coverage` is their combined budget share.
    """
    positive_prices = prices.filter("price > 0")
    national = positive_prices.filter("geo_level = 'nation'").selectExpr(
        *_ITEM_KEYS, "price AS national_price"
    )
    local = positive_prices.filter("geo_level <> 'nation'")
    matched = join_group_stats(
        local, national.join(budget_shares, _ITEM_KEYS), _ITEM_KEYS
    ).dropna(subset="weight")
    log_ratio = log("price") - log("national_price")
    return matched.groupBy("wave", "geo_level", "place").agg(
        count("*").alias("items"),
        F.sum("weight").alias("coverage"),
        exp(F.sum(col("weight") * log_ratio) / F.sum("weight")).alias("price_index"),
    )
