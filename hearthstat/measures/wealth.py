"""The wealth account: household assets, farm wealth and land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.aggregates import total
from hearthstat.functions.arithmetic import row_sum
from hearthstat.functions.expressions import with_columns, alias_columns, is_in
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import join_modules
from hearthstat.rules import STANDARD, Rules

# Asset items, as labels in the earlier waves and as codes in the later ones.
LAND_ITEMS = ("Land", "3")
LIQUID_ITEMS = ("Other Buildings", "Land", "Jewelry and Watches", "2", "3", "15")


def compute_household_assets(
    hh_records: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the value of each household's non-land assets and of its liquid assets."""
    is_included = f"NOT {is_in('item', LAND_ITEMS)} OR {is_in('item', rules.land_items_in_assets)}"
    is_saleable = f"NOT {is_in('item', rules.illiquid_land_items)}"
    liquid_total = f"sum(asset_value) FILTER (WHERE {is_in('item', LIQUID_ITEMS)} AND ({is_saleable}))"
    households = hh_records.filter("form = 'asset'").groupBy(*HOUSEHOLD_KEYS)
    return households.agg(
        *alias_columns(
            asset_value=total("asset_value", is_included),
            liquid_asset=f"nullif({liquid_total}, 0)",
        )
    )


def wealth_account(
    assets: DataFrame,
    farm_wealth: DataFrame,
    land: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join assets, farm wealth and land, and add `liquid_wealth` (liquid assets plus livestock)."""
    keys = [*scope, *HOUSEHOLD_KEYS]
    accounts = [
        assets,
        farm_wealth.select(*keys, "wealth_agrls", "wealth_lvstk", "farm_capital"),
        land.select(*keys, "land_value_hat"),
    ]
    liquid_wealth = row_sum("liquid_asset", "wealth_lvstk")
    return with_columns(join_modules(accounts, keys), liquid_wealth=liquid_wealth)
