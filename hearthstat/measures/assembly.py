"""Assemble the accounts into one trimmed row per household and wave, in constant dollars.

`scope` lists additional key columns, so that several versions of the accounts can be unioned
into one table and processed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.arithmetic import row_sum
from hearthstat.functions.expressions import all_not_null, with_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.money import deflate
from hearthstat.operators.skew import join_ids_first
from hearthstat.operators.trimming import (
    QuantileCutoff,
    flag_outliers,
    trim_rows,
    trim_values,
)
from hearthstat.operators.variables import divide, one_hot, shifted_log
from hearthstat.rules import STANDARD, Rules, Wave
from hearthstat.runtime import materialize

TOTALS = {
    "ctotal": ("cfood", "cnodur"),
    "inctotal": ("wage_total", "bs_profit", "crop_revenue", "profit_lvstk"),
    "wtotal": ("asset_value", "wealth_agrls", "land_value_hat"),
}
COMPONENTS = (
    *TOTALS["ctotal"],
    *TOTALS["inctotal"],
    "asset_value",
    "wealth_agrls",
    "wealth_lvstk",
    "land_value_hat",
)
# Amounts excluded from the totals but kept in the household dataset for other uses.
ADDITIONAL_AMOUNTS = (
    "cdur",
    "cfood_own",
    "cnodur_own",
    "cfood_gift",
    "cnodur_gift",
    "bs_revenue",
    "other_inc",
    "remittances",
    "crop_cost",
    "crop_profit",
    "rent_owner",
    "rent_tenant",
    "farm_capital",
    "stored_crops",
    "liquid_wealth",
)
# Alternative definitions of consumption, used for robustness checks.
CONSUMPTION_VARIANTS = {
    "ctotal_dur": ("cfood", "cnodur", "cdur"),
    "ctotal_own": ("cfood_own", "cnodur_own"),
    "ctotal_gift": ("cfood_gift", "cnodur_gift"),
}
HEAD_CHARACTERISTICS = ("sex", "age", "classeduc", "writeread", "familysize")
LOG_COLUMNS = {"lnc": "ctotal", "lncfood": "cfood", "lny": "inctotal", "lnw": "wtotal"}
# Listed in trimming order.
WEALTH_COMPONENTS = ("asset_value", "wealth_agrls", "wealth_lvstk")
RESERVES = ("other_inc", "stored_crops")
LIVESTOCK_PROFIT_TRIM_QUANTILES = (0.025, 0.975)
BUSINESS_LOSS_TRIM_QUANTILE = 0.025
TOTAL_TRIM_QUANTILES = (0.01, 0.99)


def _upper_cutoffs(
    rules: Rules, get_quantile: Callable[[Wave], float | None], *columns: str
) -> list[QuantileCutoff]:
    by_quantile = rules.cut_waves(get_quantile).items()
    return [
        QuantileCutoff(name, high=p, where=wave_filter)
        for name in columns
        for p, wave_filter in by_quantile
    ]


def join_accounts(
    geography: DataFrame, accounts: Sequence[DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join the amount columns of each account onto the households in `geography`."""
    keys = [*scope, *HOUSEHOLD_KEYS]
    joined = geography.select(*keys, "region", "urban", "cover_rows")
    for account in accounts:
        missing_columns = {*COMPONENTS, *ADDITIONAL_AMOUNTS} - {*joined.columns}
        amount_columns = [name for name in account.columns if name in missing_columns]
        joined = join_ids_first(
            joined, account.select(*keys, *amount_columns), keys, "left"
        )
    return joined


def trim_components(
    joined: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Null out wealth, reserve and livestock profit outliers, then drop earnings outliers."""
    group_keys = [*scope, "wave"]
    cutoffs_by_flag = {
        "_wealth": _upper_cutoffs(
            rules, lambda wave: wave.wealth_parts_cut, *WEALTH_COMPONENTS
        ),
        "_reserves": _upper_cutoffs(rules, lambda wave: wave.reserves_cut, *RESERVES),
        "_profit": [QuantileCutoff("profit_lvstk", *LIVESTOCK_PROFIT_TRIM_QUANTILES)],
    }
    trimmed = trim_values(materialize(joined), group_keys, **cutoffs_by_flag).drop(
        *cutoffs_by_flag
    )
    is_liquid = rules.in_waves(lambda wave: wave.reserves_are_liquid)
    adjusted = with_columns(
        trimmed,
        profit_lvstk="nullif(profit_lvstk, 0)",
        liquid_wealth=row_sum(
            "liquid_wealth", *(f"if({is_liquid}, {r}, NULL)" for r in RESERVES)
        ),
    )
    other_income_cutoffs = _upper_cutoffs(
        rules, lambda wave: wave.other_income_cut, "other_inc"
    )
    earnings_cutoffs = [
        *_upper_cutoffs(
            rules, lambda wave: wave.earnings_cut, "wage_total", "bs_profit"
        ),
        QuantileCutoff("bs_profit", low=BUSINESS_LOSS_TRIM_QUANTILE),
        *_upper_cutoffs(rules, lambda wave: wave.crop_revenue_cut, "crop_revenue"),
    ]
    filtered = flag_outliers(
        adjusted, group_keys, _other=other_income_cutoffs, _earner=earnings_cutoffs
    ).filter("NOT _earner")
    return with_columns(filtered, other_inc="if(_other, NULL, other_inc)").drop(
        "_other", "_earner"
    )


def compute_household_totals(
    components: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Total consumption, income and wealth in constant dollars; drop outliers and invalid rows.

    Income uses crop revenue rather than crop profit, and excludes rents and other income.
    """
    with_totals = with_columns(
        components,
        **{
            name: row_sum(*columns, zero_as_null=name != "wtotal")
            for name, columns in TOTALS.items()
        },
    )
    amount_columns = [
        name
        for name in with_totals.columns
        if name in (*TOTALS, *COMPONENTS, *ADDITIONAL_AMOUNTS)
    ]
    cutoffs = [
        QuantileCutoff("ctotal", *TOTAL_TRIM_QUANTILES),
        QuantileCutoff("wtotal", *TOTAL_TRIM_QUANTILES),
        QuantileCutoff("inctotal", low=TOTAL_TRIM_QUANTILES[0]),
        *_upper_cutoffs(rules, lambda wave: wave.income_cut, "inctotal"),
    ]
    trimmed = trim_rows(
        deflate(with_totals, amount_columns, rules), cutoffs, [*scope, "wave"]
    )
    requires_unique_cover = rules.in_waves(
        lambda wave: wave.last_filter == "repeated_cover"
    )
    return trimmed.filter(
        f"if({requires_unique_cover}, cover_rows = 1, {all_not_null(['ctotal', 'inctotal'])})"
    )


def add_model_variables(households: DataFrame) -> DataFrame:
    """Add per-capita totals, logs shifted per wave, age squared and dummy variables."""
    per_capita = divide(
        shifted_log(households, LOG_COLUMNS, ["wave"]),
        list(TOTALS),
        "familysize",
        "_cap",
    )
    with_sex = one_hot(
        with_columns(per_capita, age_sq="bigint(age) * age"), "sex", {"female": 2}
    )
    return one_hot(with_sex, "region", {f"region{code}": code for code in (2, 3, 4)})


def assemble_waves(
    components: DataFrame, demographics: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build the household dataset for all waves.

    It contains totals, components, household head characteristics and model variables.
    """
    head_characteristics = demographics.select(*HOUSEHOLD_KEYS, *HEAD_CHARACTERISTICS)
    households = with_columns(
        join_ids_first(
            compute_household_totals(components, rules),
            head_characteristics,
            HOUSEHOLD_KEYS,
            "left",
        ),
        **{name: row_sum(*columns) for name, columns in CONSUMPTION_VARIANTS.items()},
    )
    return add_model_variables(materialize(households))
