"""Distribution and composition of consumption, income and wealth."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hearthstat.functions.expressions import (
    with_columns,
    explode_cases,
    literal,
    alias_columns,
)
from hearthstat.functions.text import format_stat
from hearthstat.measures.assembly import (
    LIVESTOCK_PROFIT_TRIM_QUANTILES,
    TOTAL_TRIM_QUANTILES,
    TOTALS,
)
from hearthstat.operators.quantiles import Quantile, summarize
from hearthstat.operators.relational import join_group_stats, complete_grid
from hearthstat.operators.statistics import GINI_FLOOR, describe, gini, melt
from hearthstat.operators.trimming import QuantileCutoff, trim_rows, trim_values
from hearthstat.operators.variables import divide
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize, register_module_by_value

# Unlike the estimation samples, these filters use the household's location in each wave.
AREA_FILTERS = {"national": "true", "rural": "urban = 0", "urban": "urban = 1"}
REPORTED_COMPONENTS = (
    "cfood",
    "cnodur",
    "crop_revenue",
    "bs_profit",
    "profit_lvstk",
    "wage_total",
    "asset_value",
    "land_value_hat",
    "wealth_lvstk",
    "farm_capital",
)
HOLDING_COLUMNS = ("asset_value", "wealth_lvstk", "farm_capital")
WAVE_MEASURE_KEYS = ["wave", "measure"]
_AVERAGE_LABEL = "Average"

register_module_by_value(__name__)


def _explode_by_area(panel: DataFrame) -> DataFrame:
    return panel.select(
        "*", explode_cases(["subsample", "in_area"], AREA_FILTERS)
    ).where("in_area")


def inequality_table(panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute the mean and Gini of household and per capita totals by area and wave.

    The `Average` rows are unweighted means of the per-wave statistics, not pooled estimates.
    """
    measures = [*TOTALS, *(f"{name}_cap" for name in TOTALS)]
    per_capita = divide(panel, list(TOTALS), "familysize", "_cap")
    values = melt(_explode_by_area(per_capita), measures, ["subsample", "wave"])
    wave_stats = gini(
        values, "value", ["subsample", *WAVE_MEASURE_KEYS], rules.gini_negatives
    )
    labelled = with_columns(
        wave_stats, wave_label=f"explode(array(string(wave), '{_AVERAGE_LABEL}'))"
    )
    summary = labelled.groupBy("subsample", "measure", "wave_label").agg(
        *alias_columns(n="sum(n)", mean_value="avg(mean_value)", gini="avg(gini)")
    )
    labels = [*map(str, rules.years), _AVERAGE_LABEL]
    return with_columns(
        complete_grid(
            summary,
            {"subsample": AREA_FILTERS, "measure": measures, "wave_label": labels},
            ["n"],
        ),
        n=f"if(wave_label = '{_AVERAGE_LABEL}', NULL, n)",
        gini_text=format_stat("gini", 2, "({})"),
    )


def composition_table(panel: DataFrame) -> DataFrame:
    """Compute each component's mean among reporting households and its participation rate.

    The rate's denominator is the smallest non-null count among consumption, income and wealth.
    """
    bases = explode_cases(
        ["basis", "divisor"], {"household": "1D", "capita": "double(familysize)"}
    )
    exploded = with_columns(
        _explode_by_area(panel), wage_total="nullif(wage_total, 0)"
    ).select("*", bases)
    agg_exprs = {"base": f"least({', '.join(f'count({name})' for name in TOTALS)})"}
    for name in REPORTED_COMPONENTS:
        agg_exprs |= {
            f"{name}_n": f"count({name})",
            f"{name}_mean": f"coalesce(avg({name}), 0)",
        }
    keys = ["subsample", "basis", "wave"]
    amounts = divide(exploded, [*TOTALS, *REPORTED_COMPONENTS], "divisor")
    wide_df = amounts.groupBy(*keys).agg(*alias_columns(**agg_exprs))
    components = {name: (f"{name}_n", f"{name}_mean") for name in REPORTED_COMPONENTS}
    long_df = wide_df.select(
        *keys,
        "base",
        explode_cases(["component", "reporting", "mean_value"], components),
    )
    shares = with_columns(
        long_df, participation="try_divide(100 * reporting, base)"
    ).drop("base")
    return with_columns(
        shares, participation_text=format_stat("participation", 0, "{}%")
    )


def compute_district_inequality(panel: DataFrame) -> DataFrame:
    """Compute Gini, Gini rank and P90/P10 ratio of per capita consumption by wave and district."""
    keys = ["wave", "district_code"]
    values = panel.selectExpr(*keys, "try_divide(ctotal, familysize) AS value")
    deciles = {"p10": Quantile("value", 0.1), "p90": Quantile("value", 0.9)}
    district_stats = gini(values, "value", keys).join(
        summarize(values, keys, deciles), keys
    )
    return district_stats.selectExpr(
        *keys,
        "n",
        "mean_value",
        "gini",
        "if(p10 > 0, try_divide(p90, p10), NULL) AS p90_p10",
        "rank() OVER (PARTITION BY wave ORDER BY round(gini, 9) DESC) AS gini_rank",
    )


def compute_trim_effect(panel: DataFrame) -> DataFrame:
    """Summarize totals `before` and `after` dropping households that are outliers in any wave."""
    untrimmed = panel.select("hh", "wave", *TOTALS)
    trimmed = trim_rows(
        untrimmed,
        [QuantileCutoff(name, *TOTAL_TRIM_QUANTILES) for name in TOTALS],
        ["wave"],
        entity=["hh"],
    )
    stages = with_columns(untrimmed, stage="'before'").unionByName(
        with_columns(materialize(trimmed), stage="'after'")
    )
    values = melt(stages, list(TOTALS), ["stage", "wave"]).where("value IS NOT NULL")
    return describe(values, "value", ["stage", *WAVE_MEASURE_KEYS])


def nullify_outlier_holdings(
    panel: DataFrame,
    holdings: Sequence[str] = HOLDING_COLUMNS,
    upper_quantile: float = 0.99,
) -> DataFrame:
    """Null out the upper tail of each holding sequentially, and both tails of livestock profit."""
    return trim_values(
        panel.select("hh", "wave", *holdings, "profit_lvstk"),
        ["wave"],
        wealth_trimmed=[QuantileCutoff(name, high=upper_quantile) for name in holdings],
        profit_trimmed=[
            QuantileCutoff("profit_lvstk", *LIVESTOCK_PROFIT_TRIM_QUANTILES)
        ],
    )


def shift_to_positive(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift each group's `value` to be positive, as for the Gini, and add the shifted `mean`."""
    group_stats = df.groupBy(*keys).agg(
        *alias_columns(_lowest="least(min(value), 0)", mean="avg(value)")
    )
    shift_exprs = {
        name: f"{name} - _lowest + {literal(GINI_FLOOR)}" for name in ("value", "mean")
    }
    return with_columns(join_group_stats(df, group_stats, keys), **shift_exprs).drop(
        "_lowest"
    )


def compute_gini_with_bootstrap_se(
    panel: DataFrame, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute the exact Gini and its bootstrap standard error `se` for each total and wave.

    Sampling n values with replacement is equivalent to one multinomial draw over the distinct
    values. Values within 2% of each other in both magnitude and distance from the mean are binned
    before the shuffle. Each resample therefore processes a few thousand bins regardless of the
    number of households, while extreme outliers stay in their own bins.
    """
    values = melt(panel, list(TOTALS), ["wave"]).where("value IS NOT NULL")
    # Cast the mean to single precision so that the bins do not depend on summation order.
    deviation_expr = "(value - float(mean))"
    bin_keys = alias_columns(
        size="floor(ln(value) * 50)",
        side=f"signum{deviation_expr}",
        distance=f"floor(ln(abs{deviation_expr}) * 50)",
    )
    bins = (
        shift_to_positive(values, WAVE_MEASURE_KEYS)
        .groupBy(*WAVE_MEASURE_KEYS, *bin_keys)
        .agg(*alias_columns(value="(min(value) + max(value)) / 2", copies="count(*)"))
    )

    def compute_bootstrap_se(key, pdf):
        pdf = pdf.sort_values("value")
        bin_values = pdf["value"].to_numpy()
        bin_counts = pdf["copies"].to_numpy()
        n = bin_counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            n, bin_counts / n, size=n_resamples
        )
        weights = (2 * draws.cumsum(axis=1) - draws - n) / n
        return pd.DataFrame(
            [
                (
                    *key,
                    np.std(
                        (draws * weights) @ bin_values / (draws @ bin_values), ddof=1
                    ),
                )
            ]
        )

    schema = "wave int, measure string, se double"
    standard_errors = bins.groupBy(*WAVE_MEASURE_KEYS).applyInPandas(
        compute_bootstrap_se, schema
    )
    return (
        gini(values, "value", WAVE_MEASURE_KEYS)
        .drop("mean_value")
        .join(standard_errors, WAVE_MEASURE_KEYS)
    )
