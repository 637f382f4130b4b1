"""Inequality decompositions by quintile, geography and income source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, try_divide

from hearthstat.analysis.samples import QUINTILE_COLUMNS, QUINTILES, explode_by_ranking
from hearthstat.functions.aggregates import totals
from hearthstat.functions.arithmetic import row_sum
from hearthstat.functions.expressions import explode_cases
from hearthstat.measures.assembly import TOTALS
from hearthstat.operators.ordered import rank_weighted_sums
from hearthstat.operators.variables import quantile_bins

INCOME_SOURCES = TOTALS["inctotal"]
GEOGRAPHY_LEVELS = ("urban", "region", "district_code")


def compute_quintile_shares(panel: DataFrame) -> DataFrame:
    """Compute each quintile's share of each total, per wave and `ranking`.

    Households missing any of the three totals are excluded so that all shares use the same sample.
    """
    complete_cases = panel.select("wave", *TOTALS).dropna()
    labels = {column: ranking for ranking, column in QUINTILE_COLUMNS.items()}
    keys = ["wave", "ranking", "quintile"]
    quintiles = (
        explode_by_ranking(
            quantile_bins(complete_cases, labels, len(QUINTILES), ["wave"])
        )
        .groupBy(keys)
        .agg(count("*").alias("households"), *totals(*TOTALS))
    )
    window = Window.partitionBy("wave", "ranking")
    shares = {
        f"{name}_share": try_divide(name, F.sum(name).over(window)) for name in TOTALS
    }
    return quintiles.withColumns(shares).drop(*TOTALS)


def decompose_theil_by_geography(panel: DataFrame) -> DataFrame:
    """Decompose the Theil index of per capita consumption into between- and within-location terms.

    Returns one row per wave and geography level, excluding non-positive values and null locations.
    The decomposition is exact and needs no sort, as it uses only a count and two sums per location
    (Shorrocks 1980).
    """
    value = col("value")
    households = (
        panel.withColumn("value", try_divide("ctotal", "familysize"))
        .filter(value > 0)
        .unpivot(["wave", "value"], list(GEOGRAPHY_LEVELS), "place_kind", "place")
        .dropna(subset="place")
    )
    location_stats = households.groupBy("wave", "place_kind", "place").agg(
        count("*").alias("size"),
        F.sum(value).alias("amount"),
        F.sum(value * log(value)).alias("entropy"),
    )
    amount = F.sum("amount")
    log_mean = log(F.sum("amount") / F.sum("size"))
    between_entropy = col("amount") * log(col("amount") / col("size"))
    return location_stats.groupBy("wave", "place_kind").agg(
        count("*").alias("places"),
        F.sum("size").alias("n"),
        (F.sum("entropy") / amount - log_mean).alias("theil"),
        (F.sum(between_entropy) / amount - log_mean).alias("between_places"),
        (F.sum(col("entropy") - between_entropy) / amount).alias("within_places"),
    )


def decompose_gini_by_income_source(panel: DataFrame) -> DataFrame:
    """Decompose the Gini of total income by income source (Lerman and Yitzhaki 1985).

    A source's `contribution` is its `income_share` times its `concentration`, which is its Gini
    with households ranked by total income. Null sources are treated as 0 and negative values are
    left unadjusted. Ties in total income are broken by household id.
    """
    incomes = (
        panel.select("wave", "hh", *INCOME_SOURCES)
        .dropna(how="all", subset=INCOME_SOURCES)
        .fillna(0, subset=INCOME_SOURCES)
        .withColumn("income", row_sum(*INCOME_SOURCES))
    )
    wave_sums = rank_weighted_sums(
        incomes, ["wave"], ["income", "hh"], ["income", *INCOME_SOURCES]
    )
    source_columns = {
        name: (f"{name}_sum", f"{name}_spread") for name in INCOME_SOURCES
    }
    return wave_sums.select(
        "*", explode_cases(["source", "amount", "spread"], source_columns)
    ).selectExpr(
        "wave",
        "source",
        "n",
        "try_divide(amount, income_sum) AS income_share",
        "try_divide(spread, n * amount) AS concentration",
        "try_divide(spread, n * income_sum) AS contribution",
    )
