"""Panel composition, and the samples and quintiles used in consumption insurance tests.

Every function takes a panel with one row per `hh` and `wave`, so a household window partition is
bounded by the number of waves. `scope` lists additional key columns, as in `measures.assembly`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.arithmetic import row_mean
from hearthstat.functions.expressions import (
    all_not_null,
    with_columns,
    explode_cases,
    alias_columns,
)
from hearthstat.measures.assembly import TOTALS
from hearthstat.operators.ordered import first_difference
from hearthstat.operators.statistics import corr_matrix, melt
from hearthstat.operators.variables import quantile_bins, share_of_total
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import prepare_lookup, materialize

SAMPLE_KEYS = ["design", "subsample"]
SUBSAMPLES = ("nationwide", "rural", "urban")
RANKINGS = tuple(TOTALS)
QUINTILES = range(5)
QUINTILE_COLUMNS = {ranking: f"quintile_{ranking}" for ranking in RANKINGS}
_MEAN_COLUMNS = {ranking: f"mean_{ranking}" for ranking in RANKINGS}
_HOUSEHOLD_LEVEL_COLUMNS = ("lnc", "lncfood", "lny")
LEVEL_COLUMNS = (*_HOUSEHOLD_LEVEL_COLUMNS, "avgc")
DIFF_COLUMNS = tuple(f"d_{name}" for name in LEVEL_COLUMNS)
# A household's mean is repeated in each of its waves, so quintile boundaries often fall exactly on
# a value. Rounding both prevents floating-point error from changing the assigned quintile.
_RANKING_DECIMALS = 6
_EXPLODE_DESIGNS_EXPR = (
    "explode(array_compact(array('unbalanced', if(balanced, 'balanced', NULL))))"
)


def classify_households(
    panel: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each household's `waves_seen`, `balanced` flag (observed in every wave) and `location`.

    `location` is `rural` or `urban` if constant, `migrated` if both occur, and otherwise `unknown`.
    """
    household_window = f"OVER (PARTITION BY {', '.join([*scope, 'hh'])})"
    with_stats = with_columns(
        panel,
        waves_seen=f"int(count(*) {household_window})",
        urban_share=f"avg(urban) {household_window}",
    )
    return with_columns(
        with_stats,
        balanced=f"waves_seen = {len(rules.waves)}",
        location="CASE WHEN urban_share = 0 THEN 'rural' WHEN urban_share = 1 THEN 'urban' "
        "WHEN urban_share BETWEEN 0 AND 1 THEN 'migrated' ELSE 'unknown' END",
    ).drop("urban_share")


def balance_panel(panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Filter the panel to households observed in every wave."""
    return classify_households(panel, rules).filter("balanced").select(panel.columns)


def compute_long_run_growth(panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute each total's growth from its first to last two-wave mean in the balanced panel."""
    amounts = melt(balance_panel(panel, rules), list(TOTALS), ["hh", "wave"])
    pivoted = amounts.groupBy("hh", "measure").pivot("wave", rules.years).sum("value")
    early_cols, late_cols = (
        [f"`{year}`" for year in years] for years in (rules.years[:2], rules.years[-2:])
    )
    period_means = pivoted.select(
        "hh",
        "measure",
        *alias_columns(early=row_mean(*early_cols), late=row_mean(*late_cols)),
    )
    return with_columns(period_means, growth="if(early > 0, late / early - 1, NULL)")


def build_balance_report(panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Count households by wave participation pattern, such as `11011`."""
    pattern_expr = " || ".join(
        f"string(max(int(wave = {year})))" for year in rules.years
    )
    households = panel.groupBy("hh").agg(*alias_columns(wave_pattern=pattern_expr))
    counts = households.groupBy("wave_pattern").agg(
        *alias_columns(households="count(*)")
    )
    return counts.selectExpr(
        "wave_pattern",
        "length(replace(wave_pattern, '0', '')) AS waves_seen",
        "NOT contains(wave_pattern, '0') AS balanced",
        "households",
    ).transform(share_of_total, "households", "share")


def compute_location_shares(panel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute household counts, row counts and row shares by location within each design."""
    classified = classify_households(panel.select("hh", "urban"), rules)
    households = classified.select(
        "hh", "waves_seen", "balanced", "location"
    ).distinct()
    grouped = with_columns(households, design=_EXPLODE_DESIGNS_EXPR).groupBy(
        "design", "location"
    )
    counts = grouped.agg(
        *alias_columns(
            households="count(*)",
            repeat_households="count_if(waves_seen > 1)",
            row_count="sum(waves_seen)",
        )
    )
    return share_of_total(counts, "row_count", "row_share", ["design"])


def build_estimation_sample(
    panel: DataFrame, rules: Rules = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Explode each valid row into one row per `design` and `subsample` its household belongs to.

    `avgc` is mean log consumption per sample, wave and region. `DIFF_COLUMNS` are differences from
    the household's previous valid wave. Only `avgc` varies between samples, so everything else is
    computed and materialized once per row. The explode and the regional mean lookups run lazily
    when the result is read, without a shuffle.
    """
    histories = materialize(_get_valid_histories(panel, rules, scope))
    exploded = with_columns(
        with_columns(histories, design=_EXPLODE_DESIGNS_EXPR),
        subsample="explode(subsamples)",
    )
    sample_keys = [*scope, *SAMPLE_KEYS]
    region_means = prepare_lookup(
        exploded.groupBy(*sample_keys, "wave", "region").agg(
            *alias_columns(avgc="avg(lnc)")
        )
    )
    previous_means = region_means.withColumnsRenamed(
        {c: f"previous_{c}" for c in ("wave", "region", "avgc")}
    )
    joined = exploded.join(region_means, [*sample_keys, "wave", "region"], "left").join(
        previous_means, [*sample_keys, "previous_wave", "previous_region"], "left"
    )
    return with_columns(joined, d_avgc="avgc - previous_avgc").select(
        *sample_keys,
        "hh",
        "wave",
        *LEVEL_COLUMNS,
        *DIFF_COLUMNS,
        *_MEAN_COLUMNS.values(),
        "usable_waves",
        "is_first_wave",
    )


def _get_valid_histories(
    panel: DataFrame, rules: Rules, scope: Sequence[str]
) -> DataFrame:
    """Return rows with non-null consumption and income, adding history columns and `subsamples`."""
    projected = panel.select(
        *scope, "hh", "wave", "region", "urban", *_HOUSEHOLD_LEVEL_COLUMNS, *RANKINGS
    )
    classified = classify_households(projected, rules, scope)
    valid_rows = _with_history(classified.filter(all_not_null(["lnc", "lny"])), scope)
    local_subsamples = f"array_intersect(array(location), array{SUBSAMPLES})"
    if rules.local_samples_keep_gaps:
        nationwide = with_columns(valid_rows, subsamples="array('nationwide')")
        return nationwide.unionByName(
            with_columns(_with_history(classified, scope), subsamples=local_subsamples)
        )
    return with_columns(
        valid_rows, subsamples=f"array_append({local_subsamples}, 'nationwide')"
    )


def _with_history(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add each household's lagged wave and region, first differences and long-run means."""
    household_keys = [*scope, "hh"]
    household_window = f"OVER (PARTITION BY {', '.join(household_keys)})"
    ordered_window = f"OVER (PARTITION BY {', '.join(household_keys)} ORDER BY wave)"
    return with_columns(
        first_difference(df, household_keys, "wave", _HOUSEHOLD_LEVEL_COLUMNS),
        previous_wave=f"lag(wave) {ordered_window}",
        previous_region=f"lag(region) {ordered_window}",
        is_first_wave=f"lag(wave) {ordered_window} IS NULL",
        usable_waves=f"count(*) {household_window}",
        **{
            mean_col: f"round(avg({ranking}) {household_window}, {_RANKING_DECIMALS})"
            for ranking, mean_col in _MEAN_COLUMNS.items()
        },
    ).drop("urban", "waves_seen", *RANKINGS)


def with_permanent_quintiles(sample: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the quintiles of long-run consumption, income and wealth.

    Quintile boundaries use each household's first row, weighted by its number of valid waves.
    """
    return quantile_bins(
        sample,
        {
            column: _MEAN_COLUMNS[ranking]
            for ranking, column in QUINTILE_COLUMNS.items()
        },
        len(QUINTILES),
        [*scope, *SAMPLE_KEYS],
        _RANKING_DECIMALS,
        copies="if(is_first_wave, usable_waves, 0)",
    )


def explode_by_ranking(df: DataFrame) -> DataFrame:
    """Explode the three quintile columns into one row per `ranking`, with its `quintile`."""
    return df.select("*", explode_cases(["ranking", "quintile"], QUINTILE_COLUMNS))


def get_household_quintiles(ranked: DataFrame) -> DataFrame:
    """Return the long-run mean and quintile for each sample, ranking and household."""
    ranking_cols = {
        ranking: (_MEAN_COLUMNS[ranking], column)
        for ranking, column in QUINTILE_COLUMNS.items()
    }
    households = ranked.filter("is_first_wave")
    exploded = households.select(
        "*", explode_cases(["ranking", "mean_value", "quintile"], ranking_cols)
    )
    return exploded.select(*SAMPLE_KEYS, "ranking", "hh", "mean_value", "quintile")


def sample_sizes(ranked: DataFrame) -> DataFrame:
    """Count rows and households per quintile, along with total households per sample."""
    grouped = explode_by_ranking(ranked.filter("is_first_wave")).groupBy(
        *SAMPLE_KEYS, "ranking", "quintile"
    )
    sizes = grouped.agg(
        *alias_columns(row_count="sum(usable_waves)", households="count(*)")
    )
    return with_columns(
        sizes,
        sample_households="sum(households) OVER (PARTITION BY design, subsample, ranking)",
    )


def compute_quintile_correlations(ranked: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the three quintile rankings within each sample."""
    matrix = corr_matrix(
        ranked.select(*SAMPLE_KEYS, *alias_columns(**QUINTILE_COLUMNS)),
        RANKINGS,
        SAMPLE_KEYS,
    )
    return matrix.withColumnsRenamed(
        {"measure_a": "ranking_a", "measure_b": "ranking_b"}
    )


def compute_quintile_transitions(
    panel: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Count quintile transitions between consecutive waves, excluding pairs that skip a wave."""
    measure_by_column = {
        column: measure for measure, column in QUINTILE_COLUMNS.items()
    }
    binned = quantile_bins(
        panel.select("hh", "wave", *RANKINGS),
        measure_by_column,
        len(QUINTILES),
        ["wave"],
    )
    ordered_window = "OVER (PARTITION BY hh ORDER BY wave)"
    lead_exprs = {
        f"next_{name}": f"lead({name}) {ordered_window}"
        for name in ("wave", *measure_by_column)
    }
    with_leads = with_columns(binned, **lead_exprs)
    quintile_pairs = {
        measure: (column, f"next_{column}")
        for column, measure in measure_by_column.items()
    }
    transitions = with_leads.filter(f"next_wave = {rules.next_wave}").select(
        *alias_columns(from_wave="wave"),
        explode_cases(["measure", "from_quintile", "to_quintile"], quintile_pairs),
    )
    origin_keys = ["measure", "from_wave", "from_quintile"]
    counts = (
        transitions.dropna()
        .groupBy(*origin_keys, "to_quintile")
        .agg(*alias_columns(households="count(*)"))
    )
    return share_of_total(counts, "households", "share", origin_keys)
