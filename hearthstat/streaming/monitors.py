"""Stream and micro-batch transformations for fieldwork monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.expressions import (
    all_not_null,
    array_of,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.measures.codebook import build_code_lookup
from hearthstat.measures.consumption import annualize_spending
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.measures.units import HARVEST_USES, UNKNOWN_SENTINEL
from hearthstat.operators.skew import join_many_to_one
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import prepare_lookup
from hearthstat.sources.schemas import amount_columns

SECOND = 1_000_000
WEEK = 7 * 24 * 3600 * SECOND
# A consumption line is recorded within a week of the interview that it belongs to.
MATCH_WINDOW = WEEK
# 5 January 1970 was a Monday.
_FIRST_MONDAY = 4 * 24 * 3600 * SECOND
_LOCATION_COLUMNS = ("region", "urban", "district_code")


def basket_totals(consumption: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Aggregate the line count, annual value and latest timestamp per household and basket."""
    return (
        annualize_spending(consumption, rules)
        .groupBy(*HOUSEHOLD_KEYS, "basket")
        .agg(
            *alias_columns(
                line_count="count(*)",
                annual_value="sum(purch + own + gift)",
                last_recorded_at="max(recorded_at)",
            )
        )
    )


def cover_register(cover: DataFrame) -> DataFrame:
    """Return each household's latest cover sheet, flagging location conflicts in `disagree`."""
    households = cover.groupBy(*HOUSEHOLD_KEYS).agg(
        *alias_columns(
            latest=f"max(struct(recorded_at, row_id, {', '.join(_LOCATION_COLUMNS)}))",
            sheets="count(*)",
            disagree=" OR ".join(
                f"NOT min({name}) <=> max({name})" for name in _LOCATION_COLUMNS
            ),
        )
    )
    latest_columns = (
        f"latest.{name}" for name in ("row_id", "recorded_at", *_LOCATION_COLUMNS)
    )
    return households.select(*HOUSEHOLD_KEYS, *latest_columns, "sheets", "disagree")


def compute_weekly_unit_values(consumption: DataFrame) -> DataFrame:
    """Aggregate food purchases and unit values by item, unit and week (from Monday 00:00 UTC)."""
    has_required_fields = all_not_null(["recorded_at", "code", "unit"])
    food = consumption.filter(f"basket = 'food' AND {has_required_fields}")
    purchases = food.filter("purch_quant > 0 AND purch_value > 0")
    epoch_micros = "unix_micros(recorded_at)"
    week_start = f"timestamp_micros({epoch_micros} - pmod({epoch_micros} - {_FIRST_MONDAY}, {WEEK}))"
    return purchases.groupBy(*alias_columns(week_start=week_start), "code", "unit").agg(
        *alias_columns(
            line_count="count(*)",
            quantity="sum(purch_quant)",
            spent="sum(purch_value)",
            unit_value="sum(purch_value) / sum(purch_quant)",
            max_unit_value="max(purch_value / purch_quant)",
        )
    )


def flag_harvest_problems(harvest: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add a `problems` array of failed validation checks for the field team to follow up on."""

    def null_if_unknown(name: str) -> str:
        return f"nullif({name}, {UNKNOWN_SENTINEL})"

    amounts = amount_columns("harvest")
    harvested = null_if_unknown("total")
    checks = {
        "unknown_marker": " OR ".join(
            f"{name} = {UNKNOWN_SENTINEL}" for name in amounts
        ),
        "negative": " OR ".join(f"{name} < 0" for name in amounts),
        "no_crop": "coalesce(crop, '') = '' AND listed_crop IS NULL",
        "no_unit": f"{harvested} > 0 AND listed_unit IS NULL",
        "use_above_total": " OR ".join(
            f"{null_if_unknown(use)} > {harvested}" for use in HARVEST_USES
        ),
        "sale_without_value": f"{null_if_unknown('sell')} > 0 AND {null_if_unknown('value_sells')} IS NULL",
    }
    crops = prepare_lookup(
        build_code_lookup(codebook, "crop", {"crop_code": "code"}, listed_crop="true")
    )
    units = prepare_lookup(
        build_code_lookup(codebook, "unit", {"unit": "code"}, listed_unit="true")
    )
    failures = array_of(
        f"if({check}, {literal(name)}, NULL)" for name, check in checks.items()
    )
    enriched = harvest.join(crops, "crop_code", "left").join(units, "unit", "left")
    return enriched.selectExpr(
        *harvest.columns, f"array_compact({failures}) AS problems"
    )


def time_range_predicate(batch_df: DataFrame, margin_micros: int = 0) -> str:
    """Build a Parquet pushdown predicate that selects the stored rows relevant to a batch.

    For each wave in the batch, it matches rows within `margin_micros` of the batch's time range,
    plus rows with a null timestamp if the batch has any in that wave.
    """
    time_ranges = batch_df.groupBy("wave").agg(
        *alias_columns(
            earliest=f"min(unix_micros(recorded_at)) - {margin_micros}",
            latest=f"max(unix_micros(recorded_at)) + {margin_micros}",
            untimed="bool_or(recorded_at IS NULL)",
        )
    )
    conditions = (
        f"wave = {wave} AND ({has_null_timestamp} AND recorded_at IS NULL OR recorded_at BETWEEN "
        f"timestamp_micros({earliest or 0}) AND timestamp_micros({latest or 0}))"
        for wave, earliest, latest, has_null_timestamp in time_ranges.collect()
    )
    return f"({' OR '.join(conditions) or 'false'})"


def find_new_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct incoming lines that are not in `existing`, using null-safe equality.

    Only existing lines for households in the batch are shuffled for the comparison.
    """
    households = prepare_lookup(incoming.select(*HOUSEHOLD_KEYS).distinct())
    return incoming.distinct().subtract(
        existing.join(households, HOUSEHOLD_KEYS, "left_semi")
    )


def match_lines_to_covers(lines: DataFrame, covers: DataFrame) -> DataFrame:
    """Join each line to its household's cover sheets in the preceding `MATCH_WINDOW` (inclusive).

    The join key includes a time bucket the size of that window, so lines are compared only with
    sheets that are close in time. For skewed households, the lines are salted and the sheets are
    replicated to each task.
    """
    time_bucket = f"(instant - pmod(instant, {MATCH_WINDOW})) DIV {MATCH_WINDOW}"

    def add_epoch_micros(df: DataFrame) -> DataFrame:
        return with_columns(df, instant="unix_micros(recorded_at)")

    bucketed_lines = add_epoch_micros(lines).selectExpr(
        *HOUSEHOLD_KEYS,
        "row_id AS line_row_id",
        "code",
        "instant",
        f"{time_bucket} AS stretch",
    )
    bucketed_covers = add_epoch_micros(covers).selectExpr(
        *HOUSEHOLD_KEYS,
        "row_id AS cover_row_id",
        "district_code",
        "instant AS began",
        f"explode(array({time_bucket}, {time_bucket} + 1)) AS stretch",
    )
    pairs = join_many_to_one(
        bucketed_lines, bucketed_covers, [*HOUSEHOLD_KEYS, "stretch"], "inner"
    )
    return pairs.filter(f"instant - began BETWEEN 0 AND {MATCH_WINDOW}").selectExpr(
        "line_row_id",
        "cover_row_id",
        *HOUSEHOLD_KEYS,
        "code",
        "district_code",
        f"(instant - began) DIV {SECOND} AS lag_seconds",
    )
