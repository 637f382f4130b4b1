"""Link households across survey waves, accounting for two changes in id format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hearthstat.functions.arithmetic import ratio
from hearthstat.functions.expressions import (
    with_columns,
    first_non_null,
    label_of_first_non_null,
    alias_columns,
    is_in,
)
from hearthstat.functions.text import normalize_key, slice_key
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import join_ids_first, join_many_to_one
from hearthstat.operators.variables import shifted_log
from hearthstat.rules import STANDARD, Rules
from hearthstat.runtime import materialize

# The long id H00123-04-07 shortens to H0012307, whose digits are the new id if there is no old id.
SHORT_ID_SLICES = ((0, 6), (10, 12))
NEW_ID_SLICES = ((1, 8),)
# Land uses that farmers report as crops.
NON_CROP_NAMES = (
    "Other",
    "Others",
    "Natural Pastures",
    "Plantation Trees",
    "Other Forest Trees",
    "Fallow",
    "Bush",
)
PLOT_LOG_COLUMNS = {
    "lny": "y",
    "lnarea": "area",
    "lnm": "m",
    "lnl": "l",
    "lny_over_area": "y_over_area",
}


def build_id_crosswalk(cover: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Map each household and wave to a stable id, `linked_hh`, recording the method in `link`.

    A numeric id links to itself (`own`). A later id uses the `old_id` reported on the first
    long-format cover sheet with the same short id, falling back to its own digits as a `new_id`.
    Split-off households report their parent's id, so the mapping can be many-to-one. `first_row`
    is the tiebreaker.
    """
    is_numeric_format = rules.in_waves(lambda wave: wave.id_format == "number")
    is_long_format = rules.in_waves(lambda wave: wave.id_format == "long")
    short_id = when(expr(is_long_format), slice_key("hh", SHORT_ID_SLICES)).otherwise(
        col("hh")
    )
    cover_sheets = with_columns(cover, short_id=short_id)

    reported_ids = (
        cover_sheets.filter(f"NOT {is_numeric_format}")
        .groupBy("short_id")
        .agg(
            *alias_columns(
                quoted=f"min_by(hh_old, row_id) FILTER (WHERE {is_long_format})",
                in_both_formats=f"bool_or({is_long_format}) AND bool_or(NOT {is_long_format})",
            )
        )
    )
    if rules.link_needs_both_id_formats:
        reported_ids = reported_ids.filter("in_both_formats")
    reported_ids = with_columns(
        reported_ids, digits=slice_key("short_id", NEW_ID_SLICES)
    )
    households = cover_sheets.groupBy(*HOUSEHOLD_KEYS, "short_id").agg(
        *alias_columns(first_row="min(row_id)")
    )
    candidates = with_columns(
        join_many_to_one(materialize(households), reported_ids, ["short_id"]),
        own=normalize_key(f"if({is_numeric_format}, hh, NULL)"),
        old_id=normalize_key(f"if({is_numeric_format}, NULL, quoted)"),
        new_id=normalize_key(f"if({is_numeric_format}, NULL, digits)"),
    )
    link_labels = {name: name for name in ("own", "old_id", "new_id")}
    return candidates.select(
        *HOUSEHOLD_KEYS,
        *alias_columns(
            linked_hh=first_non_null(link_labels),
            link=label_of_first_non_null(link_labels, "none"),
        ),
        "first_row",
    )


def apply_id_crosswalk(
    df: DataFrame, crosswalk: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace `hh` with the linked id, keep the original as `source_hh` and drop unlinked rows."""
    links = crosswalk.filter("linked_hh IS NOT NULL").drop("link")
    linked = join_many_to_one(df, links, [*scope, *HOUSEHOLD_KEYS], "inner")
    return with_columns(linked, source_hh="hh", hh="linked_hh").drop("linked_hh")


def household_panel(
    waves: DataFrame, crosswalk: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a panel with one row per linked household and wave, keeping the first interviewed.

    `waves` has one row per household and wave, and is read twice: deduplication runs on the key
    columns alone, so the other columns are shuffled only once.
    """
    entity_keys = [*scope, "hh"]
    row_keys = [*scope, *HOUSEHOLD_KEYS]
    links = apply_id_crosswalk(waves.select(*row_keys), crosswalk, scope)
    waves_seen = f"int(count(*) OVER (PARTITION BY {', '.join(entity_keys)}))"
    deduplicated = with_columns(
        keep_first(links, [*entity_keys, "wave"], "first_row"), waves_seen=waves_seen
    )
    panel = waves.withColumnRenamed("hh", "source_hh").join(
        deduplicated, ["source_hh", *scope, "wave"]
    )
    return panel.select(
        *entity_keys, "wave", *waves.drop(*row_keys).columns, "source_hh", "waves_seen"
    )


def find_linkage_errors(waves: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return households that are `unlinked` or share a linked id within a wave (`repeated`)."""
    links = materialize(
        join_ids_first(waves.select(*HOUSEHOLD_KEYS), crosswalk, HOUSEHOLD_KEYS, "left")
    )
    link_keys = ["wave", "linked_hh"]
    duplicate_ids = links.groupBy(*link_keys).count().filter("`count` > 1")
    links_with_counts = join_many_to_one(links, duplicate_ids, link_keys)
    return links_with_counts.filter("linked_hh IS NULL OR `count` > 1").selectExpr(
        *HOUSEHOLD_KEYS,
        "linked_hh",
        "if(linked_hh IS NULL, 'unlinked', 'repeated') AS problem",
    )


def period_index_expr(rules: Rules = STANDARD) -> str:
    """Return SQL for the 1-based period index. Within a wave, season 2 precedes season 1."""
    return (
        f"{rules.per_wave(lambda wave: 2 * rules.years.index(wave.year))} + 3 - season"
    )


def plot_crop_panel(
    records: DataFrame, crosswalk: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build a panel of all waves' harvest records with linked ids, yields, logs and period `t`.

    The log shifts use minima over all records, computed before non-crop rows are filtered out.
    """
    linked = with_columns(
        materialize(apply_id_crosswalk(records, crosswalk)),
        t=period_index_expr(rules),
        m="nullif(m, 0)",
        y_over_area=ratio("y", "area"),
        kg_over_area=ratio("total2_kg", "area"),
    )
    crops = shifted_log(linked, PLOT_LOG_COLUMNS).filter(
        f"NOT {is_in('crop', NON_CROP_NAMES)}"
    )
    return crops.select(
        "row_id",
        "hh",
        "wave",
        "season",
        "t",
        "plot",
        "crop",
        "region",
        "y",
        "area",
        "m",
        "l",
        "y_over_area",
        "kg_over_area",
        *PLOT_LOG_COLUMNS,
    )


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Deduplicate an input panel, keeping the first row per household and wave."""
    return keep_first(panel, ["hh", "wave"]).drop("row_id")
