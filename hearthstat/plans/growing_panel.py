"""Incremental loading of the panel by wave, with a running summary per household."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.expressions import alias_columns
from hearthstat.measures.assembly import TOTALS
from hearthstat.measures.panels import deduplicate_panel
from hearthstat.runtime import run_concurrently
from hearthstat.sources.store import MAX_PARTITIONS, Store
from hearthstat.sources.tables import fingerprint_inputs, read_table

SUMMARY = "household_summary"
_FACTS = ("wave", "urban", *TOTALS)


def store_wave(store: Store, delivered: DataFrame, wave: int) -> DataFrame:
    """Deduplicate one wave and write its `panel` partition, leaving other partitions unchanged."""
    wave_df = deduplicate_panel(delivered.filter(f"wave = {wave}")).drop("wave")
    return store.write(f"panel/wave={wave}", wave_df).selectExpr("*", f"{wave} AS wave")


def update_summary(store: Store, rows: DataFrame, wave: int) -> None:
    """Upsert one wave into the stored summary in a single write, without reading other waves.

    Each household's `history` array holds a few values per wave. Loading a wave replaces its entry,
    so the update is idempotent and handles corrections and out-of-order loads.
    """
    incoming_df = rows.selectExpr("hh", f"struct({', '.join(_FACTS)}) AS entry")
    if not store.has(SUMMARY):
        store.write(SUMMARY, _summarize(incoming_df, "array(entry)"), ["first_wave"])
        return
    joined_df = (
        store.read(SUMMARY).select("hh", "history").join(incoming_df, "hh", "full")
    )
    other_waves_expr = (
        f"coalesce(filter(history, earlier -> earlier.wave <> {wave}), array())"
    )
    history = f"sort_array(array_compact(array_append({other_waves_expr}, entry)))"
    store.rewrite(SUMMARY, _summarize(joined_df, history), "first_wave")


def _summarize(households: DataFrame, history: str) -> DataFrame:
    def build_mean_expr(name: str) -> str:
        non_null_expr = f"array_compact(history.{name})"
        return f"try_divide(aggregate({non_null_expr}, 0D, (sum, x) -> sum + x), size({non_null_expr}))"

    history_df = households.select("hh", *alias_columns(history=history)).filter(
        "size(history) > 0"
    )
    summary_columns = alias_columns(
        waves_seen="size(history)",
        first_wave="array_min(history.wave)",
        last_wave="array_max(history.wave)",
        **{f"mean_{name}": build_mean_expr(name) for name in TOTALS},
        last_urban="try_element_at(array_compact(history.urban), -1)",
    )
    return history_df.select("hh", *summary_columns, "history")


def _compute_wave_checksums(
    store: Store, data_dir: str, delivered: DataFrame
) -> dict[str, str]:
    """Return an order-independent checksum of each wave's source rows.

    Checksums are recomputed only if a source file has changed since the last run.
    """
    fingerprint = fingerprint_inputs(store.spark, data_dir, ["companion_panel"])
    state_key = "delivered_waves"
    if store.recorded(state_key).get("files") != fingerprint:
        # xxhash64 skips nulls, so include null flags to detect a value moving to a null column.
        hash_args = ", ".join(f"isnull({name}), {name}" for name in delivered.columns)
        checksum_expr = f"string(sum(cast(xxhash64({hash_args}) AS decimal(28, 0))))"
        checksum_rows = (
            delivered.groupBy("wave")
            .agg(*alias_columns(checksum=checksum_expr))
            .take(MAX_PARTITIONS + 1)
        )
        if len(checksum_rows) > MAX_PARTITIONS:
            raise ValueError("wave has too many values to partition a table by")
        store.record(
            state_key, {"files": fingerprint, "checksums": dict(checksum_rows)}
        )
    return store.recorded(state_key)["checksums"]


def panel_wave_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the companion panel's new, changed or corrupted waves and return the stored summary.

    All waves are checked unless `waves` is given. A wave no longer in the source is emptied. Each
    wave is checkpointed with its source checksum after it is merged into the summary, so an
    interrupted run resumes from the first wave without a checkpoint.
    """
    store = Store(spark, output_dir)
    source_df = read_table(spark, data_dir, "companion_panel")
    source_checksums = _compute_wave_checksums(store, data_dir, source_df)
    loaded_checksums = store.recorded("loaded_waves")
    if not store.has(SUMMARY):
        loaded_checksums = dict.fromkeys(loaded_checksums)
    if waves is None:
        waves = sorted(map(int, {*source_checksums, *loaded_checksums}))
    expected_checksums = {
        wave: source_checksums.get(str(wave), "no rows") for wave in waves
    }
    pending_waves = [
        wave
        for wave, checksum in expected_checksums.items()
        if loaded_checksums.get(str(wave)) != checksum
        or not store.has(f"panel/wave={wave}")
    ]
    loaded_checksums |= dict.fromkeys(map(str, pending_waves))
    store.record("loaded_waves", loaded_checksums)

    wave_dfs = run_concurrently(
        spark, *(partial(store_wave, store, source_df, wave) for wave in pending_waves)
    )
    for wave, wave_df in zip(pending_waves, wave_dfs):
        update_summary(store, wave_df, wave)
        loaded_checksums[str(wave)] = expected_checksums[wave]
        store.record("loaded_waves", loaded_checksums)
    if not store.has(SUMMARY):
        update_summary(store, source_df.limit(0), 0)
    return store.read(SUMMARY).drop("history")
