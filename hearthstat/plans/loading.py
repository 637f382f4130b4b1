"""Jobs that ingest delivered files and incrementally update stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.expressions import literal, alias_columns, is_in
from hearthstat.operators.relational import apply_overrides
from hearthstat.operators.skew import join_lookup, join_many_to_one
from hearthstat.plans.study import open_store
from hearthstat.runtime import materialize
from hearthstat.sources import deliveries
from hearthstat.sources.store import Store, get_partition_values
from hearthstat.sources.tables import read_table

_FOOD_COLUMNS = ["wave", *deliveries.REVISIT_SCHEMA.names]


def _current_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    files = read_table(spark, data_dir, "raw_files").filter(
        f"file_format = {literal(file_format)}"
    )
    return deliveries.latest_deliveries(files)


def load_new_files(
    store: Store,
    table_name: str,
    files: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sync a typed table and its `<table_name>_quarantine` with `files`, and return the table.

    A manifest tracks the loaded files. Only new files are parsed, and only wave partitions with
    added or removed files are rewritten, once each. The manifest is invalidated during writes, so
    an interrupted run triggers a full reload.
    """
    manifest_table = f"{table_name}_files"
    tables = (table_name, f"{table_name}_quarantine")
    current_manifest = files.select("file_id", "wave")
    if not all(map(store.has, (*tables, manifest_table))):
        store.forget(manifest_table)
        for table, records in zip(tables, _split_valid_and_quarantined(parse(files))):
            store.write(table, records, ["wave"])
    else:
        changed_files = _changed_files(store.read(manifest_table), current_manifest)
        if not (waves := get_partition_values(changed_files, "wave")):
            return store.read(table_name)
        wave_filter = is_in("wave", waves)
        changed_ids = changed_files.select("file_id").distinct()
        incoming = _split_valid_and_quarantined(
            parse(
                join_lookup(
                    files.filter(wave_filter), changed_ids, ["file_id"], "inner"
                )
            )
        )
        store.forget(manifest_table)
        for table, records in zip(tables, incoming):
            existing = store.read(table).filter(wave_filter)
            unchanged = join_lookup(
                existing, changed_ids, ["file_id"], "left_anti"
            ).select(existing.columns)
            store.rewrite(table, unchanged.unionByName(records), "wave", waves)
    store.write(manifest_table, current_manifest)
    return store.read(table_name)


def _changed_files(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two manifests on `file_id` and `wave`; `new` is true if added and false if removed."""
    combined = previous.selectExpr("*", "false AS new").unionByName(
        current.selectExpr("*", "true AS new")
    )
    counts = combined.groupBy("file_id", "wave").agg(
        *alias_columns(new="bool_or(new)", ledgers="count(*)")
    )
    return materialize(counts.filter("ledgers = 1"))


def _split_valid_and_quarantined(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and quarantined; only the latter keep `file_path` and `problem`."""
    records = materialize(parsed)
    valid_records = records.filter("problem IS NULL").drop("file_path", "problem")
    return valid_records, records.filter("problem IS NOT NULL")


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into one typed table and quarantine invalid lines.

    Returns one row per file and line. Only the latest delivery for each path is used, and reruns
    load only new files.
    """
    store = open_store(spark, data_dir, output_dir)
    files = _current_files(spark, data_dir, "csv")
    lines = load_new_files(store, "csv_revisits", files, deliveries.csv_revisits)
    return lines.selectExpr("file_id", "line_no", "* EXCEPT (file_id, line_no)")


def ingest_stata_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the latest Stata files into one typed table and quarantine invalid files.

    Returns one row per file and observation. A truncated file yields no rows and does not fail the
    job.
    """
    store = open_store(spark, data_dir, output_dir)
    files = _current_files(spark, data_dir, "dta")
    observations = load_new_files(
        store, "stata_revisits", files, deliveries.stata_revisits
    )
    return observations.selectExpr("file_id", "obs_no", "* EXCEPT (file_id, obs_no)")


def merge_food_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each item's latest revisit records into the stored food table.

    A manifest tracks the merged files. Only wave partitions with added or removed files are
    rewritten, once each, so a run with no changes writes nothing. A wave is rebuilt from its first
    interviews if one of its files was removed or its previous merge was interrupted.
    """
    store = open_store(spark, data_dir, output_dir, ("consumption",))
    revisits = ingest_csv_files(spark, data_dir, store.root).filter("code IS NOT NULL")
    current_manifest = open_store(spark, data_dir, store.root).read(
        "csv_revisits_files"
    )
    first_interviews = (
        read_table(spark, data_dir, "consumption")
        .filter("basket = 'food'")
        .selectExpr(
            "'survey' AS origin", "row_id AS source_id", "0 AS line_no", *_FOOD_COLUMNS
        )
    )
    if not (store.has("food") and store.has("food_files")):
        store.forget("food_files")
        store.write("food", first_interviews, ["wave"])
        store.write("food_files", current_manifest.limit(0))

    changed_files = _changed_files(store.read("food_files"), current_manifest)
    interrupted_waves = store.recorded("food.merging").get("waves", [])
    if waves := sorted(
        {*interrupted_waves, *get_partition_values(changed_files, "wave")}
    ):
        needs_rebuild = is_in(
            "wave",
            {
                *interrupted_waves,
                *get_partition_values(changed_files.filter("NOT new"), "wave"),
            },
        )
        existing = store.read("food").filter(
            f"{is_in('wave', waves)} AND NOT {needs_rebuild}"
        )
        base = existing.unionByName(first_interviews.filter(needs_rebuild))
        merged = _apply_revisits(base, revisits.filter(is_in("wave", waves)))
        store.record("food.merging", {"waves": waves})
        store.rewrite("food", merged.select(existing.columns), "wave", waves)
        store.write("food_files", current_manifest)
        store.record("food.merging", {})
    return store.read("food")


def _apply_revisits(food: DataFrame, revisits: DataFrame) -> DataFrame:
    merge_keys = ["wave", "hh", "code"]
    latest_file_ids = revisits.groupBy(*merge_keys).agg(
        *alias_columns(latest="max(file_id)")
    )
    updates = (
        join_many_to_one(revisits, latest_file_ids, merge_keys, "inner")
        .filter("file_id = latest")
        .selectExpr(
            "'revisit' AS origin", "file_id AS source_id", "line_no", *_FOOD_COLUMNS
        )
    )
    return apply_overrides(food, updates, merge_keys)
