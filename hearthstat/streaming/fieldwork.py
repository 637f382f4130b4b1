"""Streaming fieldwork jobs. Each processes all available data and returns its stored table.

Running totals are held in Spark's state store, with one entry per total. Deduplication and joins
need unbounded row history, which the state store is not designed for. Those jobs instead look up
rows in the Parquet tables they write, reading only the waves and time ranges a batch affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.expressions import with_columns
from hearthstat.measures.geography import HOUSEHOLD_KEYS
from hearthstat.operators.relational import union_by_name
from hearthstat.sources.store import Store, get_partition_values
from hearthstat.sources.tables import read_table
from hearthstat.streaming import monitors
from hearthstat.streaming.arrivals import (
    BatchLog,
    process_available_batches,
    upsert_stream,
    read_stream,
)


def _cluster_by_time(rows: DataFrame) -> DataFrame:
    """Sort rows so that each file covers a narrow time range, enabling data skipping."""
    return rows.orderBy("wave", "recorded_at")


def stream_consumption_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each household's annual consumption per basket.

    Returns one row per wave, household and basket. Only totals that have changed are upserted.
    """
    totals = monitors.basket_totals(read_stream(spark, data_dir, "consumption"))
    store = Store(spark, output_dir)
    return upsert_stream(
        totals, store, "basket_totals", [*HOUSEHOLD_KEYS, "basket"], "wave"
    )


def stream_cover_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a register of each household's latest cover sheet, flagging location conflicts.

    Returns one row per wave and household. Sheets are ordered by event time (`recorded_at`), so a
    late upload never overwrites a newer sheet.
    """
    register = monitors.cover_register(read_stream(spark, data_dir, "cover"))
    return upsert_stream(
        register, Store(spark, output_dir), "cover_register", HOUSEHOLD_KEYS, "wave"
    )


def stream_weekly_unit_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly unit values for each food item, updating past weeks as late data arrives.

    Returns one row per week, item and unit. The maximum unit value helps detect amounts entered
    with extra zeros.
    """
    unit_values = monitors.compute_weekly_unit_values(
        read_stream(spark, data_dir, "consumption")
    )
    utc_year = "year(date_from_unix_date(int(floor(unix_seconds(week_start) / 86400))))"
    keys = ["week_start", "code", "unit"]
    store = Store(spark, output_dir)
    stored = upsert_stream(
        with_columns(unit_values, year=utc_year), store, "unit_values", keys, "year"
    )
    return stored.drop("year")


def stream_harvest_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept valid harvest records, quarantine the rest, and return one row per failed check."""
    store = Store(spark, output_dir)
    harvest = read_stream(spark, data_dir, "harvest")
    flagged = monitors.flag_harvest_problems(
        harvest, read_table(spark, data_dir, "codebook")
    )
    accepted_log = BatchLog(store, "accepted_harvest", harvest.schema)
    quarantine_log = BatchLog(store, "harvest_quarantine", flagged.schema)

    def route_records(batch_df: DataFrame, batch_id: int) -> None:
        accepted_log.append(batch_df.filter("size(problems) = 0"), batch_id)
        quarantine_log.append(batch_df.filter("size(problems) > 0"), batch_id)

    process_available_batches(flagged, store, "harvest_validation", route_records)
    return quarantine_log.read().selectExpr(
        "row_id", "explode(problems) AS problem", *HOUSEHOLD_KEYS
    )


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store consumption lines, regardless of how late duplicates arrive."""
    store = Store(spark, output_dir)
    lines = read_stream(spark, data_dir, "consumption").drop("row_id")
    distinct_log = BatchLog(
        store, "distinct_lines", lines.schema, ["wave"], _cluster_by_time
    )

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            distinct_log.append(batch_df.distinct(), batch_id)
        else:
            existing = distinct_log.before(
                batch_id, get_partition_values(batch_df, "wave")
            )
            candidates = existing.filter(monitors.time_range_predicate(batch_df))
            distinct_log.append(monitors.find_new_lines(batch_df, candidates), batch_id)

    process_available_batches(lines, store, "distinct_lines", append_new_lines)
    return distinct_log.read()


def stream_lines_to_covers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join consumption lines to their interview cover sheets, regardless of arrival order.

    Each match is written by the batch containing the later-arriving of its two rows.
    """
    store = Store(spark, output_dir)
    uploads = union_by_name(
        read_stream(spark, data_dir, table).selectExpr(
            "row_id", *HOUSEHOLD_KEYS, "recorded_at", column, f"'{table}' AS module"
        )
        for table, column in {"consumption": "code", "cover": "district_code"}.items()
    ).filter("recorded_at IS NOT NULL")
    input_log = BatchLog(
        store, "matchable_rows", uploads.schema, ["wave", "module"], _cluster_by_time
    )
    match_lines = monitors.match_lines_to_covers
    empty_df = input_log.before(0, [])
    match_log = BatchLog(store, "matched_lines", match_lines(empty_df, empty_df).schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_log.append(batch_df, batch_id)
        incoming = input_log.since(batch_id).drop("batch")
        in_time_range = monitors.time_range_predicate(incoming, monitors.MATCH_WINDOW)
        existing = input_log.before(
            batch_id, get_partition_values(incoming, "wave")
        ).filter(in_time_range)
        is_line = "module = 'consumption'"
        is_cover = "module = 'cover'"
        incoming_line_matches = match_lines(
            incoming.filter(is_line), incoming.union(existing).filter(is_cover)
        )
        existing_line_matches = match_lines(
            existing.filter(is_line), incoming.filter(is_cover)
        )
        match_log.append(
            incoming_line_matches.unionByName(existing_line_matches), batch_id
        )

    process_available_batches(uploads, store, "lines_to_covers", join_batch)
    return match_log.read()
