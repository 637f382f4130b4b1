"""Tests that streaming jobs produce the same table regardless of arrival order or crash point."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthstat.cli import discover_jobs
from hearthstat.runtime import MAX_GROUP_ROWS
from hearthstat.sources.store import Store
from hearthstat.streaming import arrivals, fieldwork, monitors
from hearthstat.streaming.arrivals import BATCHES_PER_MERGE, MAX_BATCH_FILES, BatchLog
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    list_data_files,
    create_df,
    rows,
    session_with,
)

NUM_UPLOADS = 3


def upload_batch(source_dir, target_dir, upload_index):
    """Write one random split of each streamed table, plus the codebook, to `target_dir`."""
    for name in ("consumption", "cover", "harvest"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        split = table.filter(
            np.random.default_rng(0).integers(NUM_UPLOADS, size=len(table))
            == upload_index
        )
        (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            split, target_dir / f"{name}.parquet/upload-{upload_index}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/codebook.parquet"), target_dir / "codebook.parquet"
    )


def stop_after_write(write_fn):
    def write_then_crash(*args):
        write_fn(*args)
        raise SimulatedCrash

    return write_then_crash


def test_merges_changes_periodically_and_rebuilds_corrupt_table(
    spark, rough, tmp_path, monkeypatch
):
    settings = {
        MAX_BATCH_FILES: 1,
        BATCHES_PER_MERGE: 2,
        "spark.sql.shuffle.partitions": 2,
    }
    session = session_with(spark, settings)
    expected = rough.defined("cover_register")
    monkeypatch.setattr(arrivals, "FAN_IN", 2)

    def run_stream():
        return fieldwork.stream_cover_register(
            session, str(tmp_path), str(tmp_path / "out")
        )

    for upload_index in range(NUM_UPLOADS):
        upload_batch(rough.folder, tmp_path, upload_index)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "upsert", stop_after_write(Store.upsert))
        run_stream()
    assert Store(session, tmp_path / "out").recorded("cover_register.merged") == {
        "batch": 1
    }
    assert_tables_equal(run_stream(), expected)

    files = list_data_files(tmp_path / "out/cover_register")
    run_stream()
    assert list_data_files(tmp_path / "out/cover_register") == files
    # Simulate a corrupt data file.
    files[0].write_bytes(b"cut short")
    assert_tables_equal(run_stream(), expected)


def test_lines_match_from_interview_time_to_one_week_later_inclusive(spark):
    def create_events(timestamps_micros):
        df = create_df(
            spark, "row_id long, micros long", list(enumerate(timestamps_micros))
        )
        return df.selectExpr(
            "row_id",
            "2009 AS wave",
            "'1' AS hh",
            "1 AS code",
            "1 AS district_code",
            "timestamp_micros(micros) AS recorded_at",
        )

    interview_micros = -5
    lags = [-1, 0, 1_999_999, monitors.WEEK, monitors.WEEK + 1]
    lines_df = create_events([*(interview_micros + lag for lag in lags), None])
    matched_df = monitors.match_lines_to_covers(
        lines_df, create_events([interview_micros, None])
    )
    assert rows(matched_df, "line_row_id", "lag_seconds") == [
        (1, 0),
        (2, 1),
        (3, 604_800),
    ]


def test_batch_log_compaction_limits_files_read_per_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "FAN_IN", 3)
    batch_df = spark.range(0, 2, 1, 1).selectExpr("int(id) AS wave", "0 AS x")
    log = BatchLog(
        Store(spark, tmp_path),
        "log",
        batch_df.schema,
        ["wave"],
        lambda df: df.coalesce(1),
    )
    file_counts = []
    for batch_id in [*range(10), *range(9, 19)]:
        file_counts.append(len(log.before(batch_id, [1]).inputFiles()))
        log.append(batch_df.selectExpr("wave", f"{batch_id} AS x"), batch_id)
    assert (max(file_counts), file_counts[-1]) == (5, 2)
    assert len(list_data_files(tmp_path / "log")) == 6
    assert rows(log.read()) == [(wave, x) for wave in (0, 1) for x in range(19)]


def test_line_matching_spreads_skewed_household_across_partitions(spark):
    settings = {
        MAX_GROUP_ROWS: 100,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    lines_df = (
        session_with(spark, settings)
        .range(0, 8000, 1, 8)
        .selectExpr(
            "id AS row_id",
            "2009 AS wave",
            "string(id div 9000) AS hh",
            "1 AS code",
            "1 AS district_code",
            "timestamp_seconds(id) AS recorded_at",
        )
    )
    matched_df = monitors.match_lines_to_covers(lines_df, lines_df.filter("row_id = 0"))
    partition_sizes = [
        n
        for _, n in matched_df.selectExpr("spark_partition_id()")
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000
