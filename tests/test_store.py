"""Tests for crash recovery of stored tables and rebuilding of stale or corrupt ones."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hearthstat.plans import growing_panel
from hearthstat.sources.store import Store
from hearthstat.sources.tables import (
    SchemaError,
    validate_inputs,
    fingerprint_inputs,
    read_table,
)
from tests.support import (
    InputDataset,
    SimulatedCrash,
    create_input_table,
    assert_tables_equal,
    list_data_files,
    create_df,
    rows,
)

SCHEMA = "k int, wave int, x string"
KEYS = ["k", "wave"]


def test_empty_table_schema_round_trips(spark, tmp_path):
    store = Store(spark, tmp_path)
    empty_df = create_df(spark, SCHEMA, [])
    store.write("empty", empty_df, ["wave"])
    assert store.read("empty").dtypes == empty_df.dtypes
    with pytest.raises(FileNotFoundError):
        store.read("never written")


def test_corrupt_or_stale_table_is_treated_as_missing(spark, tmp_path):
    store = Store(spark, tmp_path, version="one")
    store.write("t", create_df(spark, SCHEMA, [(1, 2009, "a")]))
    assert store.has("t")
    assert not Store(spark, tmp_path, version="two").has("t")
    list_data_files(tmp_path / "t")[0].write_bytes(b"cut short")
    assert not store.has("t")
    with pytest.raises(FileNotFoundError):
        store.upsert("t", create_df(spark, SCHEMA, [(2, 2009, "b")]), KEYS, "wave")


def test_write_does_not_overwrite_unmanaged_path(spark, tmp_path):
    (tmp_path / "t").write_text("someone else's")
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path).write("t", create_df(spark, SCHEMA, []))
    assert (tmp_path / "t").read_text() == "someone else's"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    initial_df = create_df(
        spark, SCHEMA, [(1, 2009, "a"), (1, 2010, "b"), (2, 2010, "c")]
    )
    store.upsert("t", initial_df, KEYS, "wave")
    unaffected_files = list_data_files(tmp_path / "t/wave=2009")
    for _ in range(2):
        store.upsert(
            "t",
            create_df(spark, SCHEMA, [(1, 2010, None), (3, 2011, "d")]),
            KEYS,
            "wave",
        )
    expected = [(1, 2009, "a"), (1, 2010, None), (2, 2010, "c"), (3, 2011, "d")]
    assert rows(store.read("t")) == expected
    assert list_data_files(tmp_path / "t/wave=2009") == unaffected_files


def test_upsert_recovers_from_crash_during_partition_swap(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path)
    store.write(
        "t", create_df(spark, SCHEMA, [(1, 2009, "old"), (2, 2009, "kept")]), ["wave"]
    )

    def corrupt_files_and_crash(*_):
        for file in [*list_data_files(tmp_path / "t"), tmp_path / "_finished/t.json"]:
            file.write_bytes(b"")
        raise SimulatedCrash

    monkeypatch.setattr(store, "_mark_finished", corrupt_files_and_crash)
    with pytest.raises(SimulatedCrash):
        store.upsert("t", create_df(spark, SCHEMA, [(1, 2009, "new")]), KEYS, "wave")
    assert rows(Store(spark, tmp_path).read("t"), "x") == [("kept",), ("new",)]


def test_inputs_are_validated_against_schemas(spark, tmp_path):
    herds = create_input_table("herds", [{"size_class": None}])
    pq.write_table(herds, tmp_path / "herds.parquet")
    with pytest.raises(SchemaError, match="herds: 1 rows lack a required value"):
        validate_inputs(spark, str(tmp_path), ["herds"])

    drifted_herds = herds.drop_columns(["sold", "head"]).append_column(
        "head", pa.array(["many"])
    )
    pq.write_table(drifted_herds, tmp_path / "herds.parquet")
    error_pattern = (
        "head: expected double, found string.*sold: .*no such column.*cover: nothing at"
    )
    with pytest.raises(SchemaError, match=error_pattern):
        validate_inputs(spark, str(tmp_path), ["herds", "cover"])
    with pytest.raises(SchemaError, match="herds: no such column as sold"):
        read_table(spark, str(tmp_path), "herds")


def test_panel_upsert_resumes_in_any_order_and_reloads_corrected_wave(
    spark, small_dir, tmp_path, monkeypatch
):
    panel = pq.read_table(f"{small_dir}/companion_panel.parquet")
    pq.write_table(panel, tmp_path / "companion_panel.parquet")
    inputs = InputDataset(spark, str(tmp_path), str(tmp_path / "out"))
    original_update = growing_panel.update_summary
    updated_waves = []

    def crash_after_third_update(store, wave_df, wave):
        original_update(store, wave_df, wave)
        updated_waves.append(wave)
        if len(updated_waves) == 3:
            raise SimulatedCrash

    monkeypatch.setattr(growing_panel, "update_summary", crash_after_third_update)
    with pytest.raises(SimulatedCrash):
        growing_panel.panel_wave_upsert(
            spark, inputs.folder, inputs.output_dir, (2015, 2010, 2013)
        )
    summary_df = inputs.run(growing_panel.panel_wave_upsert)
    assert_tables_equal(summary_df, inputs.defined("panel_wave_upsert"))
    assert updated_waves == [2015, 2010, 2013, 2009, 2011, 2013]

    unaffected_files = list_data_files(tmp_path / "out/panel/wave=2009")
    corrected_panel = panel.filter(
        (pc.field("wave") != 2011) | (pc.field("urban") == 1)
    )
    pq.write_table(corrected_panel, tmp_path / "companion_panel.parquet")
    inputs = InputDataset(spark, inputs.folder, inputs.output_dir)
    summary_df = inputs.run(growing_panel.panel_wave_upsert)
    assert_tables_equal(summary_df, inputs.defined("panel_wave_upsert"))
    assert updated_waves[6:] == [2011]
    assert list_data_files(tmp_path / "out/panel/wave=2009") == unaffected_files


def test_panel_upsert_detects_swapped_column_values_corrupt_partition_and_new_wave(
    spark, tmp_path
):
    def run_upsert(*records):
        pq.write_table(
            create_input_table("companion_panel", records, hh=1),
            tmp_path / "companion_panel.parquet",
        )
        summary_df = growing_panel.panel_wave_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows(
            summary_df, "first_wave", "last_wave", "mean_ctotal", "mean_inctotal"
        )

    assert run_upsert() == []
    assert run_upsert({"ctotal": 500}) == [(2009, 2009, 500, None)]
    assert run_upsert({"inctotal": 500}) == [(2009, 2009, None, 500)]
    # Simulate a corrupt data file.
    list_data_files(tmp_path / "out/panel/wave=2009")[0].write_bytes(b"cut short")
    assert run_upsert({"inctotal": 500}, {"wave": 2018, "inctotal": 700}) == [
        (2009, 2018, None, 600)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out/panel")), "wave") == [
        (2009,),
        (2018,),
    ]
    assert run_upsert({"wave": 2018, "inctotal": 700}) == [(2018, 2018, None, 700)]


def test_fingerprint_changes_when_nested_file_is_rewritten_with_same_size(
    spark, tmp_path
):
    file = tmp_path / "cover.parquet/wave=2009/part-0.parquet"
    file.parent.mkdir(parents=True)
    fingerprints = []
    for mtime, content in ((1000, b"one"), (1000, b"one"), (2000, b"two")):
        file.write_bytes(content)
        os.utime(file, (mtime, mtime))
        fingerprints.append(
            fingerprint_inputs(spark, str(tmp_path), ["cover", "herds"])
        )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
