"""End-to-end tests for the survey rebuild: results, query plans and crash recovery."""

import contextlib
import io
import re
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hearthstat.analysis.insurance import run_risk_sharing_tests
from hearthstat.plans.rebuild import RESULT_TABLES, survey_rebuild
from hearthstat.plans.study import INPUT_TABLES
from hearthstat.sources.csv_files import scan_csv
from hearthstat.sources.store import Store
from tests.support import (
    InputDataset,
    SimulatedCrash,
    create_input_table,
    assert_tables_equal,
    list_data_files,
    create_df,
    rows,
)


@pytest.fixture(scope="module")
def rebuilt(regular, tmp_path_factory):
    """Run the rebuild uninterrupted and capture the query plan of every Parquet write."""
    inputs = InputDataset(
        regular.spark, regular.folder, str(tmp_path_factory.mktemp("rebuilt"))
    )
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_parquet)
        grid_df = inputs.run(survey_rebuild)
    with contextlib.redirect_stdout(io.StringIO()) as plans:
        for df in written_dfs:
            df.explain()
    return SimpleNamespace(inputs=inputs, grid=grid_df, plans=plans.getvalue())


def test_panel_csv_export_round_trips(rebuilt):
    panel_df = rebuilt.inputs.stored("household_panel")
    export_path = f"{rebuilt.inputs.output_dir}/household_panel_csv"
    assert_tables_equal(
        scan_csv(panel_df.sparkSession, export_path, panel_df.schema),
        panel_df,
        tolerance=0,
    )


def test_plans_avoid_cross_joins_python_udfs_and_single_partition_shuffles(rebuilt):
    assert "BroadcastHashJoin" in rebuilt.plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas", rebuilt.plans
    )
    assert "Exchange SinglePartition" not in rebuilt.plans


def test_scans_use_predicate_pushdown_and_column_pruning(rebuilt):
    assert "EqualTo(form,jobs)" in rebuilt.plans
    assert "EqualTo(basket,food)" in rebuilt.plans
    assert "remarks" not in rebuilt.plans


def test_resumed_run_reuses_completed_stages_and_rebuilds_partial_stage(
    rebuilt, tmp_path, monkeypatch
):
    inputs = InputDataset(rebuilt.inputs.spark, rebuilt.inputs.folder, str(tmp_path))
    original_write = Store.write

    def crash_during_wealth_write(store, name, table, partition_by=()):
        if name == "wealth_account":
            table.limit(3).write.parquet(store.claim(name), mode="overwrite")
            raise SimulatedCrash
        return original_write(store, name, table, partition_by)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "write", crash_during_wealth_write)
        inputs.run(survey_rebuild)
    completed_files = list_data_files(tmp_path / "farm_wealth") + list_data_files(
        tmp_path / "unit_factors"
    )
    assert completed_files and not list_data_files(tmp_path / "household_panel")

    assert_tables_equal(inputs.run(survey_rebuild), rebuilt.grid)
    assert all(file.exists() for file in completed_files)
    for name in ("wealth_account", "household_panel", *RESULT_TABLES):
        assert_tables_equal(inputs.stored(name), rebuilt.inputs.stored(name))

    files_before_rerun = list_data_files(tmp_path)
    assert_tables_equal(inputs.run(survey_rebuild), rebuilt.grid)
    assert list_data_files(tmp_path) == files_before_rerun


def test_recovers_income_coefficient_from_synthetic_panel(spark):
    rng = np.random.default_rng(11)
    shocks, records = rng.normal(0, 0.3, (4, 5)), []
    for hh in range(3000):
        region, hh_effect = hh % 4, rng.normal(0, 3)
        for t, wave in enumerate((2009, 2010, 2011, 2013, 2015)):
            lny = hh_effect + rng.normal()
            lnc = (
                hh_effect
                + shocks[region, t]
                + 0.3 * (lny - hh_effect)
                + rng.normal(0, 0.05)
            )
            records.append(
                (hh, wave, region, hh % 3 // 2, lnc, lnc, lny, *np.exp([hh_effect] * 3))
            )
    amounts_ddl = ", ".join(
        f"{x} double" for x in "lnc lncfood lny ctotal inctotal wtotal".split()
    )
    panel_df = create_df(
        spark, f"hh long, wave int, region int, urban int, {amounts_ddl}", records
    )
    grid = run_risk_sharing_tests(panel_df).where("estimator = 'fe'").toPandas()
    assert grid["coef"].to_numpy() == pytest.approx(0.3, abs=0.02)
    assert ((grid["coef"] - 0.3).abs() < grid["half_width"]).mean() > 0.8


def test_empty_inputs_produce_grid_with_zero_counts_and_null_estimates(spark, tmp_path):
    for name in INPUT_TABLES:
        pq.write_table(create_input_table(name, []), tmp_path / f"{name}.parquet")
    grid_df = survey_rebuild(spark, str(tmp_path))
    assert (
        rows(grid_df, "n", "households", "min_n", "coef", "se")
        == [(0, 0, 0, None, None)] * 360
    )
