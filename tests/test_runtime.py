"""Tests for materialized working tables, broadcast size limits, concurrent steps and the CLI."""

import contextlib
import io
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hearthstat import cli, runtime
from hearthstat.operators.skew import join_lookup
from hearthstat.plans.tables import Tables, view
from hearthstat.sources.store import Store
from tests.support import session_with


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since a live session's checkpoint directory cannot be unset."""
    context = SimpleNamespace(
        master=master, applicationId="a", getCheckpointDir=lambda: checkpoint_dir
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/house"}
    )


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_under_configured_checkpoint_dir(spark):
    checkpoint_dir = urlparse(spark.conf.get("spark.checkpoint.dir")).path
    assert get_table_dir(runtime.materialize(spark.range(3))).is_relative_to(
        checkpoint_dir
    )


def test_shared_folder_uses_spark_context_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///scratch")
    assert runtime.get_shared_folder(session) == "hdfs:///scratch/hearthstat-a"


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    monkeypatch.delenv(runtime.LOCAL_FOLDER, raising=False)
    assert (
        runtime.get_shared_folder(make_stub_session("local[2]"))
        == "file:/house/hearthstat-a"
    )
    monkeypatch.setenv(runtime.LOCAL_FOLDER, "/disk")
    assert (
        runtime.get_shared_folder(make_stub_session("local[2]")) == "/disk/hearthstat-a"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_folder(make_stub_session(master))


def test_materialize_result_deletes_intermediate_tables_unless_retained(spark):
    table_dirs = {}

    def run_step(num_rows):
        (temp_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(num_rows))
        )
        with runtime.working_tables(keep=True):
            retained_df = runtime.materialize(temp_df)
        table_dirs.update(
            passing=get_table_dir(temp_df), kept=get_table_dir(retained_df)
        )
        return temp_df

    result_df = runtime.materialize_result(run_step, 3)
    assert result_df.count() == 3
    assert {name: path.exists() for name, path in table_dirs.items()} == {
        "passing": False,
        "kept": True,
    }
    result_dir = get_table_dir(result_df)
    runtime.release(result_df)
    assert not result_dir.exists()


def test_only_working_tables_can_be_released(spark, tmp_path):
    stored_df = Store(spark, tmp_path).write("t", spark.range(3))
    with pytest.raises(KeyError):
        runtime.release(stored_df)
    assert stored_df.count() == 3


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (9000, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, tmp_path, size, broadcast):
    conf = {
        runtime.MAX_BROADCAST_BYTES: 9000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = session_with(spark, conf)
    fact_df = session.range(10_000)
    lookup_df = session.range(0, size, 1, 1)
    computed_join_df = fact_df.join(runtime.prepare_lookup(lookup_df), "id")
    stored_join_df = join_lookup(
        fact_df, Store(session, tmp_path / "a b").write("t", lookup_df), ["id"], "inner"
    )
    for joined_df in (computed_join_df, stored_join_df):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            joined_df.explain()
        assert ("BroadcastHashJoin" in plan.getvalue(), joined_df.count()) == (
            broadcast,
            size,
        )


def test_concurrent_builds_compute_shared_dependency_once(spark):
    build_calls = []

    class ExampleTables(Tables):
        @view
        def common(self):
            build_calls.append(spark.range(3).count())
            return spark.range(3)

        @view
        def left(self):
            return self.common.filter("id = 0")

        @view
        def right(self):
            return self.common.filter("id > 0")

    assert [
        df.count() for df in ExampleTables(Store(spark)).build("left", "right")
    ] == [1, 2]
    assert build_calls == [3]


def test_cli_writes_and_shows_result(spark, small_dir, tmp_path, capsys):
    cli.main(["livestock_prices", small_dir, str(tmp_path), "--show", "2"], spark)
    assert "p_sold" in capsys.readouterr().out
    result_dir, stage_dir = (
        tmp_path / name for name in ("results/livestock_prices", "livestock_prices")
    )
    assert (
        spark.read.parquet(str(result_dir)).count()
        == spark.read.parquet(str(stage_dir)).count()
        > 0
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "survey_rebuild" in cli.discover_jobs()
        and "read_stream" not in cli.discover_jobs()
    )
    assert all(name in help_text for name in cli.discover_jobs())
