"""Physical plan checks for scans and shuffles, whose cost does not show in timings on small inputs."""

import contextlib
import io
import re

import pytest
from pyspark.sql.types import StructType

from hearthstat.analysis import samples
from hearthstat.measures import consumption, panels, people
from hearthstat.operators.statistics import gini
from hearthstat.plans import households
from hearthstat.plans.panel_study import CompanionPanel
from hearthstat.plans.study import Study
from hearthstat.sources import csv_files
from hearthstat.sources.tables import read_table
from tests.support import create_df, module, rows, session_with


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_types(df):
    return re.findall(r"Arguments: (\w+)partitioning", get_query_plan(df))


def test_job_wages_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(households.job_wages(spark, small_dir))
    assert "EqualTo(form,jobs)" in plan
    assert "Exchange" not in plan and "illdays" not in plan


def test_consumption_account_partially_aggregates_before_single_shuffle(
    spark, small_dir
):
    account_df = consumption.consumption_account(
        read_table(spark, small_dir, "consumption")
    )
    assert get_shuffle_types(account_df) == ["hash"]
    assert "partial_sum" in get_query_plan(
        account_df
    ) and "purch_quant" not in get_query_plan(account_df)


def test_gini_aggregates_immediately_after_range_shuffle(spark, small_dir):
    gini_df = gini(read_table(spark, small_dir, "consumption"), "purch_value", ["wave"])
    operators = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate|Window)",
        get_query_plan(gini_df),
        re.MULTILINE,
    )
    assert get_shuffle_types(gini_df)[0] == "range" and operators[:2] == [
        "Exchange",
        "HashAggregate",
    ]


def test_estimation_sample_is_read_without_shuffle(spark, small_dir):
    sample_df = samples.build_estimation_sample(
        CompanionPanel(spark, small_dir).variables
    )
    assert get_shuffle_types(sample_df) == [] and "Window" not in get_query_plan(
        sample_df
    )


@pytest.mark.parametrize("table", ["food_kg", "harvest_kg", "valued_harvest"])
def test_unit_conversion_and_pricing_do_not_shuffle_records(regular, table):
    records_df = getattr(
        Study(regular.spark, regular.folder, regular.output_dir), table
    )
    shuffled_columns = re.findall(
        r"\) Exchange\nInput (.*)", get_query_plan(records_df)
    )
    assert not any("hh#" in columns for columns in shuffled_columns)
    assert not re.search(
        "SortMergeJoin|Cartesian|NestedLoop|Python|Pandas", get_query_plan(records_df)
    )


def test_household_panel_shuffles_amounts_once(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    links = [
        (2011, "7.0", 7, 1),
        (2013, "late", 7, 9),
        (2013, "early", 7, 5),
        (2013, "gone", 7, 2),
    ]
    crosswalk_df = create_df(
        session, "wave int, hh string, linked_hh long, first_row long", links
    )
    amounts = [(2011, "7.0", 1), (2013, "late", 2), (2013, "early", None)]
    waves_df = create_df(session, "wave int, hh string, ctotal double", amounts)
    panel_df = panels.household_panel(waves_df, crosswalk_df)
    shuffled_columns = re.findall(r"\) Exchange\nInput (.*)", get_query_plan(panel_df))
    assert sum("ctotal#" in columns for columns in shuffled_columns) == 1
    assert "min_by(ctotal" not in get_query_plan(panel_df)
    assert rows(panel_df) == [(7, 2011, 1, "7.0", 2), (7, 2013, None, "early", 2)]


def test_merge_person_forms_uses_pid_as_leading_sort_key(spark):
    forms_df = module(spark, "person_records", [{"form": "roster", "pid": "1"}])
    sort_keys = re.findall(
        r"\) Sort\n.*\nArguments: \[(\w+)#",
        get_query_plan(people.merge_person_forms(forms_df)),
    )
    assert set(sort_keys) == {"pid"}


@pytest.mark.parametrize("task_bytes, shuffled", [(100, False), (5, True), (0, True)])
def test_csv_lines_are_shuffled_only_for_large_files(
    spark, monkeypatch, task_bytes, shuffled
):
    monkeypatch.setattr(csv_files, "TASK_BYTES", task_bytes)
    file_rows = [(1, b"n\n10\n", [["n"]]), (2, b"x,N\n0,20\n\n0,many\n", [["n"]])]
    files_df = create_df(
        spark, "file_id long, payload binary, sources array<array<string>>", file_rows
    )
    parsed_df = csv_files.parse_csv_files(files_df, StructType.fromDDL("n int"))
    assert ("Exchange" in get_query_plan(parsed_df)) == shuffled
    assert rows(parsed_df) == [
        (1, 2, 10, None),
        (2, 2, 20, None),
        (2, 4, None, "unreadable n"),
    ]
