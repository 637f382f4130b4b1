"""Tests for alias suggestions and the auxiliary tables that jobs write for manual review."""

import pytest

from hearthstat.measures.crops import suggest_aliases
from hearthstat.plans import audits, farms, households, lookups
from hearthstat.streaming import fieldwork
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    codebook,
    list_data_files,
    create_df,
    rows,
)


def test_suggests_closest_codebook_crop_by_edit_distance(inputs):
    crop_counts = inputs.pandas("clean_crop_names")["crop"].value_counts()
    known_crops = set(
        inputs.pandas("codebook").query("kind == 'crop'")["term"].dropna().str.title()
    )
    expected = []
    for crop in sorted(set(crop_counts.index) - known_crops):
        scores = (
            (brute_force.edit_distance(crop, name), -crop_counts.get(name, 0), name)
            for name in known_crops
        )
        distance, _, suggestion = min(scores)
        expected.append((crop, crop_counts[crop], suggestion, distance))
    assert expected and rows(inputs.run(lookups.crop_alias_suggestions)) == expected


def test_suggestions_break_ties_by_frequency_and_count_accent_as_one_edit(spark):
    crops_df = create_df(spark, "crop string", ["Xea", "Tea", "Café", None])
    names = ["pea", "TEA", "cafe", "cafa"]
    suggestions_df = suggest_aliases(
        crops_df, codebook(spark, *(("crop", 1, name) for name in names))
    )
    assert rows(suggestions_df) == [("Café", 1, "Cafa", 1), ("Xea", 1, "Tea", 1)]
    assert rows(suggest_aliases(crops_df, codebook(spark)))[0] == (
        "Café",
        1,
        None,
        None,
    )


def test_lookup_tables_are_written_in_sorted_order(regular):
    def read_rows_in_file_order(name, *columns):
        files = list_data_files(f"{regular.output_dir}/{name}")
        dfs = (regular.spark.read.parquet(str(file)).select(*columns) for file in files)
        return [tuple(row) for df in dfs for row in df.collect()]

    regular.run(lookups.subcounty_lookup_build)
    subcounties = read_rows_in_file_order("subcounty_lookup", "county", "subcounty")
    assert subcounties and subcounties == sorted(
        subcounties, key=lambda row: (row[0] is None, row)
    )
    regular.run(lookups.unit_factor_table)
    for wave in (2009, 2015):
        units = read_rows_in_file_order(f"unit_factors/wave={wave}", "unit")
        assert units and units == sorted(units)


def test_stored_link_problems_reconcile_with_audit_totals(regular):
    audit = regular.run(audits.module_link_audit).toPandas()
    problems = (
        regular.stored("module_link_problems")
        .toPandas()
        .groupby("problem")["row_count"]
    )
    for kind in ("orphan", "ambiguous"):
        assert problems.size()[kind] == audit[f"{kind}_households"].sum()
        assert problems.sum()[kind] == audit[f"{kind}_rows"].sum()


def test_plot_crop_reports_match_source_tables(regular):
    plot_crops = regular.run(farms.plot_crop_table).toPandas().query("wave == 2011")
    report_df = regular.stored("plot_crop_trim_report").where(
        "wave = 2011 AND measure = 'y'"
    )
    after_trim, before_trim = rows(report_df, "stage", "n", "max_value")
    farm_output = plot_crops.groupby("hh")["y"].sum()
    assert after_trim == pytest.approx(("after", len(farm_output), farm_output.max()))
    assert (
        before_trim[1]
        == regular.pandas("harvest").query("wave == 2011")["hh"].nunique()
        > after_trim[1]
    )

    panel = regular.run(farms.plot_crop_panel).toPandas().dropna(subset="y")
    expected_counts = panel.value_counts(["wave", "region", "crop"]).reset_index()
    assert_tables_equal(regular.stored("plot_crop_counts"), expected_counts)


def test_own_animal_produce_is_written_to_separate_table(regular):
    account_df = regular.run(households.consumption_account).where(
        "animal_own IS NOT NULL"
    )
    stored_df = regular.stored("animal_produce")
    assert_tables_equal(stored_df, account_df.select(stored_df.columns))


def test_every_harvest_record_is_either_accepted_or_quarantined(regular):
    quarantined_ids = set(
        rows(regular.run(fieldwork.stream_harvest_validation), "row_id")
    )
    accepted_ids = rows(regular.stored("accepted_harvest"), "row_id")
    all_ids = regular.db.sql("SELECT row_id FROM harvest ORDER BY row_id").fetchall()
    assert sorted([*accepted_ids, *quarantined_ids]) == all_ids
