"""Tests for measurement rules on hand-computed examples. All IDs and locations are synthetic."""

from dataclasses import replace

import pytest

from hearthstat.analysis.samples import balance_panel
from hearthstat.measures import (
    consumption,
    income,
    land,
    prices,
    units,
)
from hearthstat.plans.study import Study
from hearthstat.rules import STANDARD, Wave
from tests.support import codebook, collect_column, create_df, module, rows

CONVERSION_FACTORS_SCHEMA = "wave int, unit int, crop string, kg double"
CROP_PRICES_SCHEMA = "wave int, season int, crop string, geo_level string, place string"


def test_implausible_unit_factors_fall_back_to_median_across_waves(spark):
    reported = [
        (wave, 9, "Maize", kg) for wave, kg in zip(STANDARD.years, [10, 0, 12, 200])
    ]
    codebook_df = codebook(spark, ("unit", 9, "sack", None, 11))
    factors = units.reconcile_unit_factors(
        create_df(spark, CONVERSION_FACTORS_SCHEMA, reported), codebook_df
    )
    assert collect_column(factors, "kg", "wave") == [10, 11, 12, 11, 11]
    assert set(collect_column(factors, "kg_median", "wave")) == {11}


def test_bad_units_are_dropped_and_first_matching_override_applies(spark):
    reported = [
        (2009, unit, crop, 5) for unit in (2, 3, 4) for crop in ("Beans", "Maize")
    ]
    codebook_df = codebook(
        spark,
        ("bad_unit", 2),
        ("bad_unit", 3, "Beans"),
        ("unit_patch", 4, "Maize", None, 8),
        ("unit_patch", 4, None, None, 6),
    )
    factors = units.reconcile_unit_factors(
        create_df(spark, CONVERSION_FACTORS_SCHEMA, reported), codebook_df
    )
    expected = [(3, "Maize", 5), (4, "Beans", 6), (4, "Maize", 8)]
    assert rows(factors.where("wave = 2015"), "unit", "crop", "kg") == expected


def test_harvest_conversion(spark):
    records = [
        {"unit": 9, "tokg": 3, "total": 2, "sell": 5, "gift": 1},
        {"unit": 99, "tokg": 3, "total": 2},
        {"unit": 7, "total": 2, "sell": 5},
        {"unit": 1, "sell": 4},
        {"unit": 1, "sell": 4, "wave": 2010},
    ]
    factors = create_df(
        spark,
        CONVERSION_FACTORS_SCHEMA,
        [(2009, 9, "Maize", 10), (2009, 99, "Maize", 50)],
    )
    converted = units.harvest_in_kg(
        module(spark, "harvest", records, crop="Maize"), factors
    )
    assert collect_column(converted, "total_kg") == [20, 6, 2, None, 4]
    assert collect_column(converted, "sell_kg") == [20, None, 5, 4, 4]
    assert collect_column(converted, "total2_kg") == [30, 6, None, 4, 4]


def test_producer_and_consumer_prices_are_coalesced_before_donors_and_overrides(spark):
    sales = [
        (2013, 2, crop, "nation", "all", p)
        for crop, p in {"Yam": 100, "Taro": 70}.items()
    ]
    producer_df = create_df(spark, f"{CROP_PRICES_SCHEMA}, price double", sales)
    consumer_schema = "wave int, code int, geo_level string, place string, price double"
    consumer_df = create_df(spark, consumer_schema, [(2013, 115, "nation", "all", 150)])
    codebook_df = codebook(
        spark,
        ("food", 115, "yam", "Yam"),
        ("donor", None, "Taro", "Yam"),
        ("price_patch", 2015, "Yam", None, 999),
    )
    prices_df = prices.build_crop_price_table(producer_df, consumer_df, codebook_df)
    assert rows(prices_df, "wave", "season", "crop", "p_sell", "p_c") == [
        (2013, 1, "Taro", 150, 150),
        (2013, 1, "Yam", 150, 150),
        (2013, 2, "Taro", 100, 150),
        (2013, 2, "Yam", 100, 150),
        (2015, 2, "Taro", 100, 100),
        (2015, 2, "Yam", 999, 999),
    ]


def test_prices_fall_back_through_geographic_hierarchy(spark):
    levels = [
        ("county", "c", 1),
        ("district", "d", 2),
        ("region", "3", 3),
        ("nation", "all", 4),
    ]
    price_rows = [
        (2009, 1, "Yam", level, place, price, price) for level, place, price in levels
    ]
    prices_df = create_df(
        spark, f"{CROP_PRICES_SCHEMA}, p_sell double, p_c double", price_rows
    )
    join_keys = [("Yam", 3, "d", "c"), ("Yam", 3, "d", "x"), ("Yam", 3, "x", None)]
    join_keys += [("Yam", None, None, None), (None, 3, "d", "c")]
    ddl = "row_id long, wave int, season int, crop string, "
    ddl += "price_region int, district string, county string"
    harvest = create_df(
        spark, ddl, [(i, 2009, 1, *key) for i, key in enumerate(join_keys)]
    )
    priced = prices.resolve_prices(harvest, prices_df)
    assert collect_column(priced, "p_c_county") == [1, 2, 3, 4, None]
    assert collect_column(priced, "p_sell_region") == [3, 3, 3, 4, None]
    assert collect_column(priced, "finest_level") == [
        "county",
        "district",
        "region",
        "nation",
        None,
    ]


def test_consumption_is_annualized_and_early_wave_durables_count_purchases_only(spark):
    amounts = {"purch_value": 1, "away_value": 2, "own_value": 4, "gift_value": 8}
    records = [{"basket": "food", "code": 117}]
    records += [{"basket": "durable", "wave": wave} for wave in (2009, 2011)]
    account = consumption.consumption_account(
        module(spark, "consumption", records, **amounts)
    )
    assert rows(account, "wave", "cfood", "cnodur", "cdur", "animal_own") == [
        (2009, 15 * 52, None, 1, 4 * 52),
        (2011, None, None, 13, None),
    ]


def test_nonfarm_income_keeps_household_with_only_excluded_sources(spark):
    records = module(
        spark, "hh_records", [{"code": 11, "amount1": 9}], form="other_income"
    )
    account = income.nonfarm_income(module(spark, "person_records", []), records)
    assert rows(account) == [(2009, "1", None, None, None, None, None)]


def test_new_wave_can_be_configured_through_rules(spark):
    rules = replace(STANDARD, waves=(*STANDARD.waves, Wave(2018, price_index=1.25)))
    records = [
        (hh, wave, 0)
        for hh in (1, 2)
        for wave in rules.years
        if (hh, wave) != (2, 2018)
    ]
    panel = create_df(spark, "hh long, wave int, urban int", records)
    assert set(rows(balance_panel(panel, rules), "hh")) == {(1,)}
    assert rows(panel.where("wave = 2018").selectExpr(rules.deflator)) == [
        (1.25 * 2586.89,)
    ]


@pytest.mark.parametrize(
    ("method", "definition"),
    [("carry", "parcel_price_forward_fill"), ("median", "parcel_price_median_fill")],
)
def test_land_price_imputation_matches_sql_and_fills_all_parcels(
    regular, method, definition
):
    study = Study(
        regular.spark, regular.folder, rules=replace(STANDARD, land_fill=method)
    )
    expected = regular.pandas(definition).query("wave == 2013").sort_values("row_id")
    priced = study.priced_parcels.where("wave = 2013")
    assert collect_column(priced, "price_hat") == pytest.approx(
        list(expected["price_hat"])
    )
    unpriced_counts = collect_column(
        land.build_fill_report(priced), "unpriced", "fill_step"
    )
    assert unpriced_counts == sorted(unpriced_counts, reverse=True)
    assert (unpriced_counts[0], unpriced_counts[-1]) == (
        priced.where("fill_step > 0").count(),
        0,
    )
