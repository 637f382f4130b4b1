"""Tests for measures and analyses on small inputs with hand-computed expected values."""

import math

import pyarrow.parquet as pq
import pytest

from hearthstat.analysis import (
    decomposition,
    farming,
    inequality,
    land_prices,
    price_levels,
)
from hearthstat.measures import (
    assembly,
    farm,
    geography,
    income,
    inputs,
    land,
    livestock,
    money,
    panels,
    people,
    prices,
    units,
)
from hearthstat.plans.households import household_reserves
from hearthstat.plans.study import Study
from tests.support import approx_row, codebook, collect_column, create_df, module, rows

USD_EXCHANGE_RATE = 2586.89


def add_missing_columns(df, *columns):
    return df.selectExpr(
        "*", *(f"double(NULL) AS {c}" for c in columns if c not in df.columns)
    )


def test_component_trims_are_applied_sequentially(spark):
    # The 97.5th percentile of 0..200 is 195. The 2.5th percentile of the remaining 0..195 is 4.875.
    # For 2009, shared bounds drop rows with wages above 195 or business profits outside [5, 195].
    joined_df = spark.range(201).selectExpr(
        "2009 AS wave",
        "id AS hh",
        "double(id) AS profit_lvstk",
        "double((id + 100) % 201) AS wage_total",
        "double((id + 50) % 201) AS bs_profit",
    )
    amount_cols = (*assembly.COMPONENTS, *assembly.ADDITIONAL_AMOUNTS)
    profit_by_hh = dict(
        rows(
            assembly.trim_components(add_missing_columns(joined_df, *amount_cols)),
            "hh",
            "profit_lvstk",
        )
    )
    assert sorted({*range(201)} - {*profit_by_hh}) == [
        *range(96, 101),
        *range(146, 156),
    ]
    assert [hh for hh, profit in profit_by_hh.items() if profit is None] == [
        *range(5),
        *range(196, 201),
    ]


def test_harvest_value_includes_sales_and_unsold_output_but_excludes_seed(spark):
    kg_by_use = {
        "total": 100,
        "sell": 40,
        "gift": 5,
        "cons": 30,
        "sowing": 10,
        "store": 15,
    }
    priced_df = create_df(spark, "wave int", [2011, 2013]).selectExpr(
        "*",
        "1 AS season",
        "9000D AS value_sells",
        "300D AS p_c_district",
        "200D AS p_sell_district",
        *(f"{kg}D AS {use}_kg" for use, kg in kg_by_use.items()),
    )
    valued_df = prices.value_harvest(
        add_missing_columns(priced_df, "food_prod_kg", "animal_kg"), ["p_c_district"]
    )
    assert rows(
        valued_df, "wave", "total_value", "total2_value", "total3_value", "revenue"
    ) == [
        (2011, 30_000, 24_000, 23_000, 24_000),
        (2013, 30_000, 24_000, 23_000, 23_000),
    ]


def test_producer_prices_trim_upper_tail_and_null_implausible_medians(spark):
    sales = [
        ("a", 100, 1),
        ("a", 600, 2),
        ("b", 40, 1),
        ("b", 90_000, 1),
        (None, 500, 1),
        ("a", 5, 0),
    ]
    sales_df = create_df(
        spark, "county string, value_sells double, sell_kg double", sales
    ).selectExpr(
        "*",
        "2009 AS wave",
        "explode(array(1, 2)) AS season",
        "'Maize' AS crop",
        "1 AS price_region",
        "'d' AS district",
        "1D AS sell_units",
    )
    result_df = prices.producer_prices(sales_df).filter(
        "geo_level IN ('nation', 'county')"
    )
    assert rows(result_df, "season", "place", "price", "reports") == [
        (1, "a", 200, 2),
        (1, "all", 200, 4),
        (1, "b", None, 1),
        (2, "a", 200, 2),
        (2, "all", 300, 5),
        (2, "b", None, 2),
    ]


def test_crop_cost_includes_hired_services_only_in_some_waves(spark):
    farms_df = create_df(spark, "wave int", [2010, 2011]).selectExpr("*", "'1' AS hh")
    tools_df = module(
        spark,
        "hh_records",
        [{"wave": 2010, "farm_capital": 70, "rent_tools_cost": 64}],
        form="tool",
    )
    holdings_df = farm.compute_farm_holdings(
        farms_df.selectExpr("*", "1000D AS crop_revenue", "0D AS stored_crops"),
        farms_df.selectExpr(
            "*", "5D AS profit_lvstk", "if(wave = 2010, 30D, NULL) AS wealth_lvstk"
        ),
        farm.farm_tools(tools_df),
    )
    cost_exprs = (f"{2**i}D AS {column}" for i, column in enumerate(inputs.CROP_COSTS))
    rents_df = farm.compute_land_rents(module(spark, "parcels", []))
    account_df = farm.farm_account(
        holdings_df, farms_df.selectExpr("*", "1D AS area", *cost_exprs), rents_df
    )
    assert rows(account_df, "wave", "crop_cost", "crop_profit", "wealth_agrls") == [
        (2010, 127, 873, 100),
        (2011, 23, 977, None),
    ]


def test_household_head_is_first_candidate_with_all_three_forms(spark):
    forms = [
        {"form": "roster", "pid": "a", "hh_member": 1, "age": 70},
        {"form": "roster", "pid": "b", "hh_member": 1, "age": 40},
        {"form": "roster", "pid": None},
        {"form": "background", "pid": "a"},
        {"form": "background", "pid": "b", "bednet": 2, "father_educ": 99},
        {"form": "education", "pid": "b", "writeread": 4, "classeduc": 7},
        {"form": "education", "pid": "b", "writeread": 1, "classeduc": 9},
        {"form": "roster", "pid": "c", "hh": "2", "hh_member": 2},
    ]
    result_df = people.compute_household_demographics(
        module(spark, "person_records", forms)
    )
    columns = (
        "hh",
        "age",
        "bednet",
        "father_educ",
        "writeread",
        "classeduc",
        "familysize",
    )
    assert rows(result_df, *columns) == [("1", 40, 1, None, 0, 7, 3)]


def test_resolves_geography_from_first_cover_record_and_codebook(spark):
    cover_records = [
        {"region": 0, "county": "Own"},
        {"region": 3, "county": "Later"},
        {"wave": 2013, "region": 0, "county": "Unasked", "subcounty": "mill"},
        {"hh": "2", "district_code": 9},
    ]
    codebook_df = codebook(
        spark, ("district", 1, "Oak"), ("county", None, "MILL", "Listed")
    )
    result_df = geography.resolve_geography(
        module(spark, "cover", cover_records, district_code=1), codebook_df
    )
    assert rows(result_df.drop("urban")) == [
        (2009, "1", "Oak", "Own", 0, 1, 2),
        (2013, "1", "Oak", "Listed", 0, 0, 1),
    ]


def test_unit_factor_is_mean_of_seasonal_medians(spark):
    reports = [
        {"tokg": 10},
        {"tokg": 20},
        {"tokg": 90},
        {"tokg": 40, "season": 2},
        {"unit": 1},
    ]
    result_df = units.estimate_unit_factors(
        module(spark, "harvest", reports, unit=9, crop="Maize")
    )
    assert rows(result_df, "unit", "kg") == [(1, 1), (9, 30)]


def test_inputs_are_valued_at_median_price_and_allocated_by_share(spark):
    plots = [
        {
            "plot": 1,
            "org_used": 10,
            "org_bought": 2,
            "org_paid": 8,
            "family_days": [3, None, 5],
        },
        {"plot": 2, "org_bought": 1, "org_paid": 6},
        {"plot": 3, "org_bought": 0, "org_paid": 99},
    ]
    planting_df = module(
        spark, "planting", [{"share_pct": 25}, {}], plot=1, total_area=2
    )
    allocated_df = inputs.allocate_inputs(
        planting_df, inputs.value_inputs(module(spark, "plot_inputs", plots))
    )
    assert rows(allocated_df, "area", "org_fert", "hhlabor") == [
        (0.5, 12.5, 2),
        (2, 50, 8),
    ]


def test_deflates_amounts_to_2013_usd(spark):
    amounts_df = create_df(
        spark,
        "wave int, x double",
        [(2009, 0.709890102 * USD_EXCHANGE_RATE), (2013, 3 * USD_EXCHANGE_RATE)],
    )
    assert collect_column(
        money.deflate(amounts_df, ["x"]), "x", "wave"
    ) == pytest.approx([1, 3])


def test_food_conversion_uses_crop_factor_with_unit_fallback(spark):
    codebook_df = codebook(
        spark, ("food", 101, "maize", "Maize"), ("unit", 901, "heap")
    )
    weights_df = create_df(
        spark, "crop string, kg double", [("Maize", 2), ("Beans", 4), ("Yam", 9)]
    )
    factors_df = weights_df.selectExpr(
        "*", "901 AS unit", "2009 AS wave", "kg AS kg_median"
    )
    fallbacks_df = units.unit_fallbacks(factors_df, codebook_df)
    assert rows(fallbacks_df) == [(901, "heap", 4, "median")]
    purchase_fields = {
        "basket": "food",
        "unit": 901,
        "purch_quant": 3,
        "purch_value": 60,
    }
    consumption_df = module(
        spark, "consumption", [{"code": 101}, {"code": 102}], **purchase_fields
    )
    food_df = units.food_in_kg(consumption_df, factors_df, fallbacks_df, codebook_df)
    assert rows(food_df, "code", "purch_kg", "price") == [(101, 6, 10), (102, 12, 5)]


def test_household_without_geography_contributes_only_to_national_price(spark):
    purchases_df = create_df(
        spark, "hh string, price double", [("1", 10), ("1", 10), ("1", 40), ("2", 90)]
    )
    cover_df = module(spark, "cover", [{"district_code": 1, "region": 2}])
    geography_df = geography.resolve_geography(
        cover_df, codebook(spark, ("district", 1, "Oak"))
    )
    result_df = prices.consumer_prices(
        purchases_df.selectExpr("*", "2009 AS wave", "101 AS code"), geography_df
    )
    assert rows(result_df, "place", "price", "reports") == [
        ("2", 10, 3),
        ("Oak", 10, 3),
        ("all", 25, 4),
    ]


def test_subcounty_lookup_uses_first_reported_county(spark):
    cover_records = [
        {"county": "B"},
        {"county": "A"},
        {"county": "A"},
        {"wave": 2013, "subcounty": "MILL"},
    ]
    result_df = geography.subcounty_lookup(
        module(spark, "cover", cover_records, subcounty="Mill")
    )
    assert rows(result_df) == [("MILL", "B", 2, 3, 1)]


def test_fees_are_averaged_per_adviser_and_business_losses_are_preserved(spark):
    fees = [
        {"code": 1, "fee": 10},
        {"code": 1, "fee": 30},
        {"code": 2, "fee": 5},
        {"fee": 99},
    ]
    firms = [
        {"months": 3, "revenue": 10, "costs": [4, None, 2]},
        {"months": 2, "costs": [9]},
    ]
    records_df = module(
        spark,
        "hh_records",
        fees + [{"form": "firm", **firm} for firm in firms],
        form="extension",
    )
    empty_df = create_df(
        spark, "wave int, hh string, wealth double, animal_own double", []
    )
    assert rows(
        livestock.livestock_account(empty_df, records_df, empty_df), "extension_fees"
    ) == [(25,)]
    assert rows(
        income.compute_business_income(records_df), "bs_revenue", "bs_profit"
    ) == [(30, -6)]


def test_panels_keep_first_household_for_duplicate_linked_id(spark):
    links = [
        (2011, "7.0", 7, 1),
        (2013, "late", 7, 9),
        (2013, "early", 7, 5),
        (2013, "x", None, 6),
    ]
    crosswalk_df = create_df(
        spark, "wave int, hh string, linked_hh long, first_row long", links
    )
    households_df = panels.household_panel(
        crosswalk_df.select("wave", "hh"), crosswalk_df
    )
    assert rows(households_df, "hh", "source_hh", "waves_seen") == [
        (7, "7.0", 2),
        (7, "early", 2),
    ]

    harvests_df = crosswalk_df.filter("hh IN ('early', 'x')").selectExpr(
        "first_row AS row_id",
        "wave",
        "2 AS season",
        "hh",
        "1 AS plot",
        "'Maize' AS crop",
        "1 AS region",
        "0 AS urban",
        "80D AS total2_kg",
        "2D AS area",
        "3D AS hhlabor",
        f"{6 * USD_EXCHANGE_RATE}D AS revenue",
        f"{USD_EXCHANGE_RATE}D AS org_fert",
        f"{USD_EXCHANGE_RATE}D AS trans_cost",
    )
    records_df = farm.plot_crop_records(
        add_missing_columns(harvests_df, *inputs.CROP_COSTS, "hired_labor")
    )
    result_rows = rows(
        panels.plot_crop_panel(records_df, crosswalk_df),
        *"hh t y m l kg_over_area".split(),
    )
    assert result_rows == [pytest.approx((7, 7, 6, 2, 3, 40))]


def test_harvest_disposition_reports_uses_as_shares_of_total(spark):
    schema = "total_kg double, sell_kg double, cons_kg double, sowing_kg double"
    harvests_df = create_df(
        spark, schema, [(60, 10, 30, 5), (40, None, 20, 15)]
    ).selectExpr("*", "2009 wave", "1 hh")
    result_df = farming.compute_harvest_disposition(
        add_missing_columns(harvests_df, *(f"{use}_kg" for use in units.HARVEST_USES))
    )
    columns = ("sell_share", "cons_share", "reuse_share", "sell_yes", "cons_yes")
    assert rows(result_df, *columns) == [(0.1, 0.5, 0.2, False, True)]


def test_zero_wage_counts_as_non_participation(spark):
    wages_df = create_df(spark, "wage_total double", [0, 10, 30, None]).selectExpr(
        "*",
        "2009 wave",
        "0 urban",
        "2 familysize",
        "1D ctotal",
        "1D inctotal",
        "1D wtotal",
    )
    composition_df = inequality.composition_table(
        add_missing_columns(wages_df, *inequality.REPORTED_COMPONENTS)
    )
    result_df = composition_df.filter(
        "component = 'wage_total' AND subsample = 'rural'"
    )
    expected = [("capita", 10, "50%"), ("household", 20, "50%")]
    assert rows(result_df, "basis", "mean_value", "participation_text") == expected


def test_land_values_are_imputed_from_medians_in_and_out_of_sample(spark):
    reported_prices = [
        (2009, 50, False),
        (2010, 100, False),
        (2010, 300, False),
        (2010, 9000, True),
    ]
    parcels_df = create_df(
        spark, "wave int, p_acre double, outlier boolean", reported_prices
    ).selectExpr(
        "*",
        "bigint(p_acre) AS row_id",
        "'1' AS hh",
        "'d' AS district",
        "'c' AS county",
        "2D AS land_size",
        "2 * p_acre AS sell_value",
        *(f"1 AS {attribute}" for attribute in land.ATTRIBUTES),
    )
    result_df = land_prices.validate_imputation(
        parcels_df, land.fit_land_prices(parcels_df)
    )
    assert rows(
        result_df.filter("measure = 'value'"),
        "trial",
        "n",
        "mean_reported",
        "mean_imputed",
    ) == [
        ("2009_in", 1, 100, 100),
        pytest.approx(("2009_out", 1, 100, 400 * 0.709890102 / 0.77845969)),
        ("2010_in", 2, 400, 400),
    ]


def test_reserves_are_measured_in_months_of_consumption(spark, tmp_path):
    households_df = create_df(
        spark,
        "hh int, liquid_wealth double, ctotal double",
        [(1, 300, 1200), (2, 5, 0)],
    )
    household_waves_df = add_missing_columns(
        households_df.selectExpr("*", "2009 AS wave"), *assembly.RESERVES
    )
    paths = str(tmp_path), str(tmp_path / "out")
    Study(spark, *paths).store.write("household_waves", household_waves_df)
    assert collect_column(
        household_reserves(spark, *paths), "months_covered", "hh"
    ) == [3, None]


def test_quintile_shares(spark):
    panel_df = spark.range(1, 11).selectExpr(
        "2009 AS wave",
        "double(id) ctotal",
        "double(11 - id) inctotal",
        "double(id * id) wtotal",
    )
    top_quintile_df = decomposition.compute_quintile_shares(panel_df).filter(
        "ranking = 'ctotal' AND quintile = 4"
    )
    expected = approx_row((2, 19 / 55, 3 / 55, 181 / 385), 1e-9)
    assert rows(
        top_quintile_df, "households", "ctotal_share", "inctotal_share", "wtotal_share"
    ) == [expected]


def test_theil_decomposes_into_between_and_within_group_components(spark):
    households = [(0, 1, 2), (0, 2, 2), (1, 1, 6), (1, 2, 6)]
    panel_df = create_df(
        spark, "urban int, region int, ctotal double", households
    ).selectExpr("*", "2009 AS wave", "2 AS familysize", "int(NULL) AS district_code")
    theil = 0.25 * math.log(0.5) + 0.75 * math.log(1.5)
    result_df = decomposition.decompose_theil_by_geography(panel_df)
    assert rows(
        result_df, "place_kind", "theil", "between_places", "within_places"
    ) == [
        pytest.approx(("region", theil, 0, theil)),
        pytest.approx(("urban", theil, theil, 0)),
    ]


def test_equally_distributed_income_source_contributes_zero_to_gini(spark):
    income_df = create_df(
        spark,
        "hh long, crop_revenue double, wage_total double",
        [(1, 1, None), (2, 1, 2)],
    )
    panel_df = add_missing_columns(
        income_df.selectExpr("*", "2009 AS wave"), *decomposition.INCOME_SOURCES
    )
    result_df = decomposition.decompose_gini_by_income_source(panel_df).filter(
        "income_share > 0"
    )
    assert rows(
        result_df, "source", "income_share", "concentration", "contribution"
    ) == [
        ("crop_revenue", 0.5, 0, 0),
        ("wage_total", 0.5, 0.5, 0.25),
    ]


def test_food_price_index_is_weighted_by_national_budget_shares(spark):
    expenditures = [
        {"code": 1, "purch_value": 1},
        {"code": 2, "own_value": 3},
        {"code": 3, "gift_value": 4},
    ]
    shares_df = price_levels.compute_food_budget_shares(
        module(spark, "consumption", expenditures, basket="food")
    )
    median_prices = [
        ("nation", 1, 10),
        ("nation", 2, 10),
        ("county", 1, 160),
        ("county", 2, 10),
    ]
    prices_df = create_df(
        spark, "geo_level string, code int, price double", median_prices
    )
    result_df = price_levels.compute_food_price_index(
        prices_df.selectExpr("*", "2009 wave", "'x' place"), shares_df
    )
    assert rows(result_df, "items", "coverage", "price_index") == [
        pytest.approx((2, 0.5, 2))
    ]


def test_yields_farm_sizes_and_profits(spark):
    records = [(2009, 2, 10, 100), (2009, 4, 20, 300), (2010, 10, 0, None)]
    plots_df = create_df(
        spark, "wave int, area double, y double, kg_over_area double", records
    ).selectExpr(
        "*",
        "1L hh",
        "'Maize' crop",
        "1 season",
        "2 t",
        "y / area AS y_over_area",
        "1D m",
        "1D l",
    )
    assert rows(farming.summarize_crop_yields(plots_df)) == [
        ("Maize", 2009, 1, 2, 2, 150, 200, 250, 5)
    ]
    sizes_df = farming.summarize_farm_sizes(plots_df).filter("measure IN ('area', 'y')")
    assert rows(sizes_df, "measure", "mean_value") == [("area", 4), ("y", 30)]
    revenue_df = plots_df.selectExpr(
        "wave", "hh", "stack(2, 'low', y, 'high', 2 * y) AS (basis, revenue)"
    )
    costs_df = create_df(spark, "wave int, hh long, crop_cost double", [(2009, 1, 40)])
    profits_df = farming.compute_profit_by_price_basis(revenue_df, costs_df)
    assert rows(profits_df, "basis", "crop_profit") == [("high", 20), ("low", -10)]
