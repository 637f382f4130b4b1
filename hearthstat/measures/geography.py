"""Resolve household locations from survey cover sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.expressions import with_columns, explode_cases, alias_columns
from hearthstat.measures.codebook import build_code_lookup
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import join_lookup
from hearthstat.rules import STANDARD, Rules

HOUSEHOLD_KEYS = ["wave", "hh"]
# Geographic levels for price aggregation, coarsest first, mapped to their location expressions.
PRICE_LEVELS = {
    "nation": "'all'",
    "region": "string(price_region)",
    "district": "district",
    "county": "county",
}


def resolve_geography(
    cover: DataFrame,
    codebook: DataFrame,
    rules: Rules = STANDARD,
    districts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per wave and household in a known district, using its first cover sheet.

    For waves that did not collect the county, it is looked up by subcounty. Where the capital is
    coded as a separate region, it stays separate in `price_region` and maps to 1 in `region`.

    `districts` overrides the codebook's lookup from `district_code` to `district`. If it is given,
    `cover` must also have a `district_name` column, which takes precedence when not null.
    """
    location_columns = ["region", "urban", "district_code", "county", "subcounty"]
    reported_district = "string(NULL)" if districts is None else "upper(district_name)"
    cover_sheets = cover.select(
        "row_id",
        *HOUSEHOLD_KEYS,
        *location_columns,
        *alias_columns(own_name=reported_district),
    )
    deduplicated = keep_first(cover_sheets, HOUSEHOLD_KEYS, cover_rows="count(*)")
    if districts is None:
        districts = build_code_lookup(
            codebook, "district", {"district_code": "code"}, district="term"
        )
    counties = build_code_lookup(
        codebook, "county", {"subcounty": "term"}, listed_county="maps_to"
    )
    joined = join_lookup(
        deduplicated, with_columns(districts, is_listed="true"), ["district_code"]
    )
    with_district = with_columns(
        joined.filter("is_listed OR own_name IS NOT NULL"),
        district="coalesce(own_name, district)",
    )
    with_county = join_lookup(
        with_columns(with_district, subcounty="upper(subcounty)"),
        counties,
        ["subcounty"],
    )
    asks_county = rules.in_waves(lambda wave: wave.asks_county)
    is_capital = (
        f"{rules.in_waves(lambda wave: wave.capital_is_region_zero)} AND region = 0"
    )
    return with_county.selectExpr(
        *HOUSEHOLD_KEYS,
        "district",
        f"if({asks_county}, nullif(county, ''), listed_county) AS county",
        "region AS price_region",
        f"if({is_capital}, 1, region) AS region",
        "urban",
        "cover_rows",
    )


def with_geography(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Add household location columns, which are null if there is no usable cover sheet."""
    return join_lookup(df, geography.drop("cover_rows"), HOUSEHOLD_KEYS)


def explode_geo_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `geo_level` with a non-null `place`."""
    levels = explode_cases(["geo_level", "place"], PRICE_LEVELS)
    return df.select("*", levels).filter("place IS NOT NULL")


def subcounty_lookup(cover: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Map each upper-cased subcounty to its first reported county, with supporting counts."""
    asks_county = rules.in_waves(lambda wave: wave.asks_county)
    cover_sheets = cover.filter("subcounty <> ''").selectExpr(
        "row_id",
        "upper(subcounty) AS subcounty",
        f"if({asks_county}, nullif(county, ''), NULL) AS county",
        f"NOT {asks_county} AS later",
    )
    pair_counts = cover_sheets.groupBy("subcounty", "county").agg(
        *alias_columns(
            first_row="min(row_id)", sheets="count(*)", later_rows="count_if(later)"
        )
    )
    return pair_counts.groupBy("subcounty").agg(
        *alias_columns(
            county="min_by(county, first_row) FILTER (WHERE county IS NOT NULL)",
            county_count="count(county)",
            evidence_rows="sum(if(county IS NULL, 0, sheets))",
            later_rows="sum(later_rows)",
        )
    )
