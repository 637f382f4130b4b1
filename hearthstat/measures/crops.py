"""Standardize crop names from free text, misspellings and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.functions.text import title_case
from hearthstat.measures.codebook import build_code_lookup, get_codebook_entries
from hearthstat.operators.chains import resolve_chains
from hearthstat.operators.relational import keep_first
from hearthstat.operators.skew import join_lookup
from hearthstat.runtime import materialize


def _get_aliases(codebook: DataFrame) -> DataFrame:
    aliases = get_codebook_entries(codebook, "alias").selectExpr(
        "row_id", "term AS source", "maps_to AS target"
    )
    return keep_first(aliases.dropna(), ["source"], rejected="count(*) - 1")


def compute_alias_closure(codebook: DataFrame) -> DataFrame:
    """Resolve each alias `term` to its canonical `crop` and count the `hops`; cycles give nulls."""
    return resolve_chains(_get_aliases(codebook)).selectExpr(
        "source AS term", "target AS crop", "hops"
    )


def build_alias_report(closure: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add `rejected`, the number of duplicate entries dropped for each term, to the closure."""
    return closure.join(
        _get_aliases(codebook).selectExpr("source AS term", "rejected"), "term"
    )


def standardize_crop_names(
    records: DataFrame, codebook: DataFrame, closure: DataFrame
) -> DataFrame:
    """Replace `crop` with its canonical name, keeping the uncorrected name as `title_name`.

    The free-text name takes precedence over the code. Names with cyclic aliases are not corrected.
    """
    crop_lookup = build_code_lookup(
        codebook, "crop", {"crop_code": "code"}, coded_name="term"
    )
    title_cased = with_columns(
        join_lookup(
            records,
            with_columns(crop_lookup, coded_name=title_case("coded_name")),
            ["crop_code"],
        ),
        title_name=when(col("crop") != "", title_case("crop")).otherwise(
            col("coded_name")
        ),
    )
    corrections = closure.selectExpr("term AS title_name", "crop AS corrected")
    corrected = join_lookup(title_cased, corrections, ["title_name"])
    return with_columns(corrected, crop="coalesce(corrected, title_name)").drop(
        "coded_name", "corrected"
    )


def suggest_aliases(named_records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Suggest the closest codebook crop, by edit distance, for each unrecognized name.

    Ties go to the crop with more records. Only distinct spellings are compared, each against a
    single array of the known crops.
    """
    by_crop = named_records.filter("crop IS NOT NULL").groupBy("crop")
    counts = materialize(by_crop.agg(*alias_columns(records="count(*)")))
    known_crops = (
        get_codebook_entries(codebook, "crop")
        .select(title_case("term").alias("crop"))
        .dropna()
        .distinct()
    )
    crop_list = known_crops.join(counts, "crop", "left").agg(
        expr("collect_list(struct(crop AS name, coalesce(records, 0) AS records))")
    )
    unmatched = with_columns(
        counts.join(known_crops, "crop", "left_anti"), crop_list=crop_list.scalar()
    )
    score_expr = "struct(levenshtein(crop, k.name) AS distance, -k.records AS rarity, k.name AS name)"
    best_matches = with_columns(
        unmatched, best=f"array_min(transform(crop_list, k -> {score_expr}))"
    )
    return best_matches.selectExpr(
        "crop", "records", "best.name AS suggestion", "best.distance"
    )
