"""Model-based imputation of land prices and consumption, evaluated on held-out waves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.analysis.land_prices import BASE_WAVE, TEST_WAVE
from hearthstat.estimation.prediction import LogLinearModel
from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.measures.land import (
    ATTRIBUTES,
    VALID_PRICE_PREDICATE,
    price_growth_expr,
)
from hearthstat.operators.relational import join_group_stats
from hearthstat.rules import STANDARD, Rules

LAND_PRICE_MODEL = LogLinearModel(
    "p_acre", categories=("district", "county", *ATTRIBUTES), numbers=("ln(land_size)",)
)
# Amounts are scaled to thousands so their logs are near 0, the fill value for missing features.
CONSUMPTION_MODEL = LogLinearModel(
    "ctotal",
    categories=("region", "district_code", "urban", "sex", "writeread"),
    numbers=(
        "ln(inctotal / 1000)",
        "pow(ln(inctotal / 1000), 2)",
        "ln(wtotal / 1000)",
        "ln(familysize / 5)",
        "ln(age / 45)",
        "pow(ln(age / 45), 2)",
        "if(classeduc BETWEEN 0 AND 30, classeduc / 6 - 1, NULL)",
    ),
)


def _compute_log_rmse(
    test_df: DataFrame, actual: str, model: str, baseline: str
) -> DataFrame:
    """Compute the log-scale RMSE of the model and baseline predictions."""
    predictions = {"model_rmse": model, "baseline_rmse": baseline}
    rmse_exprs = {
        name: f"sqrt(avg(pow(ln({actual}) - ln({p}), 2)))"
        for name, p in predictions.items()
    }
    return test_df.filter(f"{actual} > 0").agg(
        *alias_columns(test_rows="count(*)", **rmse_exprs)
    )


def _filter_reported_prices(screened_parcels: DataFrame, wave: int) -> DataFrame:
    return screened_parcels.filter(f"wave = {wave} AND {VALID_PRICE_PREDICATE}")


def predict_land_prices(screened_parcels: DataFrame, model_path: str) -> DataFrame:
    """Train on the base wave and predict `price_hat` for parcels in all other waves.

    Predictions are prices per acre at the base wave's price level.
    """
    train_df = _filter_reported_prices(screened_parcels, BASE_WAVE)
    scoring_df = screened_parcels.filter(f"wave <> {BASE_WAVE}")
    return LAND_PRICE_MODEL.fit_and_predict(
        train_df, scoring_df, model_path, "price_hat"
    )


def land_price_errors(
    predictions: DataFrame, screened_parcels: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute log RMSE against the test wave's reported prices.

    The baseline is the county's geometric mean price, falling back to the overall geometric mean.
    """
    train_df = _filter_reported_prices(screened_parcels, BASE_WAVE)
    geomean_expr = "exp(avg(ln(p_acre)))"
    test_df = with_columns(
        _filter_reported_prices(predictions, TEST_WAVE), price_wave=str(BASE_WAVE)
    )
    test_df = join_group_stats(
        test_df,
        train_df.groupBy("county").agg(*alias_columns(local=geomean_expr)),
        ["county"],
    )
    test_df = join_group_stats(
        test_df, train_df.agg(*alias_columns(overall=geomean_expr)), []
    )
    actual = f"p_acre / {price_growth_expr(rules)}"
    return _compute_log_rmse(test_df, actual, "price_hat", "coalesce(local, overall)")


def predict_consumption(
    panel: DataFrame, model_path: str, rules: Rules = STANDARD
) -> DataFrame:
    """Train on earlier waves and predict `ctotal_hat` for households in the last wave."""
    last_wave = rules.years[-1]
    train_df = panel.filter(f"wave < {last_wave}")
    scoring_df = panel.filter(f"wave = {last_wave}")
    predictions = CONSUMPTION_MODEL.fit_and_predict(
        train_df, scoring_df, model_path, "ctotal_hat"
    )
    return with_columns(predictions, is_gap="ctotal IS NULL")


def consumption_errors(
    predictions: DataFrame, panel: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute log RMSE against the last wave's observed consumption.

    The baseline is the geometric mean of consumption in earlier waves.
    """
    baseline = panel.filter(f"wave < {rules.years[-1]}").agg(
        *alias_columns(overall="exp(avg(ln(ctotal)))")
    )
    return _compute_log_rmse(
        join_group_stats(predictions, baseline, []), "ctotal", "ctotal_hat", "overall"
    )
