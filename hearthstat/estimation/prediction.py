"""Persisted ridge regression for a positive target with nullable, mixed-type features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthstat.estimation.absorbed import OUTCOME, ModelDimensions, fit_absorbed
from hearthstat.estimation.least_squares import INTERCEPT
from hearthstat.functions.expressions import (
    array_of,
    with_columns,
    literal,
    alias_columns,
)
from hearthstat.operators.skew import join_lookup
from hearthstat.runtime import materialize, working_tables

# Clamp log predictions so that exp() stays positive and finite under extreme extrapolation.
_MAX_LOG_VALUE = 700


@dataclass(frozen=True)
class LogLinearModel:
    """Model of ln(`target`) with an effect per categorical level and a slope per numeric feature.

    Features are columns or expressions. Effects are shrunk towards 0 as if each level had
    `shrinkage` extra rows at the overall mean, so rare levels contribute little and unseen levels
    contribute nothing. A null numeric feature is treated as 0 and gets a missing-value indicator.

    Every observed level gets an effect, regardless of cardinality, and the fit is exact. The model
    is saved as a Parquet table with columns `term` and `effect`.
    """

    target: str
    categories: Sequence[str]
    numbers: Sequence[str] = ()
    shrinkage: float = 2.0

    def fit(self, training_df: DataFrame, path: str) -> bool:
        """Fit on rows with a positive target and save to `path`. Return False if there are none."""
        valid_df = training_df.filter(f"{self.target} > 0")
        # Approximate counts suffice because they only affect how the work is partitioned.
        count_exprs = (
            f"approx_count_distinct({_level_label_expr(category)})"
            for category in self.categories
        )
        n_rows, *cardinalities = valid_df.selectExpr("count(*)", *count_exprs).first()
        if n_rows == 0:
            return False
        absorbed_category = self.categories[cardinalities.index(max(cardinalities))]
        design_df = valid_df.select(
            *alias_columns(
                model="0L",
                weight="1D",
                outcome=f"ln({self.target})",
                absorbed=_level_label_expr(absorbed_category),
                vector=self._vector(
                    [
                        category
                        for category in self.categories
                        if category != absorbed_category
                    ]
                ),
            )
        )
        dimensions = ModelDimensions(
            n_rows,
            max(cardinalities),
            sum(cardinalities) - max(cardinalities) + 2 * len(self.numbers) + 1,
        )
        with working_tables():
            fit = fit_absorbed(materialize(design_df), dimensions, self.shrinkage)
            slopes = fit.slopes.filter(f"col <> '{OUTCOME}'").select("col", "slope")
            effects = fit.effects.selectExpr("row AS term", "effect").union(slopes)
            effects.write.parquet(path, mode="overwrite")
        return True

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add `output_col` with predictions from the model saved at `path`."""
        indexed_df = materialize(with_columns(df, _row="monotonically_increasing_id()"))
        terms = indexed_df.selectExpr(
            "_row", f"inline({self._vector(self.categories)})"
        )
        matched_terms = join_lookup(
            terms, df.sparkSession.read.parquet(path), ["term"], "inner"
        )
        clamped_log = (
            f"least(greatest(sum(value * effect), -{_MAX_LOG_VALUE}), {_MAX_LOG_VALUE})"
        )
        predictions = matched_terms.groupBy("_row").agg(
            *alias_columns(**{output_col: f"exp({clamped_log})"})
        )
        return indexed_df.join(predictions, "_row").drop("_row")

    def fit_and_predict(
        self, training_df: DataFrame, df: DataFrame, path: str, output_col: str
    ) -> DataFrame:
        """Fit and save the model, then score `df`. Predict null if there are no training rows."""
        if self.fit(training_df, path):
            return self.predict(df, path, output_col)
        return with_columns(df, **{output_col: "double(NULL)"})

    def _vector(self, categories: Sequence[str]) -> str:
        terms = {
            literal(INTERCEPT): "1D",
            **dict.fromkeys(map(_level_label_expr, categories), "1D"),
        }
        for feature in self.numbers:
            term = f"if(({feature}) IS NULL, {literal(f'no {feature}')}, {literal(feature)})"
            terms[term] = f"coalesce(double({feature}), 1D)"
        return array_of(
            f"struct({term} AS term, {value} AS value)" for term, value in terms.items()
        )


def _level_label_expr(category: str) -> str:
    return f"{literal(category)} || coalesce('=' || string({category}), ' unknown')"
