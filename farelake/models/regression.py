"""Linear regression with a learned offset per group, such as a zone or a route."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelake.operators.joins import LookupTable
from farelake.sources.scratch import materialize

# Minimal L2 regularization to keep the system solvable with constant or collinear features.
_RIDGE = 1e-6


@dataclass(frozen=True)
class FittedRegression:
    """A linear formula as a SQL expression, with the `offset` of each group seen in training."""

    formula: str
    offsets: LookupTable

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Groups not seen in training get an offset of 0."""
        prediction = expr(f"{self.formula} + coalesce(offset, 0D)")
        return (
            self.offsets.join(df, "left")
            .withColumn(output_col, prediction)
            .drop("offset")
        )


@dataclass(frozen=True)
class Regression:
    """Estimator that predicts `label` from `features`, SQL expressions that must always be finite.

    A group's offset is its mean residual, shrunk as if it had `prior_rows` extra zero residuals.
    If `outlier_limit` is set, each residual's influence is capped at that value (Huber loss). This
    takes one extra pass per reweighting, whereas MLlib's Huber solver would take dozens.
    """

    label: str
    features: Sequence[str]
    group: Sequence[str]
    prior_rows: float
    outlier_limit: float | None = None
    reweightings: int = 2

    def fit(self, df: DataFrame) -> FittedRegression:
        """Fit the formula by least squares, then fit the group offsets to its residuals."""
        limit = self.outlier_limit
        formula = self._least_squares(df, self._weight("0D"))
        for _ in range(self.reweightings if limit else 0):
            formula = self._least_squares(df, self._weight(formula))
        residual = f"({self.label} - {formula})"
        if limit:
            residual = f"least(greatest({residual}, -{limit}D), {limit}D)"
        offset = expr(f"sum({residual}) / (count(*) + {self.prior_rows}D) AS offset")
        offsets = materialize(df.groupBy(*self.group).agg(offset))
        return FittedRegression(formula, LookupTable(offsets, self.group))

    def _weight(self, formula: str) -> str:
        """Return SQL for the row weight given the previous fit. The first pass is also weighted."""
        limit = self.outlier_limit
        return (
            f"{limit}D / greatest(abs({self.label} - {formula}), {limit}D)"
            if limit
            else "1D"
        )

    def _least_squares(self, df: DataFrame, weight: str) -> str:
        if df.isEmpty():
            return "0D"
        features = expr(f"CAST(array({', '.join(self.features)}) AS ARRAY<DOUBLE>)")
        train_df = df.select(
            array_to_vector(features).alias("features"),
            expr(self.label).alias("label"),
            expr(weight).alias("weight"),
        )
        model = GeneralizedLinearRegression(weightCol="weight", regParam=_RIDGE).fit(
            train_df
        )
        terms = zip(
            [model.intercept, *model.coefficients], ["1", *self.features], strict=True
        )
        return "(" + " + ".join(f"{coef:.17e} * ({term})" for coef, term in terms) + ")"
