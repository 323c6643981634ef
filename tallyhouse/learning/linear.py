"""Logistic and least-squares regressions over named feature columns."""

import math
from dataclasses import astuple, dataclass, replace
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, least, lit

from tallyhouse.sources.literals import literal_table

CHANCE, AMOUNT = "binomial", "gaussian"
RIDGE_PENALTY = 0.001

# Distributed floating-point sums vary slightly between runs; round weights for reproducibility.
_ROUNDING_DIGITS = 6
# Prevents exp() overflow, and serves as the logit magnitude when labels are all 0 or all 1.
_LOGIT_LIMIT = 40.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model predicting a probability (``CHANCE``) or a non-negative value (``AMOUNT``)."""

    family: str
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: list[str], label_col: str, family: str
    ) -> Self:
        """Fit ``label_col`` on the non-constant ``features``. Scans the data several times."""
        df = train_df.select(*features, col(label_col).cast("double").alias("label"))
        varies = [(F.min(name) < F.max(name)).alias(name) for name in df.columns]
        stats = df.agg(avg("label").alias("mean_label"), *varies).first()
        varying_cols = [name for name in features if stats[name]]
        if not (varying_cols and stats["label"]):
            mean = stats["mean_label"] or 0.0
            return cls(
                family,
                round(_logit(mean) if family == CHANCE else mean, _ROUNDING_DIGITS),
                {},
            )
        vectors = df.select(
            array_to_vector(array(*varying_cols)).alias("features"), "label"
        )
        estimator = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-3
        )
        model = estimator.fit(vectors)
        weights = (
            round(float(weight), _ROUNDING_DIGITS) for weight in model.coefficients
        )
        return cls(
            family,
            round(model.intercept, _ROUNDING_DIGITS),
            dict(zip(varying_cols, weights)),
        )

    def scaled(self, factor: float) -> Self:
        """Return a copy of this ``AMOUNT`` model with predictions scaled by ``factor``."""
        factor = round(factor, _ROUNDING_DIGITS)
        weights = {name: weight * factor for name, weight in self.weights.items()}
        return replace(self, intercept=self.intercept * factor, weights=weights)

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        score = sum(terms, lit(self.intercept))
        if self.family == AMOUNT:
            return greatest(score, lit(0.0))
        odds = exp(least(score, lit(_LOGIT_LIMIT)))
        return odds / (1 + odds)


def to_table(spark: SparkSession, *models: LinearModel) -> DataFrame:
    """Serialize models to a DataFrame, one row each. Their families must be distinct."""
    schema = "family string, intercept double, weights map<string,double>"
    return literal_table(spark, map(astuple, models), schema)


def from_table(models_df: DataFrame, family: str) -> LinearModel:
    """Load the model for ``family`` from a DataFrame created by :func:`to_table`."""
    return LinearModel(*models_df.filter(col("family") == family).first())


def _logit(probability: float) -> float:
    if 0 < probability < 1:
        return math.log(probability / (1 - probability))
    return _LOGIT_LIMIT if probability else -_LOGIT_LIMIT
