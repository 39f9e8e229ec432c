"""Linear models fitted with MLlib and scored as plain column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from epitally.sources import files

# Minimal L2 regularization to keep the fit solvable with constant or collinear features.
_RIDGE = 1e-4

# Floor on absolute residuals, which caps the weights in reweighted least squares.
_SMALL_ERROR = 0.05


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_note(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        model_json = files.read_text_file(spark, path)
        if model_json is None:
            raise FileNotFoundError(f"no model at {path}")
        return cls(**json.loads(model_json))


def _fit(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
    family: str,
) -> LinearModel:
    assembled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        label.alias("label"),
        weight.alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE, tol=1e-2, weightCol="weight"
    )
    model = estimator.fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))


def fit_median(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    num_reweightings: int = 2,
) -> LinearModel:
    """Approximate median regression by iteratively reweighted least squares to resist outliers."""
    model = _fit(train_df, features, label, lit(1.0), "gaussian")
    for _ in range(num_reweightings):
        abs_residual = greatest(F.abs(label - model.score()), lit(_SMALL_ERROR))
        model = _fit(train_df, features, label, 1 / abs_residual, "gaussian")
    return model


def fit_log_odds(
    train_df: DataFrame, features: Sequence[str], outcome: Column
) -> LinearModel:
    """Fit a logistic regression whose score is the log-odds of the boolean ``outcome``."""
    return _fit(train_df, features, outcome.cast("double"), lit(1.0), "binomial")
