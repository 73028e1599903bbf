"""Logistic regression models on unscaled features, as stored in the registry. Scoring uses plain SQL."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wearwatch.functions.columns import with_expressions
from wearwatch.functions.values import is_finite, is_finite_vector
from wearwatch.schema import FEATURES, TABLES
from wearwatch.sources.tables import create_small_dataframe

_PREDICTION_EXPRS = {
    "probability": "1 / (1 + exp(-margin))",
    "prediction": "int(margin > 0)",
}


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with an intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...]
    version: int | None = None

    kind = "logistic"

    @classmethod
    def from_fitted(
        cls, model: LogisticRegressionModel, version: int | None = None
    ) -> "LinearModel":
        """Create a ``LinearModel`` from the intercept and coefficients of a fitted MLlib model."""
        return cls(
            model.intercept, tuple(model.coefficients.toArray().tolist()), version
        )

    def registry_row(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Return the model as a registry row, with the current UTC time as its creation timestamp."""
        now = datetime.now(UTC).replace(tzinfo=None)
        return create_small_dataframe(
            spark,
            [(self.version, now, run_id, self.intercept, self.weights)],
            TABLES["model_registry"],
        )

    def margin(self, feature_exprs: Iterable[str] = FEATURES) -> str:
        """Build the SQL expression for the log-odds of a failure from one SQL expression per feature."""
        return weighted_sum(
            f"{self.intercept!r}D",
            (f"{weight!r}D" for weight in self.weights),
            feature_exprs,
        )

    def score(
        self, df: DataFrame, feature_exprs: Iterable[str] = FEATURES
    ) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``."""
        return with_expressions(
            with_expressions(df, {"margin": self.margin(feature_exprs)}),
            _PREDICTION_EXPRS,
        )


def has_weights() -> Column:
    """Check whether a model version has a finite intercept and a finite weight for each feature."""
    return is_finite(col("intercept")) & is_finite_vector(col("weights"), len(FEATURES))


def weighted_sum(
    intercept: str, weights: Iterable[str], feature_exprs: Iterable[str]
) -> str:
    """Build the SQL for a margin. A fixed summation order keeps floating-point results identical across jobs."""
    products = " + ".join(
        f"{weight} * {expr}"
        for weight, expr in zip(weights, feature_exprs, strict=True)
    )
    return f"({intercept} + ({products}))"
