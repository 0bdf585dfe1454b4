"""A lightweight multiplicative price model in which each feature contributes a learned factor.

This mirrors how hotels set prices, so accuracy on held-out bookings is close to the random
forest's. It trains in one pass over the bookings, scores a row with one dot product, and gives
smooth predictions for offers with no booking history, which suits quoting and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, floor, log, log2

from innledger.functions.arithmetic import mean
from innledger.operators.features import CATEGORICAL_FEATURES, TARGET
from innledger.pricing.encoding import Encoding
from innledger.pricing.evaluation import PREDICTION
from innledger.scratch import cached, materialize
from innledger.storage import Location

_NUMERIC = ("log_nights", "lead_band", "max_occupancy")
_CATEGORICAL = ("stars", "booking_month", *CATEGORICAL_FEATURES)

# Just enough regularization to stabilize the coefficients of collinear features.
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class RateModel:
    """A Poisson regression with a log link, giving an unbiased estimate of the mean price."""

    encoding: Encoding
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> RateModel:
        """Fit on the mean price of each feature combination, weighted by its row count.

        These are sufficient statistics for a Poisson regression, so the solver's iterations
        never rescan the bookings.
        """
        aggregated_df = materialize(
            _with_log_features(train_df)
            .groupBy(*_NUMERIC, *_CATEGORICAL)
            .agg(mean(col(TARGET)).alias(TARGET), count("*").alias("weight"))
        )
        encoding = Encoding.fit(aggregated_df, _NUMERIC, _CATEGORICAL)
        estimator = GeneralizedLinearRegression(
            family="poisson",
            labelCol=TARGET,
            weightCol="weight",
            regParam=_REG_PARAM,
            tol=1e-3,
        )
        encoded_df = aggregated_df.select(
            TARGET, "weight", encoding.vector().alias("features")
        )
        with cached(encoded_df):
            model = estimator.fit(encoded_df)
        return cls(encoding, model.intercept, model.coefficients.toArray().tolist())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows with valid features.

        Predictions may exceed the highest price in the training data.
        """
        prediction = exp(self.intercept + self.encoding.dot(self.coefficients))
        return _with_log_features(df).select(*df.columns, prediction.alias(PREDICTION))

    def save(self, folder: Location) -> None:
        weights = {"intercept": self.intercept, "coefficients": self.coefficients}
        (folder / "weights.json").write_json(weights)
        self.encoding.save(folder)

    @classmethod
    def load(cls, folder: Location) -> RateModel:
        return cls(Encoding.load(folder), **(folder / "weights.json").read_json())


def _with_log_features(df: DataFrame) -> DataFrame:
    """Add the log stay length and a lead time bucket (starting at 0, 1, 3, 7, 15, ... weeks)."""
    lead_band = floor(log2(1 + col("days_in_advance") / 7))
    return df.withColumns(
        {"log_nights": log("duration_of_stay"), "lead_band": lead_band}
    )
