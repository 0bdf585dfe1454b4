"""Nightly-rate baseline predictions and error metrics, used to benchmark trained models."""

from pyspark.sql import DataFrame, SparkSession

from innledger.operators.features import ROW_KEY, TARGET, filter_by_split
from innledger.plans.inputs import load_training_rows
from innledger.pricing import evaluation
from innledger.pricing.baseline import BASELINE_INPUTS, predict_baseline
from innledger.pricing.evaluation import PREDICTION, RESIDUAL
from innledger.scratch import materialize


def _score_baseline(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return predict_baseline(
        load_training_rows(spark, data_dir, *columns, *BASELINE_INPUTS)
    )


def _score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_split(_score_baseline(spark, data_dir), "test")


def _materialize_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the test predictions for diagnostics that scan them more than once."""
    return materialize(
        _score_test_split(spark, data_dir).select(TARGET, PREDICTION, RESIDUAL)
    )


def baseline_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's price from the nightly rate for its star rating, room type and season."""
    price_columns = (
        TARGET,
        "nightly_rate",
        PREDICTION,
        RESIDUAL,
        "price_difference_pct",
    )
    id_columns = (*ROW_KEY, "hotel_id")
    return _score_baseline(spark, data_dir, *id_columns).select(
        *id_columns, "split", *price_columns
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test R-squared, RMSE and MAE, with a grade and an overfitting check."""
    return evaluation.regression_metrics(_score_baseline(spark, data_dir))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residual bias, residual spread and the price range on the test split."""
    return evaluation.residual_summary(_score_test_split(spark, data_dir))


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the test residuals are normally distributed."""
    return evaluation.residual_normality(_score_test_split(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points from the percentiles of the test residuals."""
    return evaluation.residual_qq(_materialize_test_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the test residuals with 30 equal-width bins."""
    return evaluation.residual_histogram(_materialize_test_predictions(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of the test residuals."""
    return evaluation.residual_density(_materialize_test_predictions(spark, data_dir))


def prediction_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for test predictions against actual prices and residuals."""
    return evaluation.prediction_scatter(_materialize_test_predictions(spark, data_dir))


def heteroskedasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether test residuals vary much more for high predicted prices than for low ones."""
    return evaluation.heteroskedasticity(_materialize_test_predictions(spark, data_dir))


def error_by_price_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of absolute test errors per actual price quintile."""
    return evaluation.error_by_price_quintile(
        _materialize_test_predictions(spark, data_dir)
    )


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE for budget, standard, premium and luxury bookings."""
    return evaluation.error_by_price_band(_score_baseline(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of actual versus predicted prices across both splits."""
    return evaluation.prediction_summary(_score_baseline(spark, data_dir))


def hotel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between actual and predicted booking value per hotel."""
    return evaluation.hotel_price_gap(_score_baseline(spark, data_dir, "hotel_id"))
