"""Model-agnostic evaluation metrics and residual diagnostics for price predictions.

All metrics expect the output of ``with_residuals``. Decimal predictions use exact arithmetic
wherever a comparison determines which group a row belongs to.
"""

from collections.abc import Sequence
from decimal import Decimal
from statistics import NormalDist, linear_regression
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    greatest,
    kurtosis,
    least,
    lit,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from innledger.functions.arithmetic import (
    null_as_false,
    mean,
    money_sum,
    safe_divide,
    sample_stddev,
)
from innledger.functions.rows import create_small_dataframe
from innledger.operators import distributions
from innledger.operators.features import TARGET
from innledger.operators.quantiles import quantiles

PREDICTION = "predicted_price"
RESIDUAL = "price_difference"

# Thresholds for model grades and diagnostic checks.
GRADES = (("excellent", 0.8), ("good", 0.7), ("fair", 0.5))
MAX_R2_GAP = 0.05
MAX_BIAS = 10
SIGNIFICANCE = 0.05
SPREAD_QUANTILES = (Decimal("0.33"), Decimal("0.67"))
MAX_SPREAD_RATIO = 2

# Price quintile labels, and price bands as (label, lower bound) pairs.
QUINTILE_LABELS = ("Molto Basso", "Basso", "Medio", "Alto", "Molto Alto")
PRICE_BANDS = (("Budget", 0), ("Standard", 200), ("Premium", 500), ("Luxury", 1000))

_MIN_P_VALUE = 1e-300


class PriceModel(Protocol):
    """Interface for models that predict prices from the feature columns."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a non-null, positive ``predicted_price`` column."""


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add the residual (actual minus predicted) and its percentage of the actual price."""
    residual = (col(TARGET) - col(PREDICTION)).cast(
        predictions.schema[PREDICTION].dataType
    )
    return predictions.withColumns(
        {
            RESIDUAL: residual,
            "price_difference_pct": safe_divide(100 * residual, col(TARGET)),
        }
    )


def _mean_squared_error(residual: Column) -> Column:
    return avg(residual.cast("double") * residual.cast("double"))


def rmse() -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(_mean_squared_error(col(RESIDUAL)))


def mae() -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return mean(F.abs(RESIDUAL))


def _scores(split: str) -> dict[str, Column]:
    actual, residual = (
        when(col("split") == split, col(name)) for name in (TARGET, RESIDUAL)
    )
    mse = _mean_squared_error(residual)
    r2 = (
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
        .when(mse == 0, 1.0)
        .otherwise(0.0)
    )
    return {
        "count": count(actual),
        "r2": when(count(actual) > 1, r2),
        "rmse": sqrt(mse),
        "mae": mean(F.abs(residual)),
    }


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with train/test R2, RMSE and MAE, their gaps, a grade and an overfit check."""
    metrics = {split: _scores(split) for split in ("train", "test")}
    r2_gap = col("train_r2") - col("test_r2")
    grades = [when(col("test_r2") > threshold, grade) for grade, threshold in GRADES]
    return scored.agg(
        *(
            metrics[split][metric].alias(f"{split}_{metric}")
            for metric in metrics["train"]
            for split in metrics
        )
    ).withColumns(
        {
            "r2_gap": r2_gap,
            "rmse_gap": col("test_rmse") - col("train_rmse"),
            "mae_gap": col("test_mae") - col("train_mae"),
            "grade": coalesce(*grades, lit("poor")),
            "generalises": null_as_false(F.abs(r2_gap) < MAX_R2_GAP),
        }
    )


def residual_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the bias, residual standard deviation, price range and RMSE.

    The range and RMSE give the extent and half-width of the error band around the identity line.
    """
    bias = mean(col(RESIDUAL))
    return scored.agg(
        count("*").alias("test_count"),
        bias.alias("residual_mean"),
        sample_stddev(col(RESIDUAL)).alias("residual_std"),
        (F.abs(bias) < MAX_BIAS).alias("unbiased"),
        F.min(least(TARGET, PREDICTION)).alias("range_min"),
        F.max(greatest(TARGET, PREDICTION)).alias("range_max"),
        rmse().alias("rmse"),
    )


def residual_normality(scored: DataFrame) -> DataFrame:
    """Run the Jarque-Bera normality test on the residuals and return one row.

    The test needs only moments, so it can use the full dataset without sampling.
    """
    has_variance = F.min(RESIDUAL) < F.max(RESIDUAL)
    statistic = (
        col("test_count") / 6 * (F.pow("skewness", 2) + F.pow("excess_kurtosis", 2) / 4)
    )
    p_value = exp(-statistic / 2)
    return scored.agg(
        count("*").alias("test_count"),
        when(has_variance, skewness(RESIDUAL)).alias("skewness"),
        when(has_variance, kurtosis(RESIDUAL)).alias("excess_kurtosis"),
    ).withColumns(
        {
            "jb_statistic": statistic,
            "p_value": when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value),
            "is_normal": p_value > SIGNIFICANCE,
        }
    )


def residual_qq(scored: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points for residual percentiles 1-99, with a fitted line."""
    percents = range(1, 100)
    observed = quantiles(
        scored, RESIDUAL, [Decimal(percent) / 100 for percent in percents]
    )
    points = []
    if observed[0] is not None:
        theoretical = [NormalDist().inv_cdf(percent / 100) for percent in percents]
        observed = [float(value) for value in observed]
        line = linear_regression(theoretical, observed)
        points = [
            (*point, *line)
            for point in zip(percents, theoretical, observed, strict=True)
        ]
    return create_small_dataframe(
        scored.sparkSession,
        points,
        "percent_no int, normal_quantile double, residual_quantile double,"
        " slope double, intercept double",
    )


def residual_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of the residuals with equal-width bins."""
    return distributions.compute_histogram(scored, RESIDUAL, bins)


def residual_density(scored: DataFrame) -> DataFrame:
    """Estimate the density of the residuals, binning them first because most are distinct."""
    density_df = distributions.density(scored, RESIDUAL, resolution=100)
    return density_df.withColumnRenamed("point", "residual")


def prediction_scatter(scored: DataFrame) -> DataFrame:
    """Compute binned scatter plot data for predicted vs. actual and residual vs. predicted."""
    return distributions.compute_binned_scatter(
        scored, [(TARGET, PREDICTION), (PREDICTION, RESIDUAL)]
    )


def heteroskedasticity(scored: DataFrame) -> DataFrame:
    """Return one row comparing residual spread in the top and bottom thirds of predictions."""
    low_cutoff, high_cutoff = map(lit, quantiles(scored, PREDICTION, SPREAD_QUANTILES))
    low_residual = when(col(PREDICTION) <= low_cutoff, col(RESIDUAL))
    high_residual = when(col(PREDICTION) >= high_cutoff, col(RESIDUAL))
    std_ratio = safe_divide(sample_stddev(high_residual), sample_stddev(low_residual))
    return scored.agg(
        low_cutoff.cast("double").alias("low_cut"),
        high_cutoff.cast("double").alias("high_cut"),
        count(low_residual).alias("low_count"),
        count(high_residual).alias("high_count"),
        sample_stddev(low_residual).alias("low_std"),
        sample_stddev(high_residual).alias("high_std"),
        std_ratio.alias("std_ratio"),
        null_as_false(std_ratio > MAX_SPREAD_RATIO).alias("is_heteroskedastic"),
    )


def error_by_price_quintile(
    scored: DataFrame, labels: Sequence[str] = QUINTILE_LABELS
) -> DataFrame:
    """Compute summary and box plot statistics of the absolute error per actual-price quintile.

    Tied prices fall in the same quintile, so a quintile can be empty. Empty ones are omitted.
    """
    edges = quantiles(scored, TARGET, [Decimal(i) / 5 for i in range(1, 5)])
    quintile = sum(((col(TARGET) > lit(edge)).cast("int") for edge in edges), lit(1))
    errors = scored.select(
        quintile.alias("quintile"),
        element_at(lit(list(labels)), quintile).alias("label"),
        F.abs(RESIDUAL).alias("error"),
    )
    error_stats = errors.groupBy("quintile", "label").agg(
        count("*").alias("row_count"),
        mean(col("error")).alias("mean_error"),
        sample_stddev(col("error")).alias("std_error"),
    )
    box_stats = distributions.compute_boxplot_stats(errors, ["quintile"], "error").drop(
        "row_count"
    )
    return error_stats.join(box_stats, "quintile")


def error_by_price_band(
    scored: DataFrame, bands: Sequence[tuple[str, int]] = PRICE_BANDS
) -> DataFrame:
    """Compute the MAE per actual-price band. ``bands`` must be in ascending price order."""
    band = coalesce(
        *(when(col(TARGET) >= lower, name) for name, lower in reversed(bands))
    )
    return scored.groupBy(band.alias("price_band")).agg(
        count("*").alias("row_count"), mae().alias("mae")
    )


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the mean actual price, predicted price, residual and absolute error."""
    return scored.agg(
        count("*").alias("row_count"),
        mean(col(TARGET)).alias("mean_actual"),
        mean(col(PREDICTION)).alias("mean_predicted"),
        mean(col(RESIDUAL)).alias("mean_difference"),
        mean(col("price_difference_pct")).alias("mean_difference_pct"),
        mae().alias("mae"),
    )


def hotel_price_gap(scored: DataFrame) -> DataFrame:
    """Compare actual and predicted totals per hotel. A negative gap indicates underpricing."""
    gap = money_sum(RESIDUAL)
    return scored.groupBy("hotel_id").agg(
        count("*").alias("row_count"),
        money_sum(TARGET).alias("actual_value"),
        money_sum(PREDICTION).alias("expected_value"),
        gap.alias("price_gap"),
        safe_divide(100 * gap, money_sum(TARGET)).alias("price_gap_pct"),
        count_if(col(RESIDUAL) < 0).alias("underpriced_rows"),
    )
