"""Detect bookings whose price deviates substantially from the model's prediction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from innledger.functions.arithmetic import safe_divide
from innledger.operators import features
from innledger.operators.features import TARGET
from innledger.pricing.evaluation import PREDICTION, PriceModel

_PASSTHROUGH_COLUMNS = (*features.ROW_KEY, "booking_id", "hotel_id", "split", TARGET)


def build_anomaly_input(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid rows from the four clean tables; ``split`` is 'outlier' for price outliers."""
    valid_df = features.valid_rows(
        tables, _PASSTHROUGH_COLUMNS + features.MODEL_FEATURES
    )
    split = when(features.is_price_inlier(valid_df), col("split")).otherwise("outlier")
    return valid_df.withColumn("split", split)


def price_anomalies(
    model: PriceModel, df: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Flag prices as 'high' or 'low' if not within a factor of ``tolerance`` of the prediction."""
    price_ratio = safe_divide(col(TARGET), col(PREDICTION))
    anomaly = when(price_ratio > tolerance, "high").when(
        price_ratio < 1 / tolerance, "low"
    )
    return model.predict(df).select(
        *features.get_existing_columns(df, _PASSTHROUGH_COLUMNS),
        PREDICTION,
        price_ratio.alias("price_ratio"),
        anomaly.otherwise("none").alias("anomaly"),
    )
