"""Baseline for evaluating the trained model: average nightly rates, using exact arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from innledger.functions.arithmetic import integer_divide
from innledger.operators.features import TARGET, filter_by_split
from innledger.operators.keys import composite_key
from innledger.pricing.evaluation import PREDICTION, with_residuals
from innledger.schemas import MONEY
from innledger.scratch import materialize

RATE_GROUP_COLUMNS = ("stars", "room_type_desc", "season")
BASELINE_INPUTS = ("split", "duration_of_stay", *RATE_GROUP_COLUMNS)


def predict_baseline(
    df: DataFrame, group_cols: Sequence[str] = RATE_GROUP_COLUMNS
) -> DataFrame:
    """Predict each row's price from its group's average nightly rate in the train split.

    Unseen groups fall back to the overall rate, and predictions are capped at the maximum price
    in the train split. If the train split is empty, the result is empty.
    """
    # Materialize the aggregates so Spark knows their size and can broadcast them to avoid a shuffle.
    group_stats = materialize(
        filter_by_split(df, "train")
        .groupBy(*group_cols)
        .agg(
            F.sum(TARGET).alias("amount"),
            F.sum("duration_of_stay").alias("nights"),
            F.max(TARGET).alias("dearest"),
        )
    )
    overall_stats = group_stats.agg(
        _nightly_rate(F.sum("amount"), F.sum("nights")), F.max("dearest")
    )
    overall_rate, max_price = map(lit, overall_stats.first())
    join_key = composite_key(group_cols).alias("rate_group")
    rates = group_stats.select(
        join_key, _nightly_rate(col("amount"), col("nights")).alias("rate")
    )
    nightly_rate = coalesce("rate", overall_rate).cast(MONEY)
    prediction = least(nightly_rate * col("duration_of_stay"), max_price).cast(MONEY)
    return with_residuals(
        df.select("*", join_key)
        .join(rates, "rate_group", "left")
        .filter(overall_rate.isNotNull())
        .select(
            *df.columns,
            nightly_rate.alias("nightly_rate"),
            prediction.alias(PREDICTION)
        )
    )


def _nightly_rate(amount: Column, nights: Column) -> Column:
    """Divide ``amount`` by ``nights``, rounding half up to the nearest cent."""
    cents = integer_divide(200 * amount + nights, 2 * nights)
    return (cents.cast("decimal(14,0)") / 100).cast(MONEY)
