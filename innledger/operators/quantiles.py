"""Exact quantiles computed without collecting a whole column on a single node.

Spark's ``percentile`` holds every distinct value of a group in one buffer. These functions
instead count values in narrow buckets and refine only the buckets that contain a target rank.
A quantile ``p`` is interpolated linearly at the zero-based sorted position ``p * (n - 1)``.
Decimal columns use exact arithmetic, and nulls are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    signum,
)

from innledger.functions.arithmetic import clamp, safe_divide
from innledger.functions.rows import create_small_dataframe
from innledger.scratch import materialize

Number = Decimal | float

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}
IQR_MULTIPLIER = Decimal("1.5")

# Buckets are 0.4% wide, giving at most 12,000 for monetary values and 364,000 for any double.
_BUCKETS_PER_LOG_UNIT = 256
_SLICES_PER_BUCKET = 1024


class _Bucket(NamedTuple):
    """A value range from ``low`` to ``high`` covering ``size`` ranks starting at ``first_rank``."""

    first_rank: int
    size: int
    low: Number
    high: Number


def _log_bucket_id(value: Column) -> Column:
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Decimal]
) -> list[Number] | list[None]:
    """Return the exact quantiles of a column, or ``None`` for each if it has no non-null values.

    Each pass is a scan with a map-side count. It narrows every unresolved bucket about a
    thousandfold, until the bucket holds a single distinct value. Prices take two passes. Only
    bucket counts are collected to the driver, and their number does not depend on the row count.
    """
    values = df.select(col(column).alias("value")).filter(col("value").isNotNull())
    buckets = _count_slices(
        values.withColumns({"base": lit(0), "slice": _log_bucket_id(col("value"))})
    )
    if not buckets:
        return [None] * len(probabilities)

    last_rank = sum(bucket.size for bucket in buckets) - 1
    positions = [p * last_rank for p in probabilities]
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    bucket_by_rank = _find_buckets_for_ranks(target_ranks, buckets)
    while unresolved := {
        rank: bucket
        for rank, bucket in bucket_by_rank.items()
        if bucket.low < bucket.high
    }:
        refined_buckets = _count_slices(
            _assign_slices(values, set(unresolved.values()))
        )
        bucket_by_rank |= _find_buckets_for_ranks(set(unresolved), refined_buckets)

    def interpolate(position: Decimal) -> Number:
        lower = bucket_by_rank[math.floor(position)].low
        upper = bucket_by_rank[math.ceil(position)].low
        fraction = position % 1
        return lower + (upper - lower) * (
            float(fraction) if isinstance(lower, float) else fraction
        )

    return [interpolate(position) for position in positions]


def _assign_slices(values: DataFrame, buckets: set[_Bucket]) -> DataFrame:
    """Keep the ``values`` in ``buckets``, adding ``slice`` and the bucket's first rank as ``base``.

    The broadcast table has at most two rows per probability.
    """
    data_type = values.schema["value"].dataType.simpleString()
    bounds = create_small_dataframe(
        values.sparkSession,
        buckets,
        f"base bigint, size bigint, low {data_type}, high {data_type}",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    is_in_bucket = (_log_bucket_id(value) == _log_bucket_id(low)) & value.between(
        low, high
    )
    return values.join(broadcast(bounds), is_in_bucket).withColumn(
        "slice", floor(safe_divide(value - low, high - low) * _SLICES_PER_BUCKET)
    )


def _count_slices(sliced_values: DataFrame) -> list[_Bucket]:
    counts = sliced_values.groupBy("base", "slice").agg(
        count("*"), F.min("value"), F.max("value")
    )
    buckets, next_rank = [], 0
    for base_rank, _, size, low, high in sorted(counts.collect()):
        next_rank = max(next_rank, base_rank)
        buckets.append(_Bucket(next_rank, size, low, high))
        next_rank += size
    return buckets


def _find_buckets_for_ranks(
    ranks: set[int], buckets: Sequence[_Bucket]
) -> dict[int, _Bucket]:
    first_ranks = [bucket.first_rank for bucket in buckets]
    return {rank: buckets[bisect_right(first_ranks, rank) - 1] for rank in ranks}


def grouped_quantiles(
    values: DataFrame, probabilities: Mapping[str, Decimal]
) -> DataFrame:
    """Return one row per ``group`` with the named quantiles of ``value``.

    Supports any number of groups. Neither column may be null. The first pass counts rows per
    group and bucket, and the second counts rows per distinct value in the buckets that contain
    a target rank. Both use map-side aggregation, so neither the shuffles nor the window
    partitions grow with the number of rows in a group.
    """
    bucket_id = _log_bucket_id(col("value"))
    size = col("count")
    first_rank = col("first_rank")
    group_window = Window.partitionBy("group")

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size

    def compute_weight(probability: Decimal) -> Column:
        """Return the interpolation weight of a range of ``size`` ranks.

        The weight is 1 if the range contains the quantile position and falls to 0 one rank away.
        """
        position = col("last_rank") * probability
        distance = greatest(first_rank - position, position - (first_rank + size - 1))
        return clamp(1 - distance, 0, 1).cast("decimal(10,9)")

    weights = {
        name: compute_weight(probability) for name, probability in probabilities.items()
    }
    bucketed_values = values.withColumn("band", bucket_id)
    target_buckets = materialize(
        bucketed_values.groupBy("group", "band")
        .count()
        .withColumn("first_rank", count_preceding(group_window.orderBy("band")))
        .withColumn("last_rank", F.sum(size).over(group_window) - 1)
        .filter(array_max(array(*weights.values())) > 0)
    )
    bucket_window = Window.partitionBy("group", first_rank).orderBy("value")
    return (
        bucketed_values.join(target_buckets, ["group", "band"])
        .groupBy("group", first_rank, "last_rank", "value")
        .count()
        .withColumn("first_rank", first_rank + count_preceding(bucket_window))
        .groupBy("group")
        .agg(
            *(
                F.sum(col("value") * weight).alias(name)
                for name, weight in weights.items()
            )
        )
    )


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the outlier bounds: 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin
