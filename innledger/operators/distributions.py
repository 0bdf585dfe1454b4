"""Aggregations for histograms, scatter plots, density curves and box plots of numeric columns."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from innledger.functions.arithmetic import integer_divide
from innledger.functions.rows import explode_records, create_small_dataframe
from innledger.operators.keys import composite_key, repartition_for_compute
from innledger.operators.quantiles import (
    QUARTILES,
    Number,
    iqr_bounds,
    grouped_quantiles,
)
from innledger.scratch import materialize

_HISTOGRAM_SCHEMA = "bin_no int, bin_start double, bin_end double, row_count bigint"
_DENSITY_SCHEMA = "point_no int, point double, bandwidth double, density double"

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39


class _BinRange(NamedTuple):
    """The range covered by a column's bins; both bounds are ``None`` if it has no values."""

    low: Number | None
    high: Number | None

    def bin_no(self, column: str, bins: int) -> Column:
        """Return the 1-based bin number, exact for decimals. All but the last are right-open."""
        if self.low is None:
            return lit(None).cast("int")
        value, span = col(column), self.high - self.low
        if isinstance(span, float):
            bin_index = floor((value - self.low) * bins / span)
        else:
            scale_factor = 10 ** -Decimal(span).as_tuple().exponent
            offset = ((value - Decimal(self.low)) * scale_factor).cast("bigint")
            bin_index = integer_divide(offset * bins, lit(int(span * scale_factor)))
        return when(value.isNotNull(), least(bin_index + 1, lit(bins))).cast("int")


def _compute_bin_ranges(df: DataFrame, columns: Iterable[str]) -> dict[str, _BinRange]:
    """Compute each column's min and max in one pass. Constant columns get a range of width 1."""
    min_max_exprs = [array(F.min(name), F.max(name)).alias(name) for name in columns]
    ranges = {}
    for name, (low, high) in df.agg(*min_max_exprs).first().asDict().items():
        if low is not None and low == high:
            padding = 0.5 if isinstance(low, float) else Decimal("0.5")
            low, high = low - padding, high + padding
        ranges[name] = _BinRange(low, high)
    return ranges


def compute_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count rows in ``bins`` equal-width bins between the column's min and max.

    Empty bins are included.
    """
    bin_range = _compute_bin_ranges(df, [column])[column]
    if bin_range.low is None:
        return create_small_dataframe(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    binned = df.dropna(subset=column).select(bin_range.bin_no(column, bins), lit(1))
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).withColumn(
        "hit", lit(0)
    )
    low = float(bin_range.low)
    bin_width = float(bin_range.high - bin_range.low) / bins
    return (
        all_bins.union(binned)
        .groupBy(col("id").cast("int").alias("bin_no"))
        .agg(F.sum("hit").alias("row_count"))
        .select(
            "bin_no",
            (low + (col("bin_no") - 1) * bin_width).alias("bin_start"),
            (low + col("bin_no") * bin_width).alias("bin_end"),
            "row_count",
        )
    )


def compute_binned_scatter(
    df: DataFrame, axes: Sequence[tuple[str, str]], bins: int = 30
) -> DataFrame:
    """Compute binned scatter plot data for each column pair in ``axes``, without sampling.

    Both axes are split into ``bins`` as in a histogram. Each cell is aggregated to one point
    with its row count and mean position. Empty cells are omitted.
    """
    ranges = _compute_bin_ranges(df, {name for pair in axes for name in pair})
    bin_cols = {
        f"{name}_bin": bin_range.bin_no(name, bins)
        for name, bin_range in ranges.items()
    }
    points = explode_records(
        {
            "x_name": lit(x),
            "y_name": lit(y),
            "x_bin": col(f"{x}_bin"),
            "y_bin": col(f"{y}_bin"),
            "x": col(x).cast("double"),
            "y": col(y).cast("double"),
        }
        for x, y in axes
    )
    return (
        df.withColumns(bin_cols)
        .select(points)
        .dropna()
        .groupBy("x_name", "y_name", "x_bin", "y_bin")
        .agg(
            count("*").alias("row_count"),
            *(avg(axis).alias(f"{axis}_mean") for axis in "xy"),
        )
    )


def density(
    df: DataFrame, column: str, num_points: int = 200, resolution: int | None = None
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth at ``num_points`` evenly spaced points.

    Duplicate values are pre-aggregated before kernel evaluation, which is exact. For
    high-cardinality columns, ``resolution`` sets a number of bins per bandwidth, each represented
    by its mean; 100 keeps the error near 0.01% of the peak. Constant or empty input gives no rows.
    """
    values = df.select(col(column).cast("double").alias("value")).dropna()
    value = col("value")
    row_count, low, high, stddev = values.agg(
        count("*"), F.min(value), F.max(value), stddev_samp(value)
    ).first()
    if low == high:
        return create_small_dataframe(df.sparkSession, [], _DENSITY_SCHEMA)

    bandwidth = stddev * row_count**-0.2
    if resolution is None:
        counts = repartition_for_compute(values.groupBy(value).count())
    else:
        bin_index = floor((value - low) / bandwidth * resolution)
        counts = values.groupBy(bin_index).agg(
            avg(value).alias("value"), count("*").alias("count")
        )

    step = (high - low) / (num_points - 1)
    radius = _KERNEL_CUTOFF * bandwidth
    first_index = greatest(floor((value - radius - low) / step), lit(0))
    last_index = least(ceil((value + radius - low) / step), lit(num_points - 1))
    point = low + col("index") * step
    distance = (point - value) / bandwidth
    weights = counts.withColumn(
        "index", explode(sequence(first_index, last_index))
    ).select("index", (col("count") * exp(-0.5 * distance * distance)).alias("weight"))
    all_points = df.sparkSession.range(num_points, numPartitions=1).select(
        "id", lit(0.0)
    )
    return (
        weights.union(all_points)
        .groupBy("index")
        .agg(
            (F.sum("weight") / (row_count * bandwidth * math.sqrt(math.tau))).alias(
                "density"
            )
        )
        .select(
            (col("index") + 1).cast("int").alias("point_no"),
            point.alias("point"),
            lit(bandwidth).alias("bandwidth"),
            "density",
        )
    )


def compute_boxplot_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group.

    Whiskers are the most extreme values within the IQR bounds, inclusive. Rows with a null key or
    value are excluded. Bounds for monetary columns are exact and have few enough digits to be
    compared as doubles.
    """
    value = col("value")
    values = df.dropna(subset=[*keys, column]).select(
        *keys, composite_key(keys).alias("group"), col(column).alias("value")
    )
    lower, upper = iqr_bounds(col("q1"), col("q3"))
    stat_exprs = {name: col(name) for name in QUARTILES} | {
        "lower": lower,
        "upper": upper,
    }
    group_stats = materialize(
        grouped_quantiles(values, QUARTILES).select(
            "group",
            *(expr.cast("double").alias(name) for name, expr in stat_exprs.items()),
        )
    )
    is_inlier = value.between(col("lower"), col("upper"))
    return (
        values.join(group_stats, "group")
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )
