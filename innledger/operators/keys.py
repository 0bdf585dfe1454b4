"""Deduplication, join and repartitioning helpers that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    explode,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    sequence,
    sqrt,
    struct,
)

MAX_COPIES_IN_PLACE = 100


def keep_first(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order``. Null keys form one group."""
    return _deduplicate_by_key(rows, key, order, min_by)


def keep_last(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row by ``order``. Null keys form one group."""
    return _deduplicate_by_key(rows, key, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    agg_func: Callable[[str, Column], Column],
) -> DataFrame:
    # Partial aggregation shuffles one row per key per task, regardless of skew. Aggregating
    # each column separately lets Catalyst prune unused columns from the scan.
    sort_key = struct(*order)
    if rows.select(*order).dtypes == [(order[0], "bigint")]:
        # A primitive sort key allows a hash aggregate. Nulls sort first, as they do in a struct.
        sort_key = coalesce(order[0], lit(-(2**63)))
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in rows.columns if name != key
    ]
    return rows.groupBy(key).agg(*agg_exprs).select(*rows.columns)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join unaggregated facts to a dimension in a way that allows skew join optimization.

    Adaptive query execution (AQE) broadcasts the dimension if its runtime size allows, and
    otherwise splits skewed partitions. It only splits when both sides come directly from a
    shuffle, but a dimension just deduplicated on the key would reuse its partitioning. Wrapping
    the first join key, which must be a string, in a no-op expression forces a new shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return facts.join(
        dimension.withColumn(keys[0], concat(keys[0], lit(""))), keys, how
    )


def composite_key(columns: Sequence[str]) -> Column:
    """Build a null-safe string join key that is unique for each combination of values."""
    string_cols = [F.col(name).cast("string") for name in columns]
    parts = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return concat(*(coalesce(part, lit("-")) for part in parts))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` for full parallelism before a step that is expensive for its data size.

    AQE coalesces partitions based on their size in bytes unless the partition count is explicit.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repeat_rows(rows: DataFrame, count_col: str, at_most: int) -> DataFrame:
    """Replicate each row by its ``count_col`` value, which must be between 1 and ``at_most``.

    When ``at_most`` is large, each row's copies are first split into about sqrt(count) chunks and
    repartitioned, so that no single task or array has to hold all copies of one row.
    """
    total = F.col(count_col)
    start = F.col("_first_copy")
    if at_most <= MAX_COPIES_IN_PLACE:
        return rows.withColumn(count_col, explode(sequence(lit(1), total))).drop(
            count_col
        )
    chunk_size = ceil(sqrt(total))
    chunks = rows.withColumn(
        "_first_copy", explode(sequence(lit(1), total, chunk_size))
    )
    return (
        repartition_for_compute(chunks, *chunks.columns)
        .withColumn(
            "_copy", explode(sequence(start, least(start + chunk_size - 1, total)))
        )
        .drop(count_col, "_first_copy", "_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
