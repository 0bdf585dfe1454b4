"""Parquet tables clustered by key so that selective lookups scan only a fraction of the data.

Rows are sorted by the hash bucket of their key and written in small row groups. A lookup pushes
a bucket predicate down to the scan, where Parquet dictionary filtering skips other row groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

BUCKET_COLUMN = "_slot"
NUM_BUCKETS = 1 << 16
WRITE_OPTIONS = {"parquet.block.size": str(2**20)}


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Add a hash bucket column and cluster ``df`` by it, for writing with ``WRITE_OPTIONS``."""
    return (
        df.withColumn(BUCKET_COLUMN, _slot(key))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate matching all stored rows for ``keys``, with possible false positives."""
    buckets = keys.select(_slot(key)).distinct().toArrow()[0].to_pylist()
    if len(buckets) > NUM_BUCKETS // 4:
        # This many buckets match nearly every row group, so the IN list would only slow the scan.
        return lit(True)
    return (
        expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})")
        if buckets
        else lit(False)
    )


def _slot(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_BUCKETS)).cast("int")
