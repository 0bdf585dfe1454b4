"""Helpers for exploding rows and building DataFrames or arrays from driver-side values."""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    named_struct,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that emits one row per record and one column per key."""
    records = list(records)
    name_literals = {name: lit(name) for name in records[0]}
    structs = [
        named_struct(
            *chain.from_iterable(
                (literal, record[name]) for name, literal in name_literals.items()
            )
        )
        for record in records
    ]
    return inline(array(*structs))


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so downstream filters do not recompute them.

    Spark inlines a column's expression into every predicate on it, but not past a generator.
    """
    barrier_df = df.withColumn("_computed", explode(array(struct(*columns))))
    return barrier_df.withColumns(
        {name: col("_computed")[name] for name in columns}
    ).drop("_computed")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal sent to the JVM in one call. ``lit`` would make one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
