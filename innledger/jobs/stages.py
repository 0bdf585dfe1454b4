"""Stage runner interface for executing a job's named, independent writes."""

from collections.abc import Callable, Mapping
from operator import call

from pyspark.sql import SparkSession

from innledger.session import map_concurrently

StageRunner = Callable[
    [SparkSession, Mapping[str, Callable[[], object]]], dict[str, object]
]


def run_directly[T](
    spark: SparkSession, stages: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the stages concurrently, without journaling, and return their results by name."""
    return dict(
        zip(stages, map_concurrently(spark, call, stages.values()), strict=True)
    )
