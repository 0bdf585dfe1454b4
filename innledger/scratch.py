"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from innledger.storage import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="innledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / "innledger"


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return get_checkpoint_dir(spark).new_scratch_folder(purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, rather than at application shutdown."""
    with get_checkpoint_dir(spark).temporary_folder("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    rows: DataFrame,
    *partition_by: str,
    session: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column
    pruning in later scans and gives the optimizer accurate size statistics for join planning.
    It is read back in ``session``, which defaults to the session of ``rows``.
    """
    spark = session or rows.sparkSession
    location = (_scope.get() or create_scratch_folder(spark, "step")) / uuid.uuid4().hex
    rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(
        location.uri
    )
    return spark.read.schema(rows.schema).parquet(location.uri)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
