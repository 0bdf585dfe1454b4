"""SparkSession configuration for the jobs, and a helper for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

# Settings that matter most for jobs with many short steps and can be applied to any session.
LOW_OVERHEAD_SETTINGS = {
    # With a class loader per session, every name in generated code is looked up over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plans repeat across batches and passes, and a 100-entry codegen cache is too small for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **LOW_OVERHEAD_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("innledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    # A running session may also have core settings to copy, such as its checkpoint directory.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) == value:
            continue
        if spark.conf.isModifiable(key) or not key.startswith("spark.sql."):
            session.conf.set(key, value)
    return session


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session configured like ``spark`` that uses the same file splits in every scan.

    By default, split size depends on the current core count, which changes as executors are
    added or removed.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to the session's unset config keys for the duration of the context."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
