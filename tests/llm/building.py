"""Builders for small test corpora. All texts, names, addresses and keys are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.rows import create_small_dataframe

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "found score spans fingerprint component_id value key label draw size digest mentions term"
    " entity row path candidates features findings hash matched_id item training block"
    " shard sequence_id offset layout turns paths dimension rank"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or (id, text) pairs.

    The result always includes the columns in CLASHING_COLUMNS.
    """
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(
        create_small_dataframe(spark, pairs, "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def prose(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi nu re ta vo li"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Cartesian"))
