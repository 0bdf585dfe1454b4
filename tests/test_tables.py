from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from innledger.functions.rows import create_small_dataframe
from innledger.scratch import materialize, scratch_scope
from innledger.session import map_concurrently
from innledger.sources import tables
from innledger.sources.lake import Lake
from innledger.sources.tables import MissingTableError
from tests.building import raw
from tests.comparing import assert_same_rows

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    *(
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        '"a"',
        "\\",
        '\\"',
        "a\nb",
        "\n",
        "a\r\nb",
        "\r",
        "a\r",
    ),
    *(
        "NA",
        "null",
        "#x",
        "\t",
        " ",
        "雪😀",
        "\N{BYTE ORDER MARK}",
        "a\0b",
        "x" * 50_000,
        None,
    ),
]


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", raise_error("disk on fire").cast("int")
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_replace_overwrites_table_and_round_trips_data(spark, tmp_path, file_format):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = (
        {"booking_id": text, "source": text, "received_at": timestamp}
        for text in EDGE_CASE_STRINGS
    )
    changes_df = raw(spark, "booking_changes", *rows)
    table = Lake.at(spark, tmp_path, file_format).silver("changes")
    table.replace(pairs(spark, ("earlier", 1)))
    assert table.replace(changes_df) == len(EDGE_CASE_STRINGS)
    assert_same_rows(table.read(), changes_df)


def test_empty_table_preserves_columns(spark, lake):
    assert lake.gold("kpi").replace(pairs(spark)) == 0
    assert lake.gold("kpi").read().columns == ["key", "value"]


def test_read_raises_for_missing_or_partially_written_table(spark, lake):
    table = lake.silver("pairs")
    with pytest.raises(MissingTableError, match="silver/pairs"):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(with_failing_column(pairs(spark, ("a", 2))))
    with pytest.raises(MissingTableError):
        table.read()


def test_upserts_replace_insert_and_delete_by_key(spark, lake):
    table = lake.silver("pairs")
    table.replace(pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        pairs(spark, ("a", 6), ("d", 7), (None, 8)), "key", pairs(spark, ("b", 0))
    )
    first_snapshot_df = table.read()
    table.upsert(
        pairs(spark, ("d", 9), ("d", 10)), "key", pairs(spark, ("a", 0), ("d", 0))
    )
    assert_same_rows(
        first_snapshot_df, [("a", 6), ("c", 4), ("d", 7), (None, 5), (None, 8)]
    )
    assert_same_rows(
        table.read(), [("c", 4), ("d", 9), ("d", 10), (None, 5), (None, 8)]
    )
    with pytest.raises(ValueError, match="merged by key"):
        table.upsert(pairs(spark), "value")
    table.replace(pairs(spark, ("z", 0)))
    assert_same_rows(table.read(), [("z", 0)])


def test_upsert_compaction_preserves_rows_and_reduces_directory_count(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_FOLD", 2)
    table = lake.silver("pairs")
    table.replace(pairs(spark, ("a", 0), ("b", 0), ("c", 0)))
    table.upsert(
        pairs(spark, ("a", 1), ("d", 1), (None, 1)), "key", pairs(spark, ("b", 0))
    )
    for value in (2, 3, 4):
        table.upsert(pairs(spark, ("a", value)), "key")
    assert_same_rows(table.read(), [("a", 4), ("c", 0), ("d", 1), (None, 1)])
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"pairs", "_batch=2", "_batch=3"}


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, lake):
    table = lake.silver("pairs")
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(with_failing_column(pairs(spark, ("a", 2))), "key")
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(pairs(spark, ("a", 2)), "key")
    assert_same_rows(table.read(), [("a", 2)])


def test_batch_writes_are_idempotent(spark, lake):
    batch_log = lake.live("silver", "log")
    for batch_id, value in ((0, 1), (1, 2), (1, 2), (10, 3)):
        batch_log.write(pairs(spark, ("a", value)), batch_id)
    assert_same_rows(batch_log.read(), [("a", 1), ("a", 2), ("a", 3)])
    assert_same_rows(batch_log.latest(), [("a", 3)])
    assert_same_rows(batch_log.latest(before=10), [("a", 2)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(pairs(spark, ("a", 1)))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [outer_df])
        files = [Path.from_uri(uri) for uri in scoped_df.inputFiles()]
        assert_same_rows(scoped_df, [("a", 1)])
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert files and not any(file.exists() for file in files)
    assert_same_rows(outer_df, [("a", 1)])
