"""Test query scalability: physical plans, data skipping and skew handling for hot keys."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from innledger.operators import cleaning, features, kpis, overbooking
from innledger.plans.catalog import named_queries
from innledger.scratch import materialize
from innledger.sources.exports import read_exports
from innledger.streaming.state import KeyedHistory, added_up
from tests.building import raw, session_settings, make_booking

# Make Spark treat the small test tables as skewed and too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by a query's Parquet scans, before post-scan filters."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parq" in s.nodeName()
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_customers",
        "clean_payments",
        "collection_rate_by_hotel",
        "customer_value",
        "overbooking_alerts",
        "hotel_monthly_scorecard",
        "hotel_daily_occupancy",
        "top_customers_by_hotel",
        "landing_file_audit",
        "booking_star_join",
        "baseline_price_predictions",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, data_dir, capsys, name
):
    plan = get_query_plan(named_queries()[name](spark, data_dir), capsys)
    assert not re.findall("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "daily_revenue",
            "EqualTo(status,confirmed)",
            {"booking_id", "checkin_date", "checkout_date", "total_amount", "status"},
        ),
        (
            "cancellation_rate_by_source",
            "IsNotNull(source)",
            {"booking_id", "status", "source"},
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys, name, pushed, columns
):
    plan = get_query_plan(named_queries()[name](spark, data_dir), capsys)
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert pushed in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.parametrize(
    ("table", "key", "hot_value", "query"),
    [
        ("payments", "booking_id", "BK7", lambda tables: tables["payments"]),
        ("payments", "booking_id", None, lambda tables: tables["payments"]),
        ("bookings", "customer_id", "CU7", features.star_join),
        (
            "bookings",
            "booking_id",
            "BK7",
            lambda tables: kpis.collection_rate_by_hotel(
                tables["bookings"], tables["payments"]
            ),
        ),
    ],
    ids=[
        "payments of one booking",
        "payments of none",
        "one customer",
        "copies of a booking",
    ],
)
def test_hot_join_key_triggers_skew_join_optimization(
    spark, data_dir, capsys, table, key, hot_value, query
):
    tables = read_exports(spark, data_dir, *features.STAR_TABLES, "payments")
    skewed_key = when(rand(1) < 1 / 3, hot_value).otherwise(col(key))
    tables[table] = materialize(
        tables[table].withColumn(key, skewed_key).repartition(8)
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        result_df = query(cleaning.clean_tables(tables))
        result_df.toArrow()
        assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize(
    "settings", [LARGE_SCALE_SETTINGS, {"spark.sql.shuffle.partitions": "32"}]
)
def test_overbooking_alerts_distribute_hot_key_across_partitions(spark, settings):
    bookings_df = raw(
        spark,
        "bookings",
        *(make_booking(f"B{n}", n % 3, n % 3 + 1) for n in range(4000)),
    )
    with session_settings(spark, settings):
        alerts_df = overbooking.overbooking_alerts(cleaning.clean_bookings(bookings_df))
        assert max_partition_fraction(alerts_df) < 0.25


def make_large_history(spark) -> DataFrame:
    return spark.range(1_500_000).selectExpr(
        "'BK' || id AS booking_id", "xxhash64(id) AS amount"
    )


def test_small_batch_scans_small_fraction_of_stream_history(spark, lake):
    history = KeyedHistory(
        lake, "sums", "booking_id", partial(added_up, keys=["booking_id"])
    )
    history.record(make_large_history(spark), 0)
    matched_df = history.record(make_large_history(spark).limit(3), 1)
    assert matched_df.count() == 6 and 0 < count_scanned_rows(matched_df) < 150_000


def test_key_lookup_after_upsert_scans_small_fraction_of_table(spark, lake):
    table = lake.silver("bookings")
    keys_df = materialize(make_large_history(spark).limit(12))
    table.replace(make_large_history(spark))
    table.upsert(
        keys_df.filter("booking_id = 'BK1'").withColumn("amount", lit(7)), "booking_id"
    )
    matched_df = table.rows_with(keys_df, "booking_id", keys_df.columns)
    assert matched_df.count() == 12 and ("BK1", 7) in matched_df.collect()
    assert 0 < count_scanned_rows(matched_df) < 750_000


def test_non_overlapping_bookings_are_filtered_before_join(spark):
    non_overlapping = [make_booking(f"B{n}", 3 * n, 3 * n + 3) for n in range(500)]
    bookings_df = raw(spark, "bookings", *non_overlapping, make_booking("late", 4, 5))
    alerts_df = overbooking.overbooking_alerts(cleaning.clean_bookings(bookings_df))
    assert [row[1:3] for row in alerts_df.collect()] == [("B1", "late")]
    assert 0 < count_scanned_rows(alerts_df) < 20


@pytest.mark.parametrize(
    ("ids", "days"), [(1, 1), (20_000, 30)], ids=["copies", "crowded room"]
)
def test_overlap_prefilter_distributes_hot_key_across_partitions(spark, ids, days):
    bookings_df = spark.range(20_000).selectExpr(
        "id AS line_no",
        f"'B' || id % {ids} AS booking_id",
        "'R1' AS room_id",
        f"DATE '2025-03-01' + int(id % {days}) AS checkin_date",
        f"checkin_date + int(1 + id DIV {days} % {days}) AS checkout_date",
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        candidates_df = overbooking.find_overlap_candidate_rows(
            materialize(bookings_df)
        )
        assert (
            candidates_df.count() == 20_000
            and max_partition_fraction(candidates_df) < 0.25
        )


def test_new_alerts_plan_deduplicates_once_without_redundant_shuffles(spark, capsys):
    df = cleaning.clean_bookings(
        raw(spark, "bookings", make_booking("B1", 1, 4), make_booking("B2", 3, 5))
    )
    df = materialize(df.withColumn("is_new", col("line_no") > 1))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_query_plan(overbooking.find_new_alerts(df), capsys)
    assert plan.count("Functions: []") == 2
    assert len(re.findall(r"\) SortMergeJoin", plan)) == 2
    assert len(re.findall("hashpartitioning.*salt#", plan)) == 2


def test_valid_rows_parses_created_at_only_once(spark, data_dir, capsys, monkeypatch):
    monkeypatch.setattr(features, "materialize", lambda df: df)
    tables = cleaning.clean_tables(read_exports(spark, data_dir, *features.STAR_TABLES))
    assert (
        get_query_plan(features.valid_rows(tables), capsys).count("RLIKE(created_at#")
        == 1
    )
