"""Tests for reuse of intermediate results across Gold KPIs, with null and duplicate inputs."""

import pytest

from innledger.jobs import gold
from innledger.operators import kpis
from innledger.operators.cleaning import clean_tables
from tests.building import day, plans_run, raw, make_booking
from tests.comparing import assert_same_rows

BOOKINGS = [
    make_booking("B1", 1, 5),
    make_booking("B1", 1, 5),
    make_booking(None, 1, 2),
    make_booking(None, 2, 3, status="cancelled", source="phone"),
    make_booking("B2", 4, 6, total_amount=None, source=None),
    make_booking("B3", 7, 8, status=None),
    make_booking("B4", 8, 9, checkin_date=None),
    make_booking("B5", 9, 10, status="cancelled"),
]


@pytest.fixture
def silver(spark, lake):
    tables = {table: raw(spark, table, {}) for table in gold.SILVER_INPUTS}
    tables["bookings"] = raw(spark, "bookings", *BOOKINGS)
    for table, df in clean_tables(tables).items():
        lake.silver(table).replace(df)
    return lake.read("silver", *gold.SILVER_INPUTS)


def test_publish_runs_overlap_join_once_and_reuses_cached_preaggregation(
    spark, lake, silver
):
    with plans_run(spark) as plans:
        assert gold.publish(lake)["overbooking_alerts"] == 2
    assert sum("salt#" in plan for plan in plans) == 1
    for metric in ("gross_revenue#", "cancellation_rate_pct#"):
        plan_lines = [
            line for plan in plans if metric in plan for line in plan.splitlines()
        ]
        assert any(
            "InMemoryTableScan" in line and "rows_with_id#" in line
            for line in plan_lines
        )


@pytest.mark.parametrize(
    ("kpi", "expected"),
    [
        (kpis.daily_revenue, [(day(1), 1200, 2), (day(4), 0, 1)]),
        (kpis.cancellation_rate_by_source, [("web", 5, 1, 20.0), ("phone", 0, 1, 0.0)]),
    ],
)
def test_kpis_match_for_preaggregated_and_row_level_bookings(silver, kpi, expected):
    bookings = silver["bookings"]
    actual_df = kpi(kpis.preaggregate_bookings(bookings), tallied=True)
    assert actual_df.schema == kpi(bookings).schema
    assert_same_rows(actual_df, expected)
    assert_same_rows(kpi(bookings), expected)
    assert kpi(kpis.preaggregate_bookings(bookings.limit(0)), tallied=True).isEmpty()
