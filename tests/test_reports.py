"""Test the management and data quality reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from innledger import schemas
from innledger.functions.rows import create_small_dataframe
from innledger.operators import quality, reports
from innledger.operators.cleaning import clean_bookings
from innledger.plans import cleaning, loads
from innledger.pricing import evaluation
from tests.building import make_arrow_table, day, raw, make_booking, write_raw
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def bookings(spark):
    """Return two confirmed bookings that overlap on 2 March, one cancelled, and one in April."""
    rows = [
        make_booking("B1", 1, 3, total_amount="100"),
        make_booking("B2", 2, 4, total_amount="300", customer_id="C2", currency="USD"),
        make_booking(
            "B3", 2, 3, total_amount="50", room_id="R2", status="cancelled", source=None
        ),
        make_booking("B4", 32, 33, total_amount="70", customer_id="C9"),
    ]
    return clean_bookings(raw(spark, "bookings", *rows))


@pytest.fixture(scope="module")
def rooms(spark):
    return raw(spark, "rooms", {}, {"room_id": "R2"})


@pytest.fixture(scope="module")
def customers(spark):
    return raw(spark, "customers", {}, {"customer_id": "C2"})


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        ("H1", Decimal(100), 130.0),
        ("H1", Decimal(101), 130.0),
        ("H2", Decimal(400), 370.0),
    ]
    schema = "hotel_id string, total_amount decimal(12,2), predicted_price double"
    return evaluation.with_residuals(create_small_dataframe(spark, rows, schema))


def test_revenue_rollup_aggregates_each_currency_separately(bookings):
    eur_rows = [
        ("2025-03-01", 100, 1),
        ("2025-04-01", 70, 1),
        ("2025-03", 100, 1),
        ("2025-04", 70, 1),
    ]
    assert_same_rows(
        reports.revenue_rollup(bookings).drop("grain"),
        [("EUR", *row) for row in [*eur_rows, ("2025", 170, 2), ("all", 170, 2)]]
        + [
            ("USD", period, 300, 1)
            for period in ("2025-03-02", "2025-03", "2025", "all")
        ],
    )


def test_scorecard_combines_kpis_per_hotel_and_month(spark, bookings):
    payments_df = raw(spark, "payments", {"amount": "90"})
    hotels_df = raw(spark, "hotels", {})
    assert_same_rows(
        reports.hotel_monthly_scorecard(bookings, payments_df, hotels_df),
        [
            ("H1", day(1), "Alpha", 4, 3, 1, 450, 400, 90, 0.2, 2),
            ("H1", day(32), "Alpha", 4, 1, 0, 70, 70, 0, 0.0, 0),
        ],
    )


def test_occupancy_counts_double_booked_room_once(bookings, rooms):
    assert_same_rows(
        reports.hotel_daily_occupancy(bookings, rooms),
        [("H1", day(night), 2, 1, int(night == 2), 0.5) for night in (1, 2, 3, 32)],
    )


def test_monthly_yield_ignores_duplicate_bookings(bookings, rooms):
    duplicated_df = bookings.union(bookings.withColumn("line_no", bookings.line_no + 9))
    assert_same_rows(
        *(reports.hotel_monthly_yield(df, rooms) for df in (duplicated_df, bookings))
    )


def test_top_customers_ranks_known_customers_across_all_bookings(bookings, customers):
    top_customers_df = reports.top_customers_by_hotel(bookings, customers).drop(
        "email", "gdpr_optin"
    )
    assert_same_rows(
        top_customers_df, [("H1", 1, "C2", 1, 300), ("H1", 2, "C1", 2, 150)]
    )


def test_kpi_coverage_reports_exclusion_reasons(bookings, customers):
    assert_same_rows(
        quality.kpi_coverage(bookings, customers).filter("outcome != 'included'"),
        [
            ("daily_revenue", "not_confirmed", 1, 50),
            ("cancellation_rate_by_source", "no_source", 1, 50),
            ("customer_value", "unknown_customer", 1, 70),
        ],
    )


def test_primary_key_check_distinguishes_duplicates_from_conflicts(spark):
    rooms_df = raw(
        spark,
        "rooms",
        {},
        {},
        {"max_occupancy": 3},
        {"room_id": "R2"},
        {"room_id": None},
    )
    assert_same_rows(
        quality.primary_key_check({"rooms": rooms_df}),
        [("rooms", "repeated", "R1", 3, 2), ("rooms", "missing", "", 1, 1)],
    )


def test_price_gap_is_negative_for_underpriced_hotel(scored):
    assert_same_rows(
        evaluation.hotel_price_gap(scored),
        [("H1", 2, 201, 260, -59, -5900 / 201, 2), ("H2", 1, 400, 370, 30, 7.5, 0)],
    )


def test_landing_scan_casts_by_header_and_counts_unparseable_values(spark, tmp_path):
    csv_text = (
        'nights,total_amount,checkin_date\n\n2,9.5,2025-03-01\n1,2,3,4\ntwo,"4,5"\n'
    )
    landing_file = {"file_path": "a/bookings.csv", "file_text": csv_text}
    write_raw(tmp_path / "landing_files.parquet", "landing_files", [landing_file])
    parsed_df = loads.landing_bookings_scan(spark, str(tmp_path))
    assert_same_rows(
        parsed_df.select(
            "record_no", "nights", "total_amount", "checkin_date", "unreadable_count"
        ),
        [(1, 2, Decimal("9.50"), date(2025, 3, 1), 0), (3, None, None, None, 2)],
    )


def test_load_audit_reports_missing_and_extra_columns(spark, tmp_path):
    for table in schemas.TABLES:
        write_raw(tmp_path / f"{table}.parquet", table, [{}])
    rooms_table = make_arrow_table("rooms", [{}]).drop_columns(
        ["hotel_id", "max_occupancy"]
    )
    pq.write_table(
        rooms_table.append_column("view", [["sea"]]), tmp_path / "rooms.parquet"
    )
    audit_rows = cleaning.load_audit(spark, str(tmp_path)).collect()
    assert ("rooms", 1, 5, "hotel_id,max_occupancy", "view") in audit_rows
    assert ("hotels", 1, 5, "", "") in audit_rows
