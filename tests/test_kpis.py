"""KPI tests using six bookings with manually calculated expected results."""

from decimal import Decimal

import pytest

from innledger.jobs.gold import get_kpi_builders
from innledger.operators import kpis, reports
from innledger.operators.cleaning import clean_bookings, clean_tables
from innledger.plans import kpis as plans
from innledger.plans.kpis_sql import EXACT_DISTINCT_CUSTOMERS
from tests.building import day, raw, make_booking
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def gold(spark):
    second_hotel = {"customer_id": "C3", "hotel_id": "H2", "room_id": "R2"}
    third_hotel = {"customer_id": "C9", "hotel_id": "H3", "room_id": "R3"}
    bookings = raw(
        spark,
        "bookings",
        make_booking("B1", 1, 5),
        make_booking("B2", 7, 4, total_amount="300", status="cancelled"),
        make_booking("B3", 7, 9, total_amount="-50", customer_id="C2"),
        make_booking("B4", 1, 3, total_amount="200", source="ota", **second_hotel)
        | {"checkin_date": "?"},
        make_booking("B5", 1, 2, total_amount=None, source=None, **second_hotel),
        make_booking(
            "B6",
            93,
            93,
            total_amount="0",
            status="pending",
            source="ota",
            **third_hotel
        ),
    )
    payments = raw(
        spark,
        "payments",
        {"amount": "400"},
        {"amount": "100"},
        {"booking_id": "B2", "amount": "350", "status": "declined"},
        {"booking_id": "B3", "amount": "50"},
        {"booking_id": "B999", "amount": "10"},
    )
    customers = raw(
        spark,
        "customers",
        {},
        {"customer_id": "C2", "email": "  "},
        {"customer_id": "C3", "last_name": "Third"},
        {"last_name": "Again"},
    )
    tables = {"bookings": bookings, "payments": payments, "customers": customers}
    return {
        kpi: build() for kpi, build in get_kpi_builders(clean_tables(tables)).items()
    }


def test_daily_revenue_counts_bookings_with_null_amount(gold):
    assert_same_rows(gold["daily_revenue"], [(day(1), 400, 2), (day(7), 0, 1)])


def test_cancellation_rate_excludes_bookings_with_null_source(gold):
    expected = [("ota", 2, 0, 0.0), ("web", 3, 1, 33.33)]
    assert_same_rows(gold["cancellation_rate_by_source"], expected)


def test_collection_rate_can_exceed_one_and_includes_hotels_without_payments(gold):
    expected = [("H1", 700, 900, 9 / 7), ("H2", 200, 0, 0.0), ("H3", 0, 0, 0.0)]
    assert_same_rows(gold["collection_rate_by_hotel"], expected)


def test_overbooking_alerts_include_cancelled_stays_but_not_adjacent_stays(gold):
    assert_same_rows(gold["overbooking_alerts"], [("R1", "B1", "B2", day(4), day(5))])


def test_customer_value_excludes_unknown_customers_and_blank_emails(gold):
    assert_same_rows(
        gold["customer_value"].drop("first_name", "email"),
        [("C1", "First", 2, 700, 350.0), ("C3", "Third", 2, 200, 100.0)],
    )


def test_cancellation_rate_rounds_half_to_even(spark):
    bookings = raw(spark, "bookings", {"status": "cancelled"}, *[{}] * 31)
    assert (
        kpis.cancellation_rate_by_source(bookings).first().cancellation_rate_pct == 3.12
    )


def test_customer_value_is_sorted_by_revenue_descending(spark, data_dir):
    revenues = [
        row.revenue_sum for row in plans.customer_value(spark, data_dir).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


def test_payment_balance_detects_overpayment_across_instalments(spark):
    payments = raw(
        spark,
        "payments",
        {"amount": "300"},
        {"amount": "300"},
        {"payment_id": "P2", "amount": "150.50", "status": None},
        {"payment_id": "P3", "amount": "400", "status": "declined"},
    )
    balance = reports.booking_payment_balance(
        clean_bookings(raw(spark, "bookings", {})), payments
    )
    actual_df = balance.select("payment_count", "balance", "balance_state")
    assert_same_rows(actual_df, [(2, Decimal("-50.50"), "overpaid")])


def test_monthly_yield_prorates_revenue_across_months_to_the_cent(spark):
    stays = [
        make_booking("B1", 0, 3, total_amount="100", hotel_id="H9"),
        make_booking("B2", 31, 32, total_amount=None),
        make_booking("B3", 5, 5),
        make_booking("B4", 5, 9, status="cancelled"),
    ]
    bookings = clean_bookings(raw(spark, "bookings", *stays))
    yield_df = reports.hotel_monthly_yield(
        bookings, raw(spark, "rooms", {}, {"room_id": "R2"})
    )
    assert_same_rows(
        yield_df,
        [
            ("H1", day(-27), 56, 1, Decimal("33.33"), 33.33, 33.33 / 56),
            ("H1", day(1), 62, 3, Decimal("66.67"), 66.67 / 2, 66.67 / 62),
        ],
    )


def test_approx_distinct_customers_is_close_to_exact_count(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows(EXACT_DISTINCT_CUSTOMERS, data_dir)
    }
    estimates = plans.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        booking_rows, customer_count = exact[row.source, row.period]
        assert row.booking_rows == booking_rows
        assert row.customer_count == pytest.approx(customer_count, rel=0.05, abs=2)
