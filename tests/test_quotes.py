"""Test demand, elasticity and nightly pricing against manual, actual and brute-force results."""

import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from innledger.functions.rows import create_small_dataframe
from innledger.operators.cleaning import clean_bookings
from innledger.pricing import demand, quotes
from tests.building import day, raw, session_settings, make_booking
from tests.comparing import assert_same_rows

POLICY = quotes.PricingPolicy()
HORIZON = demand.Horizon(day(1), 70)


class FlatRateModel:
    def predict(self, df):
        return df.withColumn("predicted_price", col("duration_of_stay") * 100.0)


@pytest.fixture(scope="module")
def rooms(spark):
    other_rooms = {"room_id": "R3", "room_type_desc": None}, {
        "room_id": "R4",
        "room_type_desc": "Suite",
    }
    return raw(spark, "rooms", {}, {"room_id": "R2"}, *other_rooms)


def make_forecast(spark, rooms, *extra_bookings):
    """Build a demand forecast from a sample booking history for two double rooms.

    Each of the ten past nights has four bookings: two same-day and two with a 3-day lead time.
    Both rooms are booked on the first forecast night and one on the second. The suite has no
    bookings.
    """
    historical = [
        make_booking(
            f"P{night} {n}", night, night + 1, created_at=str(day(night - lead_days))
        )
        for night in range(-9, 1)
        for n, lead_days in enumerate([0, 0, 3, 3])
    ]
    upcoming = [
        make_booking("B1", 1, 2),
        make_booking("B2", 1, 2),
        *[make_booking("B3", 1, 3, room_id="R2")] * 2,
    ]
    invalid = [
        make_booking("B5", 5, 6, room_id="R3"),
        make_booking("B6", 5, 6, created_at=None),
    ]
    cancelled = make_booking("B4", 3, 4, status="cancelled")
    bookings_df = raw(
        spark, "bookings", *historical, *upcoming, cancelled, *invalid, *extra_bookings
    )
    hotels_df = raw(spark, "hotels", {}, {})
    return demand.room_demand_forecast(
        clean_bookings(bookings_df), rooms, hotels_df, HORIZON
    )


@pytest.fixture(scope="module")
def forecast(spark, rooms):
    return make_forecast(spark, rooms).cache()


@pytest.fixture(scope="module")
def nights(spark, rooms, forecast):
    offers_df = quotes.build_offers(rooms, raw(spark, "hotels", {}))
    schema = "stars int, season string, elasticity double"
    elasticity_df = create_small_dataframe(spark, [(4, "Spring", -2.0)], schema)
    prices_df = quotes.recommend_prices(
        FlatRateModel(), offers_df, forecast, elasticity_df, HORIZON, POLICY
    )
    return {(row.room_type_desc, row.stay_date): row for row in prices_df.collect()}


def test_forecast_equals_smoothed_rate_times_lead_time_share(forecast):
    smoothed_rate = (40 + 60 * 2 * 4 / 3) / (10 + 60)
    first_nights_df = forecast.filter(
        (col("stay_date") <= day(4)) & (col("room_type_desc") == "Double")
    )
    assert_same_rows(
        first_nights_df.drop("hotel_id", "room_type_desc"),
        [
            (
                day(n),
                2,
                min(n - 1, 2),
                1 / 44,
                smoothed_rate if n == 4 else smoothed_rate / 2,
            )
            for n in range(1, 5)
        ],
    )


def test_forecast_ignores_bookings_created_on_or_after_cutoff(spark, rooms, forecast):
    late_bookings = [
        make_booking(f"L{n}", -3, 9, created_at=str(day(1 + n))) for n in range(3)
    ]
    assert_same_rows(make_forecast(spark, rooms, *late_bookings), forecast)


def test_elasticity_falls_back_from_group_to_overall_to_default(spark):
    hotels_df = raw(spark, "hotels", {}, {"hotel_id": "H2", "stars": None})
    low_priced = [{"offered_price": "90", "booked": n < 300} for n in range(500)]
    high_priced = [{"offered_price": "110", "booked": n < 200} for n in range(500)]
    ignored = [
        {"offered_price": "200.01"},
        {"shown_at": datetime(2025, 3, 1)},
        {"booked": None},
    ]
    offers_df = raw(
        spark,
        "price_offers",
        *low_priced,
        *high_priced,
        *ignored,
        low_priced[0] | {"offer_id": 1},
    )

    actual = {
        row[:2]: row[2:]
        for row in demand.price_elasticity(offers_df, hotels_df, day(1)).collect()
    }
    assert len(actual) == 8
    assert actual[4, "Spring"] == (1000, 500, pytest.approx(-2), "group")
    assert actual[0, "Winter"] == (0, 0, pytest.approx(-2), "overall")
    small_sample_df = demand.price_elasticity(
        offers_df.filter("offer_id > 1"), hotels_df, day(1)
    )
    assert {row[4:] for row in small_sample_df.collect()} == {(-1, "default")}


def test_prices_cover_every_offer_and_night_including_unbooked_months(nights):
    assert set(nights) == {
        (room_type, day(n)) for room_type in ("Double", "Suite") for n in range(1, 71)
    }
    assert {night.base_price for night in nights.values()} == {100.0}


def test_recommended_price_increases_with_occupancy(nights):
    sold_out_price, half_booked_price, vacant_price = (
        nights["Double", day(n)].recommended_price for n in (1, 2, 3)
    )
    assert (
        sold_out_price > 100 > vacant_price
        and sold_out_price > half_booked_price > vacant_price
    )


def test_recommended_price_maximizes_revenue_within_policy_bounds(nights):
    factors = np.linspace(POLICY.lowest_factor, POLICY.highest_factor, 20_001)
    for night in nights.values():
        adjusted_demand = night.expected_demand * (1 - 2 * (factors - 1))
        max_revenue = (
            100 * factors * np.minimum(adjusted_demand, night.sellable_rooms)
        ).max()
        assert night.expected_revenue == pytest.approx(max_revenue, rel=1e-4)
        assert night.expected_revenue >= night.base_revenue


def test_pricing_plan_does_not_shuffle_horizon_nights(spark, rooms, capsys):
    offers_df = quotes.build_offers(rooms, raw(spark, "hotels", {}))
    elasticity_df = create_small_dataframe(
        spark, [], "stars int, season string, elasticity double"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        forecast_df = make_forecast(spark, rooms)
        quotes.recommend_prices(
            FlatRateModel(), offers_df, forecast_df, elasticity_df, HORIZON
        ).explain()
    shuffles = re.findall("Exchange hashpartitioning.*", capsys.readouterr().out)
    assert len(shuffles) == 2
    assert all("REPARTITION" in line and "stay_date" not in line for line in shuffles)
