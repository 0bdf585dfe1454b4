"""Tests for the feature engineering that turns bookings into training data."""

import pytest
from pyspark.sql.functions import col, when
from innledger.operators import features
from innledger.operators.cleaning import clean_bookings, clean_tables
from tests.building import raw, make_booking
from tests.comparing import assert_same_rows


def make_star_tables(spark, *bookings):
    dimensions = {
        table: raw(spark, table, {}) for table in ("rooms", "hotels", "customers")
    }
    return clean_tables({"bookings": raw(spark, "bookings", *bookings), **dimensions})


def test_stay_features_for_weekend_null_checkin_and_zero_nights(spark):
    raw_df = raw(
        spark,
        "bookings",
        make_booking("B1", 1, 5),
        {"checkin_date": None},
        make_booking("B3", 276, 276),
    )
    features_df = clean_bookings(raw_df).select(*features.stay_features().values())
    assert_same_rows(
        features_df,
        [
            (4, 3, 1, 5, 1, "Spring", 59, 100.0),
            (None, None, None, None, 0, "Autumn", None, None),
            (0, 12, 4, 0, 0, "Winter", 334, None),
        ],
    )


def test_star_join_fans_out_on_duplicate_dimension_keys_and_uses_booking_hotel_id(
    spark,
):
    tables = {
        "bookings": raw(spark, "bookings", {}, {"room_id": None}),
        "rooms": raw(
            spark, "rooms", {"hotel_id": "H2"}, {"hotel_id": "H2"}, {"room_id": None}
        ),
        "hotels": raw(spark, "hotels", {"country": "XX"}, {"hotel_id": "H2"}),
        "customers": raw(spark, "customers", {"country": "FR"}, {"country": "FR"}),
    }
    joined_df = features.star_join(tables).select(
        "line_no", "hotel_country", "customer_country"
    )
    assert_same_rows(joined_df, [(1, "XX", "FR")] * 4)


def test_split_holds_out_20_percent_and_assigns_null_ids_to_train(spark):
    ids = spark.range(20_001).select(when(col("id") > 0, col("id")).alias("booking_id"))
    split_df = features.with_split(
        ids.withColumn("booking_id", col("booking_id").cast("string"))
    )
    assert features.filter_by_split(split_df, "test").count() == pytest.approx(
        4000, rel=0.05
    )
    assert split_df.filter("booking_id IS NULL").first().split == "train"
