"""Point-in-time demand forecasting and price elasticity estimation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from innledger.functions import calendar
from innledger.functions.arithmetic import clamp, safe_divide, divide_or_zero
from innledger.functions.rows import array_literal
from innledger.operators import kpis
from innledger.operators.keys import keep_first, join_dimension
from innledger.operators.reports import explode_stay_dates
from innledger.schemas import EXPORT_ORDER
from innledger.scratch import materialize

ROOM_TYPE_KEY = ["hotel_id", "room_type_desc"]

HISTORY_NIGHTS = 364
# Prior weight, in nights: shrinks each room type's rate toward the overall rate to smooth sparse data.
PRIOR_NIGHTS = 60
MIN_OFFERS_PER_FIT = 1000
DEFAULT_ELASTICITY = -1.0
NIGHTS_PER_TASK = 250_000


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon of ``nights`` starting at ``as_of``, using only data before that date."""

    as_of: date
    nights: int = 180

    def stay_dates(self) -> Column:
        """Return a generator expression for ``select`` that produces one row per night."""
        dates = (self.as_of + timedelta(days) for days in range(self.nights))
        return explode(array_literal(map(date.isoformat, dates), "date"))

    def tasks_for(self, room_types: DataFrame) -> int:
        """Return the partition count for exploding ``room_types`` into one row per night."""
        min_partitions = math.ceil(room_types.count() * self.nights / NIGHTS_PER_TASK)
        return max(
            min_partitions, room_types.sparkSession.sparkContext.defaultParallelism
        )

    def known(self, bookings: DataFrame) -> DataFrame:
        """Filter the clean ``bookings`` to those created before ``as_of``."""
        return bookings.filter(col("created_at") < self.as_of)


def room_demand_forecast(
    bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    horizon: Horizon,
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Return room count, free rooms and expected new bookings per hotel, room type and night.

    Uses the pickup method: the room type's bookings per night over the past year, times a monthly
    seasonality factor, times the share of bookings made within the remaining lead time.
    Joins run at room type grain, so the exploded forecast rows are never shuffled.
    """
    valid_rooms = rooms.select("room_id", *ROOM_TYPE_KEY).dropna()
    rooms = materialize(valid_rooms.join(hotels, "hotel_id", "semi"))
    known_bookings = horizon.known(
        keep_first(bookings.dropna(subset="booking_id"), "booking_id", order)
    )
    stay_details = known_bookings.select(
        "room_id", "created_at", "checkin_date", "checkout_date", "status"
    )
    stays = materialize(join_dimension(stay_details, rooms, "room_id"))

    history = _explode_nights_in_range(
        stays, horizon.as_of - timedelta(HISTORY_NIGHTS), HISTORY_NIGHTS
    )
    past_night_counts = history.groupBy(ROOM_TYPE_KEY).agg(
        count("*").alias("past_nights")
    )
    occupancy = (
        _explode_nights_in_range(
            stays.filter(kpis.is_confirmed()), horizon.as_of, horizon.nights
        )
        .groupBy(*ROOM_TYPE_KEY, "stay_date")
        .agg(count_distinct("room_id").alias("taken_rooms"))
        .groupBy(ROOM_TYPE_KEY)
        .agg(collect_by_stay_date(col("taken_rooms")).alias("taken"))
    )
    cancel_rate = divide_or_zero(count_if(kpis.is_cancelled()), count("*")).alias(
        "cancel_rate"
    )
    room_types = materialize(
        rooms.groupBy(ROOM_TYPE_KEY)
        .agg(count("*").alias("room_count"))
        .join(past_night_counts, ROOM_TYPE_KEY, "left")
        .join(stays.groupBy("hotel_id").agg(cancel_rate), "hotel_id", "left")
        .join(occupancy, ROOM_TYPE_KEY, "left")
        .fillna(0)
    )
    occupied_rooms = zeroifnull(try_element_at("taken", col("stay_date")))
    return (
        room_types.repartition(horizon.tasks_for(room_types), *ROOM_TYPE_KEY)
        .withColumn("stay_date", horizon.stay_dates())
        .select(
            *ROOM_TYPE_KEY,
            "stay_date",
            "room_count",
            (col("room_count") - occupied_rooms).alias("free_rooms"),
            "cancel_rate",
            _pickup_forecast(history, rooms.count(), horizon).alias(
                "expected_bookings"
            ),
        )
    )


def collect_by_stay_date(value: Column) -> Column:
    """Aggregate a room type's rows into a map from ``stay_date`` to ``value``."""
    return map_from_entries(collect_list(struct("stay_date", value)))


def _explode_nights_in_range(
    stays: DataFrame, start_date: date, nights: int
) -> DataFrame:
    clipped_dates = {
        "checkin_date": greatest("checkin_date", lit(start_date)),
        "checkout_date": least("checkout_date", lit(start_date + timedelta(nights))),
    }
    return explode_stay_dates(
        stays.dropna(subset=list(clipped_dates)).withColumns(clipped_dates)
    )


def _pickup_forecast(history: DataFrame, total_rooms: int, horizon: Horizon) -> Column:
    """Build the forecast expression from ``past_nights``, ``room_count`` and ``stay_date``.

    Only the overall counts per past night and per day of lead time are collected to the driver.
    """
    counts_by_date = dict(history.groupBy("stay_date").count().collect())
    if not counts_by_date:
        return lit(0.0)
    lead_time = clamp(datediff("stay_date", "created_at"), 0, horizon.nights)
    counts_by_lead = dict(history.groupBy(lead_time).count().collect())
    total = sum(counts_by_date.values())
    pickup_curve = accumulate(
        counts_by_lead.get(days, 0) / total for days in range(horizon.nights)
    )

    start_date = min(counts_by_date)
    observed_dates = [
        start_date + timedelta(days)
        for days in range((horizon.as_of - start_date).days)
    ]
    nightly_mean = total / len(observed_dates)
    month_factors = [
        fmean(
            [
                counts_by_date.get(day, 0) / nightly_mean
                for day in observed_dates
                if day.month == month
            ]
            or [1]
        )
        for month in range(1, 13)
    ]
    prior = PRIOR_NIGHTS * col("room_count") * (nightly_mean / total_rooms)
    return (
        (col("past_nights") + prior)
        / (len(observed_dates) + PRIOR_NIGHTS)
        * array_literal(month_factors, "double")[F.month("stay_date") - 1]
        * array_literal(pickup_curve, "double")[
            datediff("stay_date", lit(horizon.as_of))
        ]
    )


def price_elasticity(
    price_offers: DataFrame,
    hotels: DataFrame,
    as_of: date,
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Estimate the percent change in bookings per 1% price increase, by star rating and season.

    Elasticity is slope / intercept from regressing ``booked`` on the randomised surcharge.
    Groups without a valid fit fall back to the overall fit, then to -1; ``basis`` records which.
    """
    hotel_stars = keep_first(
        hotels.dropna(subset="hotel_id"), "hotel_id", order
    ).fillna({"stars": 0})
    list_price = col("list_price")
    offered_price = col("offered_price")
    offers = (
        price_offers.dropna(subset=["checkin_date", "booked"])
        .filter(
            (col("shown_at") < as_of)
            & (list_price > 0)
            & offered_price.between(list_price / 2, list_price * 2)
        )
        .select(
            "offer_id",
            "hotel_id",
            calendar.season(F.month("checkin_date")).alias("season"),
            (safe_divide(offered_price * 100, list_price * 100) - 1).alias("surcharge"),
            col("booked").cast("int"),
        )
        .distinct()
    )
    slope = try_divide(covar_pop("booked", "surcharge"), var_pop("surcharge"))
    intercept = avg("booked") - slope * avg("surcharge")
    can_fit = (count("*") >= MIN_OFFERS_PER_FIT) & (
        F.min("surcharge") < F.max("surcharge")
    )
    elasticity = when(
        can_fit & (slope < 0) & (intercept > 0), try_divide(slope, intercept)
    )
    group_cols = ["stars", "season"]
    fits = materialize(
        join_dimension(offers, hotel_stars.select("hotel_id", "stars"), "hotel_id")
        .groupingSets([group_cols, []], *group_cols)
        .agg(count("*"), F.sum("booked"), elasticity)
        .toDF(*group_cols, "offer_count", "booked_count", "fit")
    )
    group_fit = col("fit")
    overall_fit = fits.filter("season IS NULL").agg(F.max("fit")).scalar()
    basis = when(group_fit.isNotNull(), "group").when(
        overall_fit.isNotNull(), "overall"
    )
    return (
        hotel_stars.select(
            "stars", explode(lit(list(calendar.SEASONS))).alias("season")
        )
        .distinct()
        .join(fits, group_cols, "left")
        .fillna(0, ["offer_count", "booked_count"])
        .withColumn(
            "elasticity", coalesce(group_fit, overall_fit, lit(DEFAULT_ELASTICITY))
        )
        .withColumn("basis", basis.otherwise("default"))
        .drop("fit")
    )
