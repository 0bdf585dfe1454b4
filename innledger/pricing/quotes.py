"""Rate cards and nightly price recommendations for unbooked stays."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from innledger.functions import calendar
from innledger.functions.arithmetic import clamp, safe_divide
from innledger.operators.keys import keep_first, join_dimension
from innledger.pricing.demand import (
    DEFAULT_ELASTICITY,
    ROOM_TYPE_KEY,
    Horizon,
    collect_by_stay_date,
)
from innledger.pricing.evaluation import PREDICTION, PriceModel
from innledger.schemas import EXPORT_ORDER
from innledger.scratch import materialize

# Length and lead time of the standard stay quoted on a rate card.
QUOTED_NIGHTS = 3
QUOTED_LEAD_DAYS = 30


def build_offers(
    rooms: DataFrame, hotels: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Count each cleaned hotel's rooms by type and max occupancy, and add its star rating."""
    hotel_stars = keep_first(hotels, "hotel_id", order).select("hotel_id", "stars")
    inventory = rooms.groupBy(*ROOM_TYPE_KEY, "max_occupancy").agg(
        count("*").alias("room_count")
    )
    return join_dimension(inventory.dropna(), hotel_stars, "hotel_id")


def _price_standard_stay(model: PriceModel, stays: DataFrame) -> DataFrame:
    """Predict the standard stay's price for offers with a month, weekend flag and lead time."""
    season = calendar.season(col("booking_month"))
    stays = stays.withColumns(
        {"season": season, "duration_of_stay": lit(QUOTED_NIGHTS)}
    )
    return model.predict(stays).withColumnRenamed(PREDICTION, "quoted_price")


def build_rate_card(model: PriceModel, offers: DataFrame) -> DataFrame:
    """Price the standard stay for every offer, month and weekday/weekend arrival."""
    stays = (
        offers.withColumn("booking_month", explode(sequence(lit(1), lit(12))))
        .withColumn("is_weekend", explode(lit([0, 1])))
        .withColumn("days_in_advance", lit(QUOTED_LEAD_DAYS))
    )
    key_cols = (*ROOM_TYPE_KEY, "max_occupancy", "booking_month", "is_weekend")
    return _price_standard_stay(model, stays).select(
        *key_cols, "stars", "season", "quoted_price"
    )


@dataclass(frozen=True)
class PricingPolicy:
    """Bounds on the base price multiplier. Defaults match the range tested in price experiments."""

    lowest_factor: float = 0.7
    highest_factor: float = 1.3


def recommend_prices(
    model: PriceModel,
    offers: DataFrame,
    forecast: DataFrame,
    elasticities: DataFrame,
    horizon: Horizon,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """Recommend the price that maximises expected revenue per offered room type and stay date.

    The base price is the model's quote per night. Demand at that price is the ``forecast`` of
    remaining bookings, net of cancellations, and falls linearly with price according to
    ``elasticities``. Sales are capped at the available rooms plus expected cancellations. The
    base price is kept if no other price would increase revenue.

    The forecast is aggregated to one row per room type for the join with offers. Each task then
    explodes and prices the stay dates within its own partition.
    """
    stay_date = col("stay_date")
    room_count = col("room_count")
    retention_rate = 1 - col("cancel_rate")
    metrics = struct(
        (col("expected_bookings") * retention_rate).alias("expected_demand"),
        (room_count - (room_count - col("free_rooms")) * retention_rate).alias(
            "sellable_rooms"
        ),
    )
    outlook = forecast.groupBy(ROOM_TYPE_KEY).agg(
        collect_by_stay_date(metrics).alias("outlook")
    )
    offers = materialize(offers)
    stays = (
        offers.repartition(
            horizon.tasks_for(offers.select(ROOM_TYPE_KEY).distinct()), *ROOM_TYPE_KEY
        )
        .join(outlook.hint("merge"), ROOM_TYPE_KEY, "left")
        .withColumn("stay_date", horizon.stay_dates())
        .withColumns(
            {
                "outlook": try_element_at("outlook", stay_date),
                "booking_month": month(stay_date),
                "is_weekend": calendar.is_weekend(stay_date),
                "days_in_advance": datediff(stay_date, lit(horizon.as_of)),
            }
        )
    )
    base_price = (
        F.sum(col("quoted_price") * room_count) / F.sum(room_count) / QUOTED_NIGHTS
    )
    aggs = [
        F.max(f"outlook.{name}").alias(name)
        for name in ("expected_demand", "sellable_rooms")
    ]
    elasticity_lookup = broadcast(elasticities.select("stars", "season", "elasticity"))
    nightly_df = (
        _price_standard_stay(model, stays)
        .groupBy(
            *ROOM_TYPE_KEY, stay_date, zeroifnull("stars").alias("stars"), "season"
        )
        .agg(base_price.alias("base_price"), *aggs)
        .join(elasticity_lookup, ["stars", "season"], "left")
        .fillna(
            {
                "elasticity": DEFAULT_ELASTICITY,
                "expected_demand": 0.0,
                "sellable_rooms": 0.0,
            }
        )
    )
    return _with_optimal_price(nightly_df, policy)


def _with_optimal_price(nightly_df: DataFrame, policy: PricingPolicy) -> DataFrame:
    rooms = col("sellable_rooms")
    demand = col("expected_demand")
    factor = col("price_factor")
    elasticity = col("elasticity")

    def estimate_revenue(factor: Column) -> Column:
        rooms_sold = least(
            demand * greatest(1 + elasticity * (factor - 1), lit(0.0)), rooms
        )
        return col("base_price") * factor * rooms_sold

    # Revenue is quadratic in the price factor. The optimum is the vertex, or the factor at which
    # demand equals capacity if that is higher.
    vertex = (elasticity - 1) / (2 * elasticity)
    sellout_factor = 1 + (safe_divide(rooms, demand) - 1) / elasticity
    optimum = clamp(
        greatest(vertex, sellout_factor), policy.lowest_factor, policy.highest_factor
    )
    can_sell = (demand > 0) & (rooms > 0)
    return nightly_df.withColumn(
        "price_factor", when(can_sell, optimum).otherwise(1.0)
    ).select(
        *ROOM_TYPE_KEY,
        "stay_date",
        rooms,
        demand,
        elasticity,
        "base_price",
        factor,
        (col("base_price") * factor).alias("recommended_price"),
        estimate_revenue(lit(1.0)).alias("base_revenue"),
        estimate_revenue(factor).alias("expected_revenue"),
    )
