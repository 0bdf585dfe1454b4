"""Streaming price predictions for new and updated bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from innledger.operators import cleaning, features
from innledger.operators.keys import keep_first
from innledger.pricing.evaluation import (
    PREDICTION,
    RESIDUAL,
    PriceModel,
    with_residuals,
)
from innledger.schemas import EXPORT_ORDER
from innledger.scratch import materialize
from innledger.sources.lake import Lake
from innledger.streaming.job import StreamJob, deduplicate_messages

_SCORED_COLUMNS = (
    "change_id",
    "booking_id",
    "hotel_id",
    "room_id",
    "duration_of_stay",
    features.TARGET,
    PREDICTION,
    RESIDUAL,
)


def price_scoring_stream(
    changes: DataFrame,
    model: PriceModel,
    rooms: DataFrame,
    hotels: DataFrame,
    lake: Lake,
    order: Sequence[str] = EXPORT_ORDER,
) -> StreamJob:
    """Score each eligible message once and append it to live Gold ``scored_bookings``.

    A message must match the cleaned room and hotel dimensions; customer and amount are optional.
    """
    dimensions = {
        "rooms": materialize(rooms),
        "hotels": materialize(keep_first(hotels, "hotel_id", order)),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. Switching to the lake's session allows
        # skew join handling when a batch is dominated by one room or hotel.
        bookings_df = materialize(batch_df, session=lake.spark)
        stays_df = features.star_join(
            {"bookings": bookings_df, **dimensions}, dimensions
        )
        scored_df = with_residuals(
            model.predict(stays_df.filter(features.is_priceable()))
        )
        lake.live("gold", "scored_bookings").write(
            scored_df.select(*_SCORED_COLUMNS), batch_id
        )

    messages_df = features.with_stay_features(
        cleaning.clean_bookings(deduplicate_messages(changes))
    )
    return StreamJob(messages_df, lake.progress("scored_bookings"), process_batch)
