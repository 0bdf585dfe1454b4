"""Feature engineering for the price model, using bookings, rooms, hotels and customers."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    lit,
    md5,
    month,
    quarter,
    substring,
    weekday,
    when,
)

from innledger.functions import calendar
from innledger.functions.arithmetic import safe_divide
from innledger.functions.rows import add_pushdown_barrier
from innledger.operators.keys import join_dimension
from innledger.operators.quantiles import QUARTILES, iqr_bounds, quantiles
from innledger.scratch import materialize

log = logging.getLogger(__name__)

STAR_TABLES = ("bookings", "rooms", "hotels", "customers")

# Target and feature columns of the price model.
TARGET = "total_amount"
NUMERIC_FEATURES = (
    "duration_of_stay",
    "max_occupancy",
    "booking_month",
    "stars",
    "days_in_advance",
)
CATEGORICAL_FEATURES = ("room_type_desc", "season", "is_weekend")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

ROW_KEY = ("line_no", "hotel_line_no")
BUSINESS_IDS = ("booking_id", "customer_id", "hotel_id", "room_id")
TRAINING_COLUMNS = (
    *ROW_KEY,
    *BUSINESS_IDS,
    "status",
    "nights",
    TARGET,
    *MODEL_FEATURES,
    "hotel_country",
)

# Dimension table -> (join key, prefix for ambiguous columns, attribute columns).
_DIMENSIONS = {
    "rooms": ("room_id", "room", ("room_type_code", "room_type_desc", "max_occupancy")),
    "hotels": ("hotel_id", "hotel", ("hotel_name", "stars", "country")),
    "customers": (
        "customer_id",
        "customer",
        ("first_name", "last_name", "email", "country", "gdpr_optin"),
    ),
}


def get_existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, without duplicates."""
    columns = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in columns]


def get_available_features(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the requested features present in ``df``, logging a warning for missing ones."""
    available = get_existing_columns(df, names)
    if missing := [name for name in names if name not in available]:
        log.warning("Skipping features that the input lacks: %s", ", ".join(missing))
    return available


def star_join(
    tables: Mapping[str, DataFrame], dimensions: Iterable[str] = tuple(_DIMENSIONS)
) -> DataFrame:
    """Inner-join bookings to each of the ``dimensions``, dropping unmatched bookings.

    Accepts raw or cleaned tables; duplicate dimension rows fan out their bookings. Hotels are
    joined on the booking's ``hotel_id``, not the room's. Any line number columns come first.
    """
    joined = tables["bookings"]
    for table in dimensions:
        key, prefix, attributes = _DIMENSIONS[table]
        dimension = tables[table].select(
            key, *get_existing_columns(tables[table], ["line_no", *attributes])
        )
        renames = {name: f"{prefix}_{name}" for name in ("line_no", "country")}
        joined = join_dimension(joined, dimension.withColumnsRenamed(renames), key)
    line_no_cols = [name for name in joined.columns if name.endswith("line_no")]
    return joined.select(
        *dict.fromkeys(line_no_cols + tables["bookings"].columns + joined.columns)
    )


def stay_features() -> dict[str, Column]:
    """Return duration, calendar, lead time and nightly price features. Requires parsed dates."""
    checkin = col("checkin_date")
    duration = datediff("checkout_date", checkin)
    return {
        "duration_of_stay": duration,
        "booking_month": month(checkin),
        "booking_quarter": quarter(checkin),
        "day_of_week_checkin": weekday(checkin),
        "is_weekend": calendar.is_weekend(checkin),
        "season": calendar.season(month(checkin)),
        "days_in_advance": datediff(checkin, "created_at"),
        "price_per_night": safe_divide(col(TARGET), duration),
    }


def with_stay_features(bookings: DataFrame) -> DataFrame:
    """Add the ``stay_features`` columns to ``bookings``."""
    return bookings.withColumns(stay_features())


def is_priceable() -> Column:
    """Check for a positive stay duration, a non-negative lead time and a known room capacity."""
    return (
        (col("duration_of_stay") > 0)
        & (col("days_in_advance") >= 0)
        & col("max_occupancy").isNotNull()
    )


def is_valid() -> Column:
    """Check whether a row is priceable and has a positive target value."""
    return (col(TARGET) > 0) & is_priceable()


def valid_rows(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Return valid joined bookings, including outliers, with the target and available ``columns``.

    ``columns`` may include any ``star_join`` column, any stay feature, and ``split``. The result
    is materialized because callers scan it several times, so request only the columns needed.
    """
    parsed_cols = ["checkin_date", "checkout_date", "created_at", TARGET]
    bookings = add_pushdown_barrier(tables["bookings"], parsed_cols)
    df = with_stay_features(star_join({**tables, "bookings": bookings})).filter(
        is_valid()
    )
    if "split" in columns:
        df = with_split(df)
    return materialize(df.select(*get_existing_columns(df, [*columns, TARGET])))


def compute_price_quartiles(valid_df: DataFrame) -> tuple[Column, Column]:
    """Compute the exact first and third price quartiles as literals; null for empty input."""
    q1, q3 = quantiles(valid_df, TARGET, [QUARTILES["q1"], QUARTILES["q3"]])
    return lit(q1).cast("decimal(14,4)"), lit(q3).cast("decimal(14,4)")


def is_price_inlier(valid_df: DataFrame) -> Column:
    """Check whether a row's price is within the IQR bounds of ``valid_df``, inclusive."""
    lower, upper = (
        bound.cast("decimal(18,5)")
        for bound in iqr_bounds(*compute_price_quartiles(valid_df))
    )
    return col(TARGET).between(lower, upper)


def get_training_rows(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Return ``valid_rows`` with price outliers removed."""
    valid_df = valid_rows(tables, columns)
    return valid_df.filter(is_price_inlier(valid_df))


def split_label(test_fraction: float = 0.2, seed: int = 42) -> Column:
    """Assign 'train' or 'test' based on a seeded hash of the booking id.

    The split needs no shuffle, is stable across retries and repartitioning, and keeps duplicates
    of a booking in the same set. Rows with a null id are assigned to 'train'.
    """
    digest = md5(concat(lit(f"{seed}:"), col("booking_id")))
    threshold = f"{int(test_fraction * 0xFFFFFFFF):08x}"
    return when(substring(digest, 1, 8) < threshold, "test").otherwise("train")


def with_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add a ``split`` column computed by ``split_label``."""
    return df.withColumn("split", split_label(test_fraction, seed))


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)
