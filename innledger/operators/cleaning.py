"""Idempotent cleaning rules that transform raw tables into Silver tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, try_to_date, when

from innledger import schemas
from innledger.functions.arithmetic import null_as_false
from innledger.functions.parsing import is_blank, parse
from innledger.operators.keys import keep_first, keep_last, join_dimension
from innledger.schemas import EXPORT_ORDER


@dataclass(frozen=True)
class SourceFormat:
    """Source-specific null and date formats, in addition to empty fields and ``YYYY-MM-DD``.

    Attributes:
        null_words: Strings to treat as null, such as 'N/A'. Empty by default, because 'NA'
            is a valid country code and 'Null' a valid name.
        date_format: An additional pattern for parsing dates, such as 'dd/MM/yyyy'.
    """

    null_words: Sequence[str] = ()
    date_format: str | None = None

    def standardise(self, df: DataFrame, schema: schemas.Columns) -> DataFrame:
        """Normalize null markers and dates in the ``schema`` columns that are still strings."""
        string_cols = [
            name for name, dtype in df.dtypes if name in schema and dtype == "string"
        ]
        if self.null_words:
            df = df.replace(list(self.null_words), None, string_cols)
        if self.date_format:
            df = df.withColumns(
                {
                    name: coalesce(
                        try_to_date(name, self.date_format).cast("string"), name
                    )
                    for name in string_cols
                    if schema[name] == "date"
                }
            )
        return df


DEFAULT_SOURCE_FORMAT = SourceFormat()


def typed_columns(df: DataFrame, schema: schemas.Columns) -> dict[str, Column]:
    """Return expressions for the non-string ``schema`` columns in ``df``, parsing where needed."""
    return {
        name: parse(col(name), schema[name]) if dtype == "string" else col(name)
        for name, dtype in df.dtypes
        if schema.get(name, "string") != "string"
    }


def apply_types(df: DataFrame, schema: schemas.Columns) -> DataFrame:
    """Parse string columns to their ``schema`` types; unparseable values become null."""
    return df.withColumns(typed_columns(df, schema))


def has_invalid_country() -> Column:
    """Check whether a hotel has the placeholder country; false if the country is null."""
    return col("country").eqNullSafe(schemas.INVALID_COUNTRY)


def has_valid_currency() -> Column:
    """Check whether the currency exactly matches an accepted code."""
    return null_as_false(col("currency").isin(*schemas.VALID_CURRENCIES))


def has_swapped_dates() -> Column:
    """Check whether check-in is after check-out; null if either date is null."""
    return col("checkin_date") > col("checkout_date")


def has_negative_total() -> Column:
    """Check whether a booking's total is negative; null if the total is null."""
    return col("total_amount") < 0


def clean_hotels(hotels: DataFrame) -> DataFrame:
    """Drop hotels with the placeholder country. Their rooms and bookings are not affected."""
    return apply_types(hotels, schemas.HOTELS).filter(~has_invalid_country())


def clean_rooms(rooms: DataFrame, order: Sequence[str] = EXPORT_ORDER) -> DataFrame:
    """Deduplicate rooms by ``room_id``, keeping the first record."""
    return keep_first(apply_types(rooms, schemas.ROOMS), "room_id", order)


def clean_customers(
    customers: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Deduplicate customers, keeping the first record, and set blank emails to null."""
    email = col("email")
    deduplicated = keep_first(
        apply_types(customers, schemas.CUSTOMERS), "customer_id", order
    )
    return deduplicated.withColumn("email", when(~is_blank(email), email))


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Parse types, fix swapped dates, and null out negative totals and invalid currencies.

    Drops no rows and needs no shuffle, so it also works on streaming DataFrames.
    """
    typed_cols = typed_columns(bookings, schemas.BOOKINGS)
    checkin = typed_cols["checkin_date"]
    checkout = typed_cols["checkout_date"]
    # Valid date strings sort chronologically. Comparing the strings first avoids parsing both
    # dates for most rows when Catalyst inlines one of them into a filter.
    needs_swap = has_swapped_dates() & checkin.isNotNull() & checkout.isNotNull()
    typed_cols["checkin_date"] = when(needs_swap, checkout).otherwise(checkin)
    typed_cols["checkout_date"] = when(needs_swap, checkin).otherwise(checkout)
    return bookings.withColumns(typed_cols).withColumns(
        {
            "total_amount": when(~has_negative_total(), col("total_amount")),
            "currency": when(has_valid_currency(), col("currency")),
        }
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Clean the reservation change feed and return the latest version of each booking."""
    return keep_last(clean_bookings(changes), "booking_id", schemas.VERSION_ORDER)


def get_booking_totals(
    bookings: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return ``booking_total`` from the first row per ``booking_id`` in cleaned ``bookings``."""
    deduplicated = keep_first(
        bookings.filter(col("booking_id").isNotNull()), "booking_id", order
    )
    return deduplicated.select("booking_id", col("total_amount").alias("booking_total"))


def payment_flags() -> dict[str, Column]:
    """Return the data quality flags for payments already joined to their ``booking_total``."""
    total = col("booking_total")
    return {
        "dq_orphan": total.isNull(),
        "dq_over_amount": null_as_false(col("amount") > total),
    }


def flag_payments(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Clean payments and flag them against booking ``totals``, keeping ``booking_total``."""
    joined = join_dimension(
        apply_types(payments, schemas.PAYMENTS), totals, "booking_id", "left"
    )
    return joined.withColumns(
        {"currency": when(has_valid_currency(), col("currency")), **payment_flags()}
    ).select(
        *dict.fromkeys([*payments.columns, *schemas.PAYMENT_FLAGS, "booking_total"])
    )


def clean_payments(
    payments: DataFrame, bookings: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Flag payments that have no total in cleaned ``bookings`` or exceed it, keeping all rows."""
    return flag_payments(payments, get_booking_totals(bookings, order)).drop(
        "booking_total"
    )


def clean_tables(
    raw_tables: Mapping[str, DataFrame], order: Sequence[str] = EXPORT_ORDER
) -> dict[str, DataFrame]:
    """Clean any subset of the five tables, keyed by name. Payments also require bookings."""
    cleaners = {
        "hotels": clean_hotels,
        "rooms": lambda df: clean_rooms(df, order),
        "customers": lambda df: clean_customers(df, order),
        "bookings": clean_bookings,
        "payments": lambda df: clean_payments(
            df, clean_bookings(raw_tables["bookings"]), order
        ),
    }
    return {table: cleaners[table](df) for table, df in raw_tables.items()}
