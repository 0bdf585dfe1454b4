"""Revenue, cancellation, collection and customer KPIs, computed from cleaned tables.

Amounts are summed without currency conversion, duplicate rows are counted, and rows with a null
grouping key are excluded. Each KPI aggregates its input to one row per key before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from innledger.functions.arithmetic import (
    count_sum,
    money_or_zero,
    money_sum,
    divide_or_zero,
    round_half_even,
)
from innledger.operators.keys import join_dimension
from innledger.schemas import CANCELLED, CONFIRMED

CUSTOMER_IDENTITY_COLUMNS = ("customer_id", "first_name", "last_name", "email")


def is_confirmed() -> Column:
    return col("status") == CONFIRMED


def is_cancelled() -> Column:
    return col("status") == CANCELLED


def is_revenue_eligible() -> Column:
    """Check whether a booking counts towards revenue: it is confirmed and has a check-in date."""
    return is_confirmed() & col("checkin_date").isNotNull()


def preaggregate_bookings(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings by the grouping sets (status, check-in date) and (status, source).

    This lets daily revenue and cancellation rate share one scan. Each KPI filters out the other
    grouping set's rows, because its own grouping key is null in them.
    """
    grouping_sets = [["status", "checkin_date"], ["status", "source"]]
    return bookings.groupingSets(grouping_sets, "status", "checkin_date", "source").agg(
        F.sum("total_amount").alias("total_amount"),
        count("*").alias("rows"),
        count("booking_id").alias("rows_with_id"),
    )


def _booking_count(tallied: bool) -> Column:
    return count_sum("rows_with_id") if tallied else count("booking_id")


def daily_revenue(
    bookings: DataFrame, *by: Column | str, tallied: bool = False
) -> DataFrame:
    """Compute confirmed revenue and booking counts per check-in date and optional ``by`` keys.

    A stay's full amount is attributed to its check-in date. Set ``tallied`` if the input comes
    from ``preaggregate_bookings``.
    """
    # A sum of sums is a wider decimal, and narrowing it would make the stored column nullable.
    revenue = money_or_zero(money_sum("total_amount"))
    return (
        bookings.filter(is_revenue_eligible())
        .groupBy(col("checkin_date").alias("date"), *by)
        .agg(
            revenue.alias("gross_revenue"),
            _booking_count(tallied).alias("bookings_count"),
        )
    )


def cancellation_rate_by_source(
    bookings: DataFrame, *, tallied: bool = False
) -> DataFrame:
    """Compute the percentage of cancelled bookings per sales channel, to two decimal places.

    Set ``tallied`` if the input comes from ``preaggregate_bookings``.
    """
    row_count = col("rows") if tallied else lit(1)
    rate = divide_or_zero(col("cancelled"), col("total_bookings"))
    return (
        bookings.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(
            _booking_count(tallied).alias("total_bookings"),
            count_sum(when(is_cancelled(), row_count)).alias("cancelled"),
        )
        .withColumn("cancellation_rate_pct", round_half_even(rate * 100, 2))
    )


def sum_payments_by_booking(payments: DataFrame) -> DataFrame:
    """Sum payment amounts per ``booking_id`` as ``paid``, regardless of payment status."""
    return (
        payments.dropna(subset="booking_id")
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("paid"))
    )


def with_collection_rate(totals: DataFrame) -> DataFrame:
    """Add the ratio of paid to booked value. It can exceed 1, and is 0 if nothing is booked."""
    rate = divide_or_zero(col("total_payments_value"), col("total_bookings_value"))
    return totals.withColumn("collection_rate", rate)


def collection_rate_by_hotel(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute booked and paid value per hotel. Duplicate bookings double-count their payments."""
    hotel_bookings = bookings.dropna(subset="hotel_id")
    totals = (
        join_dimension(
            hotel_bookings, sum_payments_by_booking(payments), "booking_id", "left"
        )
        .groupBy("hotel_id")
        .agg(
            money_sum("total_amount").alias("total_bookings_value"),
            money_sum("paid").alias("total_payments_value"),
        )
    )
    return with_collection_rate(totals)


def aggregate_customer_spend(bookings: DataFrame, *by: str) -> DataFrame:
    """Aggregate booking count and value per ``customer_id`` and ``by`` keys, for all statuses."""
    keys = ["customer_id", *by]
    return (
        bookings.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("booking_id").alias("bookings_count"),
            money_sum("total_amount").alias("revenue_sum"),
        )
    )


def filter_complete_customers(customers: DataFrame) -> DataFrame:
    """Keep customers with an id, first and last name, and email. Only these appear in reports."""
    return customers.dropna(subset=CUSTOMER_IDENTITY_COLUMNS)


def customer_value(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute booking count, revenue and average ticket per complete customer with bookings.

    Bookings with a null amount are still counted, which lowers the average ticket.
    """
    return (
        filter_complete_customers(customers)
        .select(*CUSTOMER_IDENTITY_COLUMNS)
        .join(aggregate_customer_spend(bookings), "customer_id")
        .withColumn(
            "avg_ticket", divide_or_zero(col("revenue_sum"), col("bookings_count"))
        )
    )
