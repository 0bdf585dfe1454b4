"""Management reports that build on the KPIs. Inputs are cleaned tables unless stated otherwise."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last_day,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from innledger import schemas
from innledger.functions import calendar
from innledger.functions.arithmetic import (
    money_or_zero,
    money_sum,
    safe_divide,
    divide_or_zero,
    integer_divide,
)
from innledger.operators import kpis
from innledger.operators.keys import keep_first, join_dimension
from innledger.operators.overbooking import (
    STAY,
    filter_comparable_bookings,
    with_overbooked_flag,
)
from innledger.schemas import EXPORT_ORDER

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def _period_labels(day: Column) -> dict[str, Column]:
    """Return the label of each reporting period that contains ``day``, keyed by grain."""
    return {
        "day": day.cast("string"),
        "month": calendar.month_label(day),
        "year": calendar.year_label(day),
        "all": lit("all"),
    }


def revenue_rollup(bookings: DataFrame) -> DataFrame:
    """Aggregate confirmed revenue per currency by day, month, year and overall.

    Coarser grains are rolled up from the daily totals, so bookings are aggregated only once.
    """
    daily_revenue = kpis.daily_revenue(
        bookings, coalesce("currency", lit("unknown")).alias("currency")
    )
    periods = [
        struct(label.alias("period"), lit(grain).alias("grain"))
        for grain, label in _period_labels(col("date")).items()
    ]
    return (
        daily_revenue.select("*", inline(array(*periods)))
        .groupBy("currency", "period", "grain")
        .agg(
            money_sum("gross_revenue").alias("gross_revenue"),
            F.sum("bookings_count").alias("bookings_count"),
        )
    )


def compare_daily_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two daily revenue snapshots and label each date with its change type."""
    previous = before.withColumnsRenamed(
        {"gross_revenue": "previous_revenue", "bookings_count": "previous_count"}
    )
    same_revenue = col("gross_revenue") == col("previous_revenue")
    change_kind = (
        when(col("previous_count").isNull(), "inserted")
        .when(col("bookings_count").isNull(), "deleted")
        .when(
            same_revenue & (col("bookings_count") == col("previous_count")), "unchanged"
        )
        .otherwise("updated")
    )
    return after.join(previous, "date", "full").withColumn("change_kind", change_kind)


def distinct_customers_by_source(bookings: DataFrame) -> DataFrame:
    """Estimate distinct customers per sales channel by check-in month, year and overall.

    HyperLogLog sketches are built per month and merged for the longer periods.
    """
    periods = [
        label for grain, label in _period_labels(col("month")).items() if grain != "day"
    ]
    return (
        bookings.dropna(subset=["source", "customer_id", "checkin_date"])
        .groupBy("source", trunc("checkin_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            # Hash the ids first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn("period", explode(array(*periods)))
        .groupBy("source", "period")
        .agg(
            F.sum("rows").alias("booking_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_count"),
        )
    )


def hotel_monthly_scorecard(
    bookings: DataFrame,
    payments: DataFrame,
    hotels: DataFrame,
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Report revenue, cancellations, collections and overbooking per hotel and check-in month."""
    flagged_bookings = with_overbooked_flag(bookings).dropna(
        subset=["hotel_id", "checkin_date"]
    )
    monthly_metrics = (
        join_dimension(
            flagged_bookings,
            kpis.sum_payments_by_booking(payments),
            "booking_id",
            "left",
        )
        .groupBy("hotel_id", trunc("checkin_date", "month").alias("month_start"))
        .agg(
            count("*").alias("booking_rows"),
            count_if(kpis.is_cancelled()).alias("cancelled_rows"),
            money_sum("total_amount").alias("booked_value"),
            money_sum(when(kpis.is_confirmed(), col("total_amount"))).alias(
                "confirmed_revenue"
            ),
            money_sum("paid").alias("paid_value"),
            divide_or_zero(money_sum("paid"), money_sum("total_amount")).alias(
                "collection_rate"
            ),
            count_if("is_overbooked").alias("overbooked_rows"),
        )
    )
    hotel_details = keep_first(hotels, "hotel_id", order).select(
        "hotel_id", "hotel_name", "stars"
    )
    key_cols = monthly_metrics.columns[:2]
    metric_cols = monthly_metrics.columns[2:]
    return monthly_metrics.join(hotel_details, "hotel_id", "left").select(
        *key_cols, "hotel_name", "stars", *metric_cols
    )


def booking_payment_balance(
    bookings: DataFrame, payments: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Reconcile each booking against its non-declined payments, including refunds.

    Exact duplicate payments are counted once. Pass raw ``payments``: cleaning can make rows
    that differ only in an invalid currency look like duplicates.
    """
    payment_totals = (
        payments.filter(
            col("booking_id").isNotNull() & ~col("status").eqNullSafe("declined")
        )
        .select(*schemas.PAYMENTS)
        .distinct()
        .groupBy("booking_id")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("paid"),
            F.max("transaction_date").alias("last_payment_date"),
        )
    )
    paid = money_or_zero("paid")
    balance = (col("total_amount") - paid).cast(schemas.MONEY_TOTAL)
    balance_state = (
        when(balance.isNull(), "no_total")
        .when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(paid > 0, "part_paid")
        .otherwise("unpaid")
    )
    deduplicated_bookings = keep_first(
        bookings.dropna(subset="booking_id"), "booking_id", order
    )
    return deduplicated_bookings.join(payment_totals, "booking_id", "left").select(
        "booking_id",
        "hotel_id",
        "status",
        "total_amount",
        coalesce("payments", lit(0)).alias("payment_count"),
        paid.alias("paid_amount"),
        "last_payment_date",
        balance.alias("balance"),
        balance_state.alias("balance_state"),
    )


def explode_stay_dates(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per ``stay_date``, from check-in to check-out (exclusive)."""
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    nights = sequence(unix_date(checkin), unix_date(checkout) - 1)
    return (
        stays.filter(checkin < checkout)
        .withColumn("stay_date", explode(nights))
        .withColumn("stay_date", date_from_unix_date("stay_date"))
    )


def hotel_daily_occupancy(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count occupied and overbooked rooms per hotel and night, based on confirmed bookings.

    A booking is attributed to its room's hotel, regardless of its own ``hotel_id``.
    """
    rooms = rooms.select("room_id", "hotel_id").dropna()
    stays = filter_comparable_bookings(bookings.filter(kpis.is_confirmed())).select(
        *STAY
    )
    daily_occupancy = (
        explode_stay_dates(join_dimension(stays, rooms, "room_id"))
        .groupBy("hotel_id", "stay_date", "room_id")
        .agg((F.min("booking_id") != F.max("booking_id")).alias("is_overbooked"))
        .groupBy("hotel_id", "stay_date")
        .agg(
            count("*").alias("occupied_rooms"),
            count_if("is_overbooked").alias("overbooked_rooms"),
        )
    )
    room_counts = rooms.groupBy("hotel_id").agg(count("*").alias("room_count"))
    return daily_occupancy.join(room_counts, "hotel_id").select(
        "hotel_id",
        "stay_date",
        "room_count",
        "occupied_rooms",
        "overbooked_rooms",
        safe_divide(col("occupied_rooms"), col("room_count")).alias("occupancy_rate"),
    )


def hotel_monthly_yield(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Report nights sold, average daily rate and revenue per available night by hotel and month.

    Unlike daily revenue, this prorates the price of a confirmed stay across months by number of
    nights, and the allocations sum to the exact cent. A booking is attributed to its room's
    hotel. Bookings without a price count towards nights sold but not the average rate. Exact
    duplicate bookings are counted once.
    """
    confirmed_bookings = (
        bookings.filter(kpis.is_confirmed()).select(*schemas.BOOKINGS).distinct()
    )
    checkin = col("checkin_date")
    checkout = col("checkout_date")
    month = col("month_start")
    rooms = rooms.select("room_id", "hotel_id").dropna()

    def prorate_revenue_until(day: Column) -> Column:
        weighted_cents = (col("total_amount") * 100).cast("bigint") * datediff(
            day, checkin
        )
        return integer_divide(weighted_cents, datediff(checkout, checkin)) * Decimal(
            "0.01"
        )

    first_month = trunc(checkin, "month")
    last_month_offset = months_between(
        trunc(date_sub(checkout, 1), "month"), first_month
    )
    month_offsets = when(
        checkin < checkout, sequence(lit(0), last_month_offset.cast("int"))
    )
    start = greatest(checkin, month)
    end = least(checkout, add_months(month, 1))
    nights = datediff(end, start)
    monthly_metrics = (
        join_dimension(confirmed_bookings.drop("hotel_id"), rooms, "room_id")
        .withColumn("offset", explode(month_offsets))
        .withColumn("month_start", add_months(first_month, col("offset")))
        .groupBy("hotel_id", month)
        .agg(
            F.sum(nights).alias("sold_nights"),
            F.sum(when(col("total_amount").isNotNull(), nights)).alias("priced_nights"),
            money_sum(prorate_revenue_until(end) - prorate_revenue_until(start)).alias(
                "revenue"
            ),
        )
    )
    revenue = col("revenue")
    available_nights = col("count") * F.day(last_day(month))
    return monthly_metrics.join(rooms.groupBy("hotel_id").count(), "hotel_id").select(
        "hotel_id",
        month,
        available_nights.alias("available_nights"),
        "sold_nights",
        revenue,
        safe_divide(revenue, col("priced_nights")).alias("average_daily_rate"),
        safe_divide(revenue, available_nights).alias("revenue_per_available_night"),
    )


def top_customers_by_hotel(
    bookings: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """Return each hotel's ``top`` customers by revenue, breaking ties by customer id.

    Only customers with complete records are ranked. Spark applies the rank limit in every task
    before the shuffle, so even a large hotel shuffles at most ``top`` rows per task.
    """
    contacts = kpis.filter_complete_customers(customers).select(
        "customer_id", "email", "gdpr_optin"
    )
    revenue_window = Window.partitionBy("hotel_id").orderBy(
        desc("revenue_sum"), "customer_id"
    )
    return (
        join_dimension(
            kpis.aggregate_customer_spend(bookings, "hotel_id"), contacts, "customer_id"
        )
        .withColumn("customer_rank", row_number().over(revenue_window))
        .filter(col("customer_rank") <= top)
        .select(
            "hotel_id",
            "customer_rank",
            *contacts.columns,
            "bookings_count",
            "revenue_sum"
        )
    )
