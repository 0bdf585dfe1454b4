"""Streaming jobs that incrementally update Gold KPIs.

Late messages must never be dropped, so these jobs use no watermarks. Each batch of an aggregate
table is a full snapshot: read it with ``latest()``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from innledger.functions.arithmetic import money_or_zero, money_sum, divide_or_zero
from innledger.functions.calendar import get_date_bounds, week_start
from innledger.operators import cleaning, kpis, overbooking
from innledger.operators.keys import keep_last, join_dimension, union_all
from innledger.operators.overbooking import STAY
from innledger.schemas import VERSION_ORDER
from innledger.scratch import cached, materialize
from innledger.sources.lake import Lake
from innledger.streaming.job import StreamJob, deduplicate_messages
from innledger.streaming.state import KeyedHistory, added_up, running_totals

LATE_AFTER_HOURS = 72


def daily_revenue_stream(changes: DataFrame, lake: Lake) -> StreamJob:
    """Maintain live Gold ``daily_revenue`` from the latest version of each booking."""
    get_latest_versions = partial(keep_last, key="booking_id", order=VERSION_ORDER)
    version_history = KeyedHistory(
        lake, "revenue_versions", "booking_id", fold=get_latest_versions
    )
    gold_table = lake.live("gold", "daily_revenue")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = _revenue_deltas(
            version_history.record(get_latest_versions(batch_df), batch_id)
        )
        daily_totals_df = running_totals(gold_table, batch_id, deltas_df, ["date"])
        gold_table.write(daily_totals_df.filter(col("bookings_count") > 0), batch_id)

    messages_df = cleaning.clean_bookings(changes).select(
        "booking_id", *VERSION_ORDER, "checkin_date", "status", "total_amount"
    )
    return StreamJob(messages_df, lake.progress("daily_revenue"), process_batch)


def _revenue_deltas(versions_df: DataFrame) -> DataFrame:
    """Return daily deltas that retract each booking's previous version and add its latest."""

    def get_latest_signed_version(condition: Column, sign: int) -> Column:
        value_columns = versions_df.drop("booking_id", "is_new", *VERSION_ORDER).columns
        return F.max(
            when(
                condition,
                struct(*VERSION_ORDER, *value_columns, lit(sign).alias("sign")),
            )
        )

    signed_versions_df = (
        versions_df.groupBy("booking_id")
        .agg(
            array(
                get_latest_signed_version(~col("is_new"), -1),
                get_latest_signed_version(lit(True), 1),
            ).alias("both")
        )
        .select("booking_id", inline("both"))
    )
    return kpis.daily_revenue(signed_versions_df, "sign").select(
        "date",
        money_or_zero(col("sign") * col("gross_revenue")).alias("gross_revenue"),
        (col("sign") * col("bookings_count")).alias("bookings_count"),
    )


def cancellation_rate_stream(
    changes: DataFrame, lake: Lake, late_after_hours: int = LATE_AFTER_HOURS
) -> StreamJob:
    """Maintain live Gold ``weekly_cancellations``: cancellation messages by week and channel.

    Messages delayed by more than ``late_after_hours`` count only toward ``late_count``
    and are written to live Silver ``late_messages``.
    """
    gold_table = lake.live("gold", "weekly_cancellations")
    week = week_start(col("changed_at")).alias("week_start")
    deadline = col("changed_at") + make_dt_interval(hours=lit(late_after_hours))
    is_late = col("received_at") > deadline
    cancelled_pct = divide_or_zero(100 * col("cancelled_count"), col("message_count"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so the second write does not rerun the stateful deduplication.
        with cached(batch_df):
            lake.live("silver", "late_messages").write(
                batch_df.filter(is_late), batch_id
            )
            deltas_df = batch_df.groupBy(week, "source").agg(
                count_if(~is_late).alias("message_count"),
                count_if(~is_late & kpis.is_cancelled()).alias("cancelled_count"),
                count_if(is_late).alias("late_count"),
            )
            weekly_totals_df = running_totals(
                gold_table, batch_id, deltas_df, ["week_start", "source"]
            )
            gold_table.write(
                weekly_totals_df.withColumn("cancelled_pct", cancelled_pct), batch_id
            )

    messages_df = deduplicate_messages(changes.dropna(subset="source"))
    return StreamJob(messages_df, lake.progress("weekly_cancellations"), process_batch)


def collection_rate_stream(
    bookings: DataFrame, payments: DataFrame, lake: Lake
) -> StreamJob:
    """Maintain live Gold ``collection_rate_by_hotel`` from separate booking and payment streams.

    Both feed one ledger, aggregated by booking ID, which retains unmatched payments
    indefinitely. Ledger rows with a ``hotel_id`` represent bookings; the rest represent payments.
    """
    sum_by_booking = partial(added_up, keys=["booking_id", "hotel_id"])
    ledger = KeyedHistory(lake, "ledger", "booking_id", fold=sum_by_booking)
    gold_table = lake.live("gold", "collection_rate_by_hotel")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = _collection_deltas(
            ledger.record(sum_by_booking(batch_df), batch_id)
        )
        hotel_totals_df = running_totals(gold_table, batch_id, deltas_df, ["hotel_id"])
        gold_table.write(kpis.with_collection_rate(hotel_totals_df), batch_id)

    clean_bookings_df = cleaning.clean_bookings(bookings).dropna(subset="hotel_id")
    entries_df = union_all(
        [clean_bookings_df, payments.dropna(subset="booking_id")]
    ).select(
        "booking_id",
        "hotel_id",
        lit(1).cast("bigint").alias("rows"),
        money_or_zero(coalesce("total_amount", "amount")).alias("amount"),
    )
    return StreamJob(entries_df, lake.progress("collection_rate"), process_batch)


def _collection_deltas(ledger_df: DataFrame) -> DataFrame:
    """Return the booking and payment deltas per hotel.

    New bookings add their value and all payments to date; existing ones add only new payments.
    """
    is_new, amount = col("is_new"), col("amount")
    payment_totals_df = (
        ledger_df.filter(col("hotel_id").isNull())
        .groupBy("booking_id")
        .agg(
            money_sum(amount).alias("ever"),
            money_sum(when(is_new, amount)).alias("newly"),
        )
    )
    payment_delta = col("rows") * when(is_new, col("ever")).otherwise(col("newly"))
    return (
        join_dimension(
            ledger_df.dropna(subset="hotel_id"), payment_totals_df, "booking_id", "left"
        )
        .groupBy("hotel_id")
        .agg(
            money_sum(when(is_new, amount)).alias("total_bookings_value"),
            money_sum(payment_delta).alias("total_payments_value"),
        )
    )


def overbooking_stream(bookings: DataFrame, lake: Lake) -> StreamJob:
    """Append to live Gold ``overbooking_alerts`` when the second of two overlapping stays arrives.

    Stays that ended before a batch's earliest check-in cannot overlap it. Snapshots are sorted
    by check-out, so Parquet statistics let the scan skip nearly all of them. Of the remaining
    stays, only those sharing days with another are materialized for pair matching.
    """
    stay_history = KeyedHistory(
        lake,
        "stays",
        "room_id",
        lambda df: df.orderBy("checkout_date"),
        keeps_order=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        room_stays_df = stay_history.record(batch_df, batch_id)
        earliest_checkin, _ = get_date_bounds(
            room_stays_df.filter("is_new"), "checkin_date"
        )
        may_overlap = col("checkout_date") >= earliest_checkin
        candidates_df = materialize(
            overbooking.find_overlap_candidate_rows(room_stays_df.filter(may_overlap))
        )
        lake.live("gold", "overbooking_alerts").write(
            overbooking.find_new_alerts(candidates_df), batch_id
        )

    stays_df = overbooking.filter_comparable_bookings(
        cleaning.clean_bookings(bookings)
    ).select(*STAY, "line_no")
    return StreamJob(stays_df, lake.progress("overbooking_alerts"), process_batch)
