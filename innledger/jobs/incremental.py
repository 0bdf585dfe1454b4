"""Incremental table updates between full refreshes. Every job is idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from innledger import schemas
from innledger.jobs import bronze
from innledger.operators import cleaning, kpis, records
from innledger.operators.keys import keep_last, join_dimension, union_all
from innledger.schemas import LANDING_ORDER, VERSION_ORDER
from innledger.scratch import materialize
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder

_REVENUE_COLUMNS = ("booking_id", "checkin_date", "status", "total_amount")


def resolve_booking_versions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest cleaned version of each booking in ``changes``.

    The latest change event is used unless a newer one is already merged into ``bookings``. A
    change event always takes precedence over a row from a batch export.
    """
    versions = cleaning.clean_bookings(changes).select(
        *schemas.BOOKINGS, *VERSION_ORDER
    )
    if "change_id" in bookings.columns:
        changed_ids = changes.select("booking_id").distinct()
        existing_versions = bookings.dropna(subset="change_id").join(
            changed_ids, "booking_id"
        )
        versions = versions.unionByName(existing_versions.select(*versions.columns))
    return keep_last(versions, "booking_id", VERSION_ORDER)


def merge_booking_changes(lake: Lake, changes: DataFrame) -> None:
    """Upsert a batch from the reservation feed into the Silver bookings."""
    table = lake.silver("bookings")
    table.upsert(resolve_booking_versions(table.read(), changes), "booking_id")


def update_daily_revenue(lake: Lake, versions: DataFrame) -> None:
    """Recompute Gold daily revenue for the dates affected by the new booking ``versions``.

    Dates are recomputed rather than adjusted by a delta, so a rerun cannot double count. Reads of
    the Silver bookings are mostly limited to the changed ones and those on the affected dates.
    """
    table = lake.silver("bookings")
    changed_ids = versions.select("booking_id")
    old_and_new = union_all(
        [table.rows_with(changed_ids, "booking_id", _REVENUE_COLUMNS), versions]
    )
    affected_dates = materialize(kpis.daily_revenue(old_and_new).select("date"))
    bookings_on_dates = table.rows_with(
        affected_dates.toDF("checkin_date"), "checkin_date", _REVENUE_COLUMNS
    )
    current_bookings = union_all(
        [
            join_dimension(bookings_on_dates, changed_ids, "booking_id", "left_anti"),
            versions,
        ]
    )
    lake.gold("daily_revenue").upsert(
        kpis.daily_revenue(current_bookings), "date", delete=affected_dates
    )


def update_payment_flags(lake: Lake, versions: DataFrame) -> DataFrame:
    """Recompute Silver payment flags for changed bookings; return payments whose flags changed."""
    table = lake.silver("payments")
    payments = table.rows_with(versions, "booking_id", table.read().columns)
    totals = versions.select("booking_id", col("total_amount").alias("booking_total"))
    updated_payments = materialize(
        join_dimension(payments, totals, "booking_id")
        .withColumnsRenamed(
            {"dq_orphan": "was_orphan", "dq_over_amount": "was_over_amount"}
        )
        .withColumns(cleaning.payment_flags())
    )
    table.upsert(updated_payments.select(*payments.columns), "booking_id")

    old_flags = ("was_orphan", "was_over_amount")
    new_flags = schemas.PAYMENT_FLAGS
    return updated_payments.filter(array(*old_flags) != array(*new_flags)).select(
        "payment_id", "booking_id", "amount", "booking_total", *old_flags, *new_flags
    )


def apply_booking_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to bookings, daily revenue and payment flags.

    Bookings are upserted last so that a rerun after a failure can still find the dates of the old
    versions. Returns the payments whose flags changed.
    """
    table = lake.silver("bookings")
    versions = materialize(resolve_booking_versions(table.read(), changes))
    update_daily_revenue(lake, versions)
    flag_changes = update_payment_flags(lake, versions)
    table.upsert(versions, "booking_id")
    return flag_changes


def load_new_customers(landing: LandingFolder, lake: Lake, run_time: datetime) -> None:
    """Insert each new customer's first landed record into Silver. Existing rows are unchanged."""
    table = lake.silver("customers")
    raw_customers = records.to_string_table(
        bronze.screen(landing, lake, "customers"), schemas.CUSTOMERS
    )
    candidates = cleaning.clean_customers(
        bronze.stamped(raw_customers, run_time), LANDING_ORDER
    )
    existing_ids = table.read().select(col("customer_id").alias("known_id"))
    join_condition = col("customer_id").eqNullSafe(col("known_id"))
    table.upsert(
        candidates.join(existing_ids, join_condition, "left_anti"), "customer_id"
    )
