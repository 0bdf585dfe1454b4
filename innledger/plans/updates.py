"""Run the incremental jobs against tables seeded with the output of a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from innledger import schemas
from innledger.jobs import incremental
from innledger.operators import cleaning, kpis, reports
from innledger.plans.inputs import (
    RUN_TIME,
    load_clean_tables,
    create_scratch_lake,
    create_landing_folder,
)
from innledger.scratch import materialize
from innledger.sources.exports import read_export
from innledger.sources.feeds import build_batch_filters

MERGE_BATCHES = 3


def bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into Silver bookings in batches and return the updated table."""
    lake = create_scratch_lake(
        spark, "silver", load_clean_tables(spark, data_dir, "bookings")
    )
    changes = read_export(spark, data_dir, "booking_changes")
    for batch_filter in build_batch_filters(changes, "booking_changes", MERGE_BATCHES):
        incremental.merge_booking_changes(lake, changes.filter(batch_filter))
    return (
        lake.silver("bookings").read().select("line_no", "change_id", *schemas.BOOKINGS)
    )


def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored daily revenue before and after applying the booking change feed."""
    lake = create_scratch_lake(
        spark, "silver", load_clean_tables(spark, data_dir, "bookings")
    )
    lake.gold("daily_revenue").replace(
        kpis.daily_revenue(lake.silver("bookings").read())
    )
    previous_revenue = lake.gold("daily_revenue").read()
    latest_versions = cleaning.get_latest_versions(
        read_export(spark, data_dir, "booking_changes")
    )
    incremental.update_daily_revenue(lake, materialize(latest_versions))
    return reports.compare_daily_revenue(
        previous_revenue, lake.gold("daily_revenue").read()
    )


def payment_flags_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payments whose flags change after applying the booking change feed."""
    payments = load_clean_tables(spark, data_dir, "payments", "bookings")["payments"]
    lake = create_scratch_lake(spark, "silver", {"payments": payments})
    latest_versions = cleaning.get_latest_versions(
        read_export(spark, data_dir, "booking_changes")
    )
    return incremental.update_payment_flags(lake, materialize(latest_versions))


def customers_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver customers after an incremental load, with each new row's source file."""
    lake = create_scratch_lake(
        spark, "silver", load_clean_tables(spark, data_dir, "customers")
    )
    incremental.load_new_customers(
        create_landing_folder(spark, data_dir), lake, RUN_TIME
    )
    customers = lake.silver("customers").read()
    return customers.select(*schemas.CUSTOMERS, col("_file_path").alias("file_path"))
