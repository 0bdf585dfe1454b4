"""Queries for the five Gold KPIs and the management reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from innledger.jobs.gold import get_kpi_sort_order
from innledger.operators import identity, kpis, overbooking, reports
from innledger.plans.inputs import load_clean_tables, load_clean_table
from innledger.sources.exports import read_export


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed revenue and booking counts per check-in date, sorted by date."""
    revenue_df = kpis.daily_revenue(load_clean_table(spark, data_dir, "bookings"))
    return revenue_df.orderBy(*get_kpi_sort_order("daily_revenue"))


def cancellation_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking cancellation rate per sales channel."""
    return kpis.cancellation_rate_by_source(
        load_clean_table(spark, data_dir, "bookings")
    )


def collection_rate_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of payments to booked value per hotel."""
    payments = read_export(spark, data_dir, "payments")
    return kpis.collection_rate_by_hotel(
        load_clean_table(spark, data_dir, "bookings"), payments
    )


def overbooking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of bookings with overlapping stays in the same room."""
    return overbooking.overbooking_alerts(load_clean_table(spark, data_dir, "bookings"))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking count, revenue and average ticket per customer, highest value first."""
    customer_value_df = kpis.customer_value(
        **load_clean_tables(spark, data_dir, "bookings", "customers")
    )
    return customer_value_df.orderBy(*get_kpi_sort_order("customer_value"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up confirmed revenue per currency by day, month, year and overall."""
    return reports.revenue_rollup(load_clean_table(spark, data_dir, "bookings"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per sales channel by month, year and overall."""
    return reports.distinct_customers_by_source(
        load_clean_table(spark, data_dir, "bookings")
    )


def hotel_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cancellation, collection and overbooking metrics per hotel and month."""
    tables = load_clean_tables(spark, data_dir, "bookings", "hotels")
    payments = read_export(spark, data_dir, "payments")
    return reports.hotel_monthly_scorecard(payments=payments, **tables)


def booking_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's outstanding or overpaid balance after payments."""
    payments = read_export(spark, data_dir, "payments")
    return reports.booking_payment_balance(
        load_clean_table(spark, data_dir, "bookings"), payments
    )


def hotel_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied and overbooked rooms per hotel and night."""
    return reports.hotel_daily_occupancy(
        **load_clean_tables(spark, data_dir, "bookings", "rooms")
    )


def hotel_monthly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily rate and RevPAR per hotel and month, prorating stays by night."""
    return reports.hotel_monthly_yield(
        **load_clean_tables(spark, data_dir, "bookings", "rooms")
    )


def top_customers_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's top ten customers by revenue."""
    return reports.top_customers_by_hotel(
        **load_clean_tables(spark, data_dir, "bookings", "customers")
    )


def overbooking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping bookings into connected components so staff can resolve them together."""
    return overbooking.overbooking_clusters(
        load_clean_table(spark, data_dir, "bookings")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by shared emails and sum the revenue of each group."""
    customers = read_export(spark, data_dir, "customers")
    return identity.identity_groups(
        customers, load_clean_table(spark, data_dir, "bookings")
    )
