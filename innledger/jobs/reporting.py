"""Publish data quality and management reports for a refreshed lake."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import col

from innledger import schemas
from innledger.jobs.silver import read_bronze
from innledger.operators import identity, overbooking, profiling, quality, reports
from innledger.operators.cleaning import (
    DEFAULT_SOURCE_FORMAT,
    SourceFormat,
    apply_types,
)
from innledger.schemas import LANDING_ORDER
from innledger.sources.lake import Lake


class DataQualityError(ValueError):
    """Raised when too many source rows violate a cleaning rule."""


def publish_quality_reports(
    lake: Lake,
    order: Sequence[str] = LANDING_ORDER,
    source_format: SourceFormat = DEFAULT_SOURCE_FORMAT,
) -> None:
    """Run data quality checks on Bronze and Silver and overwrite the ``quality`` layer tables."""
    bronze = read_bronze(lake, order, source_format)
    silver = lake.read("silver", *schemas.TABLES)
    checks = {
        "quality_rule_report": partial(quality.rule_report, bronze, order),
        "primary_key_check": partial(quality.primary_key_check, bronze),
        "foreign_key_check": partial(quality.foreign_key_check, silver),
        "gold_coverage_report": partial(
            quality.kpi_coverage, silver["bookings"], silver["customers"]
        ),
    }
    lake.publish("quality", checks)


def enforce_quality_threshold(lake: Lake, max_failed_pct: float) -> None:
    """Raise ``DataQualityError`` if any rule in the published report exceeds ``max_failed_pct``."""
    report_df = lake.table("quality", "quality_rule_report").read()
    if breaches := report_df.filter(col("failed_pct") > max_failed_pct).collect():
        details = sorted(
            f"{row.table_name}.{row.rule} ({row.failed_pct:.1f}%)" for row in breaches
        )
        raise DataQualityError(
            f"More than {max_failed_pct}% of the rows break {', '.join(details)}"
        )


def publish_management_reports(
    lake: Lake,
    order: Sequence[str] = LANDING_ORDER,
    source_format: SourceFormat = DEFAULT_SOURCE_FORMAT,
) -> None:
    """Overwrite the Gold reports that supplement the five KPIs.

    The payment balance and identity reports read Bronze, as they need values that cleaning drops.
    """
    hotels_df, rooms_df, customers_df, bookings_df, payments_df = lake.read(
        "silver", *schemas.TABLES
    ).values()
    bronze = read_bronze(lake, order, source_format)
    raw_payments_df = apply_types(bronze["payments"], schemas.PAYMENTS)
    report_builders = {
        "revenue_rollup": partial(reports.revenue_rollup, bookings_df),
        "hotel_monthly_scorecard": partial(
            reports.hotel_monthly_scorecard, bookings_df, payments_df, hotels_df, order
        ),
        "hotel_monthly_yield": partial(
            reports.hotel_monthly_yield, bookings_df, rooms_df
        ),
        "hotel_daily_occupancy": partial(
            reports.hotel_daily_occupancy, bookings_df, rooms_df
        ),
        "booking_payment_balance": partial(
            reports.booking_payment_balance, bookings_df, raw_payments_df, order
        ),
        "top_customers_by_hotel": partial(
            reports.top_customers_by_hotel, bookings_df, customers_df
        ),
        "customer_identity_groups": partial(
            identity.identity_groups, bronze["customers"], bookings_df
        ),
        "overbooking_clusters": partial(overbooking.overbooking_clusters, bookings_df),
        "approx_distinct_customers": partial(
            reports.distinct_customers_by_source, bookings_df
        ),
        "approx_hotel_price_quartiles": partial(
            profiling.nightly_price_quartiles, bookings_df
        ),
    }
    lake.publish("gold", report_builders)
