"""Queries for the five Silver tables and their data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from innledger import schemas
from innledger.jobs import silver
from innledger.operators import quality
from innledger.plans.inputs import load_clean_tables, load_clean_table
from innledger.sources.exports import (
    read_with_inferred_schema,
    read_export,
    read_exports,
)
from innledger.sources.lake import Lake


def clean_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotels, excluding those with the placeholder country code."""
    return load_clean_table(spark, data_dir, "hotels")


def clean_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rooms, keeping the first record per ID."""
    return load_clean_table(spark, data_dir, "rooms")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, keeping the first record per ID, and set blank emails to null."""
    return load_clean_table(spark, data_dir, "customers")


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, fix swapped stay dates, and null out negative totals and invalid currencies."""
    return load_clean_table(spark, data_dir, "bookings")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payments, flagging those that have no booking total or exceed it."""
    return load_clean_tables(spark, data_dir, "payments", "bookings")["payments"]


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw export's row count, column count, and missing or extra columns."""
    raw_tables = {
        table: read_with_inferred_schema(spark, data_dir, table)
        for table in schemas.TABLES
    }
    return quality.load_audit(raw_tables)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each data quality rule."""
    return quality.rule_report(read_exports(spark, data_dir, *schemas.TABLES))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null export keys, distinguishing exact duplicates from conflicts."""
    return quality.primary_key_check(read_exports(spark, data_dir, *schemas.TABLES))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the Silver tables."""
    return quality.foreign_key_check(
        load_clean_tables(spark, data_dir, *schemas.TABLES)
    )


def bookings_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of every booking value changed by cleaning."""
    bookings = read_export(spark, data_dir, "bookings")
    return silver.log_repairs(
        bookings, Lake.temporary(spark), schemas.EXPORT_ORDER
    ).read()


def gold_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of bookings excluded from each KPI, by reason."""
    return quality.kpi_coverage(
        **load_clean_tables(spark, data_dir, "bookings", "customers")
    )
