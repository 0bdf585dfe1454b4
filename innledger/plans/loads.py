"""Queries that run the Bronze, Silver and Gold jobs and report on their output."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from innledger import schemas
from innledger.jobs import bronze, gold, lineage, refresh, silver, summaries
from innledger.jobs.journal import RunStoppedError
from innledger.operators import chunks, cleaning, records
from innledger.plans.inputs import (
    RUN_TIME,
    load_clean_tables,
    create_scratch_lake,
    create_landing_folder,
)
from innledger.schemas import EXPORT_ORDER
from innledger.scratch import create_scratch_folder
from innledger.sources.exports import read_export, read_exports
from innledger.sources.lake import Lake
from innledger.sources.landing import deliver_exports


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's ingestion eligibility, record count and header mismatches."""
    files = read_export(spark, data_dir, "landing_files")
    files = files.withColumn(
        "table_name", records.table_name_from_path(col("file_path"))
    )
    return records.audit_files(
        files, chunks.chunks_of_files(files.dropna(subset="table_name"))
    )


def landing_bookings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the booking landing files into typed rows, counting unparseable values per row."""
    raw_bookings = bronze.screen(
        create_landing_folder(spark, data_dir), Lake.temporary(spark), "bookings"
    )
    return records.parse_typed_records(raw_bookings, schemas.BOOKINGS)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing CSV files into Bronze and summarize each table's columns."""
    lake = Lake.temporary(spark)
    ingested_tables = bronze.ingest(
        create_landing_folder(spark, data_dir), lake, RUN_TIME
    )
    return summaries.summarize_bronze(lake, ingested_tables, RUN_TIME)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to Bronze, refresh Silver, and report null and flag counts per column."""
    exports = read_exports(spark, data_dir, *schemas.TABLES)
    bronze_tables = {
        table: bronze.stamped(df, RUN_TIME) for table, df in exports.items()
    }
    lake = create_scratch_lake(spark, "bronze", bronze_tables)
    silver.refresh(lake, EXPORT_ORDER)
    return summaries.summarize_silver(lake)


def silver_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw customers as CSV, overwrite them with the cleaned rows, and read them back."""
    customers = read_export(spark, data_dir, "customers")
    csv_table = Lake.temporary(spark, "csv").silver("customers")
    csv_table.replace(customers)
    csv_table.replace(cleaning.clean_customers(customers))
    return csv_table.read()


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPIs from stored Silver tables and report row counts and key metrics."""
    lake = create_scratch_lake(
        spark, "silver", load_clean_tables(spark, data_dir, *gold.SILVER_INPUTS)
    )
    return summaries.summarize_gold(lake, gold.publish(lake))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five exports as CSV, refresh all three layers, and report control totals."""
    exports = read_exports(spark, data_dir, *schemas.TABLES)
    landing = deliver_exports(exports, create_scratch_folder(spark, "landing"))
    lake = Lake.temporary(spark)
    kpi_row_counts = refresh.full_refresh(landing, lake, RUN_TIME, order=EXPORT_ORDER)
    return summaries.compute_control_totals(lake, kpi_row_counts)


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: interrupt a refresh during Silver, resume it, and report control totals."""
    landing = create_landing_folder(spark, data_dir)
    lake = Lake.temporary(spark)
    with suppress(RunStoppedError):
        refresh.full_refresh(
            landing,
            lake,
            RUN_TIME,
            should_stop=lambda stage: stage == "silver.payments",
        )
    return summaries.compute_control_totals(
        lake, refresh.full_refresh(landing, lake, bronze.utc_now())
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into Bronze and Silver, and report record-level lineage."""
    landing = create_landing_folder(spark, data_dir)
    lake = Lake.temporary(spark)
    bronze.ingest(landing, lake, RUN_TIME, required=schemas.TABLES)
    silver.refresh(lake)
    return lineage.publish_lineage(landing, lake).read()
