"""Streaming ingestion of files, messages and payments into Bronze and Silver."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size

from innledger.functions.rows import create_small_dataframe
from innledger.jobs import bronze
from innledger.operators import cleaning, records
from innledger.operators.keys import union_all
from innledger.schemas import EXPORT_ORDER
from innledger.scratch import materialize
from innledger.session import session_defaults
from innledger.sources import clustered
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder
from innledger.streaming.job import StreamJob, deduplicate_messages


def bronze_stream(
    landing: LandingFolder,
    lake: Lake,
    files_per_batch: int = 10_000,
    clock: Callable[[], datetime] = bronze.utc_now,
) -> StreamJob:
    """Ingest each CSV file once into its live Bronze table, quarantining overlong records."""
    landing = replace(landing, mirror=lake.progress("bronze_mirror"))

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        bronze.load(
            landing.chunks_of(files_df, bare=True),
            clock(),
            store=lambda table_name, df: lake.live("bronze", table_name).write(
                df, batch_id
            ),
            set_aside=lambda df: lake.live("quarantine", "landing").write(df, batch_id),
        )

    # By default Spark runs one listing task per file in a batch and reads 32 files per task.
    listing_parallelism = 2 * lake.spark.sparkContext.defaultParallelism
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "32k",
    }
    with session_defaults(lake.spark, small_files_conf):
        files_df = landing.file_stream(maxFilesPerTrigger=files_per_batch)
    return StreamJob(
        files_df,
        lake.progress("bronze"),
        process_batch,
        landing.reveal_hidden,
        small_files_conf,
    )


def summarize_loaded_files(lake: Lake) -> DataFrame:
    """Count loaded rows, quarantined rows and non-null values per file.

    Only files from which ``bronze_stream`` ingested records are included.
    """
    metric_columns = ("loaded_rows", "quarantined_rows", "filled_count")
    schema_ddl = ", ".join(
        ["file_path string", *(f"{name} bigint" for name in metric_columns)]
    )
    dfs = [create_small_dataframe(lake.spark, [], schema_ddl)]
    for table in lake.live_tables("bronze"):
        bronze_df = table.read()
        non_null_count = size(
            array_compact(array(*records.get_header_mapping(bronze_df).values()))
        )
        loaded_df = bronze_df.select("_file_path", lit(1), lit(0), non_null_count)
        dfs.append(loaded_df.toDF("file_path", *metric_columns))
    for table in lake.live_tables("quarantine"):
        quarantined_df = table.read().select("file_path", lit(0), lit(1), lit(0))
        dfs.append(quarantined_df.toDF("file_path", *metric_columns))
    return (
        union_all(dfs)
        .groupBy("file_path")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .withColumn("table_name", records.table_name_from_path(col("file_path")))
        .select("file_path", "table_name", *metric_columns)
    )


def booking_history_stream(changes: DataFrame, lake: Lake) -> StreamJob:
    """Append deduplicated, cleaned change messages to live Silver ``booking_history``."""
    messages_df = cleaning.clean_bookings(deduplicate_messages(changes))
    history_table = lake.live("silver", "booking_history")
    return StreamJob(messages_df, lake.progress("booking_history"), history_table.write)


def payment_flags_stream(
    payments: DataFrame, totals: DataFrame, lake: Lake
) -> StreamJob:
    """Append payments to live Silver ``payments``, and flagged ones to Gold ``payment_alerts``.

    ``totals`` comes from ``materialize_booking_totals``. Each batch scans only the buckets
    that can contain its booking IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_totals_df = totals.filter(
            clustered.build_bucket_filter(batch_df, "booking_id")
        )
        flagged_df = cleaning.flag_payments(batch_df, pruned_totals_df)
        stored_df = lake.live("silver", "payments").write(flagged_df, batch_id)
        alerts_df = stored_df.filter(col("dq_orphan") | col("dq_over_amount"))
        lake.live("gold", "payment_alerts").write(alerts_df, batch_id)

    return StreamJob(payments, lake.progress("payment_flags"), process_batch)


def materialize_booking_totals(
    bookings_df: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Materialize the totals of cleaned bookings to avoid recomputing them for every batch."""
    totals_df = clustered.cluster_by_key(
        cleaning.get_booking_totals(bookings_df, order), "booking_id"
    )
    return materialize(totals_df, options=clustered.WRITE_OPTIONS)
