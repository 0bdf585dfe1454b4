"""Backfills for the streaming jobs: each replays historical data and returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.plans.inputs import load_clean_tables, load_clean_table, train_rate_model
from innledger.pricing.rates import RateModel
from innledger.scratch import create_scratch_folder
from innledger.sources.exports import read_export, read_exports
from innledger.sources.lake import Lake
from innledger.streaming import ingest, kpis, scoring
from innledger.streaming.replay import replay_files, replay_tables


def _backfill_lake(
    spark: SparkSession, data_dir: str, stream: Callable, *tables: str
) -> Lake:
    """Replay the raw ``tables`` through ``stream`` into a temporary lake and return the lake."""
    lake = Lake.temporary(spark)
    replay_tables(read_exports(spark, data_dir, *tables), partial(stream, lake=lake))
    return lake


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they land and return loaded and quarantined record counts per file."""
    lake = Lake.temporary(spark)
    replay_files(
        read_export(spark, data_dir, "landing_files"),
        lambda landing, files_per_batch: ingest.bronze_stream(
            landing, lake, files_per_batch
        ),
    )
    return ingest.summarize_loaded_files(lake)


def stream_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the booking version history from cleaned, deduplicated change feed messages."""
    lake = _backfill_lake(
        spark, data_dir, ingest.booking_history_stream, "booking_changes"
    )
    return lake.live("silver", "booking_history").read()


def stream_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming payments that are orphaned or exceed the booking total."""
    booking_totals = ingest.materialize_booking_totals(
        load_clean_table(spark, data_dir, "bookings")
    )
    stream = partial(ingest.payment_flags_stream, totals=booking_totals)
    return (
        _backfill_lake(spark, data_dir, stream, "payments")
        .live("gold", "payment_alerts")
        .read()
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from the change feed, retracting superseded booking versions."""
    lake = _backfill_lake(spark, data_dir, kpis.daily_revenue_stream, "booking_changes")
    return lake.live("gold", "daily_revenue").latest()


def stream_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cancellation rates by sales channel, counting very late events separately."""
    lake = _backfill_lake(
        spark, data_dir, kpis.cancellation_rate_stream, "booking_changes"
    )
    return lake.live("gold", "weekly_cancellations").latest()


def stream_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each hotel's collection rate from the booking and payment streams."""
    lake = _backfill_lake(
        spark, data_dir, kpis.collection_rate_stream, "bookings", "payments"
    )
    return lake.live("gold", "collection_rate_by_hotel").latest()


def stream_overbooking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when an incoming booking conflicts with an earlier one."""
    lake = _backfill_lake(spark, data_dir, kpis.overbooking_stream, "bookings")
    return lake.live("gold", "overbooking_alerts").read()


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change feed messages on arrival with a saved price model."""
    model_dir = create_scratch_folder(spark, "model")
    train_rate_model(spark, data_dir).save(model_dir)
    dimensions = load_clean_tables(spark, data_dir, "rooms", "hotels")
    stream = partial(
        scoring.price_scoring_stream, model=RateModel.load(model_dir), **dimensions
    )
    lake = _backfill_lake(spark, data_dir, stream, "booking_changes")
    return lake.live("gold", "scored_bookings").read()
