"""Subcommand handlers. A handler with results to display returns them as a DataFrame."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from innledger import schemas
from innledger.functions.rows import create_small_dataframe
from innledger.jobs import (
    bronze,
    gold,
    incremental,
    lineage,
    price_model,
    refresh,
    reporting,
    silver,
    summaries,
)
from innledger.jobs.journal import exclusive_lease
from innledger.operators import features, records
from innledger.operators.cleaning import SourceFormat
from innledger.plans.catalog import named_queries
from innledger.pricing import experiments
from innledger.pricing.demand import Horizon
from innledger.pricing.forest import ForestSettings, importance_ranking
from innledger.pricing.registry import ModelRegistry
from innledger.sources.feeds import read_feed
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder
from innledger.storage import Location
from innledger.streaming import ingest, scoring
from innledger.streaming import kpis as live_kpis
from innledger.streaming.job import StreamJob

STREAMS = (
    "bronze",
    "booking-history",
    "payment-flags",
    "daily-revenue",
    "cancellation-rate",
    "collection-rate",
    "overbooking",
    "price-scoring",
)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.at(spark, args.lake, args.format)


def _get_landing_folder(spark: SparkSession, args: Namespace) -> LandingFolder:
    return LandingFolder(Location(spark, args.landing), args.tables_are_folders)


def _spelling(args: Namespace) -> SourceFormat:
    return SourceFormat(args.null_words, args.date_format)


def _get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        trees=args.trees,
        max_depth=args.max_depth,
        min_leaf_rows=args.min_leaf_rows,
        seed=args.seed,
        partitions=args.partitions,
        log_target=args.log_target,
        numeric=tuple(args.numeric),
        categorical=tuple(args.categorical),
    )


def _get_model_registry(lake: Lake) -> ModelRegistry:
    return ModelRegistry(lake.models("price"))


def _read_star_tables(lake: Lake) -> dict[str, DataFrame]:
    return lake.read("silver", *features.STAR_TABLES)


def audit_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the landed files without loading them."""
    landing = _get_landing_folder(spark, args)
    return records.audit_files(landing.listing(), landing.chunks())


def load_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the landed CSV files into Bronze."""
    lake = _get_lake(spark, args)
    run_time = args.run_time or bronze.utc_now()
    with exclusive_lease(lake.leases):
        ingest_result = bronze.ingest(_get_landing_folder(spark, args), lake, run_time)
    return summaries.summarize_bronze(lake, ingest_result, run_time)


def refresh_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean Bronze into Silver and log the repairs to bookings."""
    lake = _get_lake(spark, args)
    source_format = _spelling(args)
    with exclusive_lease(lake.leases):
        silver.refresh(lake, args.order, source_format)
        bookings = silver.read_bronze(lake, args.order, source_format)["bookings"]
        silver.log_repairs(bookings, lake, args.order)
    return summaries.summarize_silver(lake)


def publish_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the five KPIs from Silver."""
    lake = _get_lake(spark, args)
    with exclusive_lease(lake.leases):
        return summaries.summarize_gold(
            lake, gold.publish(lake, skip_empty=not args.write_empty)
        )


def refresh_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Bronze, Silver and Gold in order, or resume an unfinished run."""
    lake = _get_lake(spark, args)
    kpi_row_counts = refresh.full_refresh(
        _get_landing_folder(spark, args),
        lake,
        args.run_time or bronze.utc_now(),
        order=args.order,
        spelling=_spelling(args),
        resume=not args.start_over,
    )
    return summaries.compute_control_totals(lake, kpi_row_counts)


def trace_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the lineage of every landed record, or report the files that fail reconciliation."""
    table = lineage.publish_lineage(
        _get_landing_folder(spark, args), _get_lake(spark, args)
    )
    return table.read().groupBy("table_name", "outcome").count()


def check_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the data quality reports, and optionally fail if too many rows violate a rule."""
    lake = _get_lake(spark, args)
    reporting.publish_quality_reports(lake, args.order, _spelling(args))
    reporting.enforce_quality_threshold(lake, args.max_failed_pct)
    return lake.table("quality", "quality_rule_report").read()


def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Write scorecards, occupancy, balances and the other management reports to Gold."""
    reporting.publish_management_reports(
        _get_lake(spark, args), args.order, _spelling(args)
    )


def merge_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a batch of booking changes to bookings, payment flags and daily revenue."""
    lake = _get_lake(spark, args)
    schema = schemas.to_ddl(schemas.RAW_TABLES["booking_changes"])
    changes = spark.read.schema(schema).parquet(args.changes)
    with exclusive_lease(lake.leases):
        return incremental.apply_booking_changes(lake, changes)


def add_customers(spark: SparkSession, args: Namespace) -> None:
    """Add newly landed customers to Silver."""
    lake = _get_lake(spark, args)
    run_time = args.run_time or bronze.utc_now()
    with exclusive_lease(lake.leases):
        incremental.load_new_customers(_get_landing_folder(spark, args), lake, run_time)


def profile_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the price model's training data and write the results to Gold."""
    lake = _get_lake(spark, args)
    price_model.publish_profiles(
        features.get_training_rows(_read_star_tables(lake)), lake
    )
    return lake.gold("target_profile").read()


def train_forest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the random forest price model on Silver and publish it."""
    lake = _get_lake(spark, args)
    return price_model.train(
        _read_star_tables(lake), _get_model_registry(lake), _get_forest_settings(args)
    )


def tune_forest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate at 1/3, 2/3 and the full maximum depth, and publish the best model."""
    lake = _get_lake(spark, args)
    settings = _get_forest_settings(args)
    training_df = features.get_training_rows(_read_star_tables(lake), settings.columns)
    depths = sorted({settings.max_depth * thirds // 3 for thirds in (1, 2, 3)})
    return experiments.tune_depth(
        training_df, _get_model_registry(lake), depths, base=settings
    )


def compare_forests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test whether a log-transformed target or a hotel country feature improves the model."""
    settings = _get_forest_settings(args)
    tables = _read_star_tables(_get_lake(spark, args))
    training_df = features.get_training_rows(
        tables, (*settings.columns, "hotel_country")
    )
    return experiments.compare_variants(training_df, settings)


def predict_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the published model's predictions, feature importances and diagnostics to Gold."""
    lake = _get_lake(spark, args)
    model = _get_model_registry(lake).load()
    lake.gold("price_feature_importance").replace(
        importance_ranking(spark, model.importances())
    )
    predictions = price_model.publish_predictions(model, _read_star_tables(lake), lake)
    return price_model.publish_diagnostics(predictions, lake)


def quote_prices(spark: SparkSession, args: Namespace) -> None:
    """Write price anomalies, the rate card, the demand forecast and nightly prices to Gold."""
    lake = _get_lake(spark, args)
    schema = schemas.to_ddl(schemas.PRICE_OFFERS)
    tables = _read_star_tables(lake)
    horizon = Horizon(args.as_of or bronze.utc_now().date(), args.nights)
    if args.experiments:
        offers = spark.read.schema(schema).parquet(args.experiments)
    else:
        offers = create_small_dataframe(spark, [], schema)
    price_model.publish_pricing(tables, lake, args.order)
    price_model.publish_recommendations(tables, offers, lake, horizon, args.order)


def export_forest(spark: SparkSession, args: Namespace) -> None:
    """Export the published model as a single MLlib pipeline and print its location."""
    lake = _get_lake(spark, args)
    print(
        price_model.export(
            _get_model_registry(lake).load(), lake.models("price_pipeline")
        )
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    lake = _get_lake(spark, args)
    source = Location(spark, args.source)

    def read_stream(table: str) -> DataFrame:
        return read_feed(source / table, table)

    match args.stream:
        case "bronze":
            return ingest.bronze_stream(LandingFolder(source), lake)
        case "booking-history":
            return ingest.booking_history_stream(read_stream("booking_changes"), lake)
        case "payment-flags":
            totals = ingest.materialize_booking_totals(
                lake.silver("bookings").read(), args.order
            )
            return ingest.payment_flags_stream(read_stream("payments"), totals, lake)
        case "daily-revenue":
            return live_kpis.daily_revenue_stream(read_stream("booking_changes"), lake)
        case "cancellation-rate":
            return live_kpis.cancellation_rate_stream(
                read_stream("booking_changes"), lake
            )
        case "collection-rate":
            return live_kpis.collection_rate_stream(
                read_stream("bookings"), read_stream("payments"), lake
            )
        case "overbooking":
            return live_kpis.overbooking_stream(read_stream("bookings"), lake)
        case _:
            rooms, hotels = lake.read("silver", "rooms", "hotels").values()
            return scoring.price_scoring_stream(
                read_stream("booking_changes"),
                _get_model_registry(lake).load(),
                rooms,
                hotels,
                lake,
                args.order,
            )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_job(spark, args).start(**trigger).awaitTermination()


def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__}")


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of raw tables."""
    return named_queries()[args.query](spark, args.data)
