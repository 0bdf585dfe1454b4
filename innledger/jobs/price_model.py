"""Train and publish the price model, and build the Gold tables derived from it."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innledger.operators import features, profiling
from innledger.operators.features import TARGET, filter_by_split
from innledger.operators.keys import keep_first, repartition_for_compute, union_all
from innledger.pricing import anomalies, demand, evaluation, quotes
from innledger.pricing.demand import Horizon
from innledger.pricing.evaluation import (
    PREDICTION,
    RESIDUAL,
    PriceModel,
    with_residuals,
)
from innledger.pricing.export import save_as_pipeline
from innledger.pricing.forest import ForestSettings, PriceForest
from innledger.pricing.rates import RateModel
from innledger.pricing.registry import ModelRegistry
from innledger.scratch import materialize
from innledger.sources.lake import Lake
from innledger.storage import Location

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = (
    *features.ROW_KEY,
    *features.BUSINESS_IDS,
    TARGET,
    PREDICTION,
    RESIDUAL,
    "price_difference_pct",
    "duration_of_stay",
    "booking_month",
    "season",
)

_REPORT_COLUMNS = (
    "scored_count",
    "mean_actual",
    "overall_mae",
    "test_count",
    "residual_mean",
    "residual_std",
    "rmse",
    "unbiased",
    "jb_statistic",
    "is_normal",
    "std_ratio",
    "is_heteroskedastic",
)


def prepare_training_data(
    tables: Mapping[str, DataFrame], settings: ForestSettings
) -> DataFrame:
    """Return training data with the columns needed by ``train`` and ``publish_predictions``."""
    return features.get_training_rows(tables, (*_PREDICTION_COLUMNS, *settings.columns))


def train(
    tables: Mapping[str, DataFrame],
    registry: ModelRegistry,
    settings: ForestSettings,
    training_df: DataFrame | None = None,
) -> DataFrame:
    """Train on the four cleaned tables, publish the model, and return metrics for both splits.

    Pass ``training_df`` to reuse the result of ``prepare_training_data`` for these tables.
    """
    if training_df is None:
        training_df = features.get_training_rows(
            tables, ("split", *settings.numeric, *settings.categorical)
        )
    feature_columns = features.get_existing_columns(
        training_df, settings.numeric + settings.categorical
    )
    for row in (
        profiling.null_profile(training_df, feature_columns)
        .filter("has_missing")
        .collect()
    ):
        log.warning(
            "%s is missing in %d of %d rows",
            row.feature,
            row.missing_count,
            row.row_count,
        )

    predictions_df, model = PriceForest.fit(
        filter_by_split(training_df, "train"), settings
    ).predict_and_remember(training_df)
    metrics_df = materialize(
        evaluation.regression_metrics(with_residuals(predictions_df))
    )
    version = registry.publish(model, metrics_df.first().asDict())
    log.info("Published price model %d in %s", version, registry.folder)
    return metrics_df


def publish_predictions(
    model: PriceForest,
    tables: Mapping[str, DataFrame],
    lake: Lake,
    training_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite Gold ``bookings_with_predictions`` with the scored training data and return it.

    Pass ``training_df`` to reuse the result of ``prepare_training_data`` for these tables.
    """
    if training_df is None:
        training_df = features.get_training_rows(
            tables, (*_PREDICTION_COLUMNS, *model.encoding.inputs)
        )
    scored_df = with_residuals(model.predict(training_df))
    table = lake.gold("bookings_with_predictions")
    table.replace(
        scored_df.select(*features.get_existing_columns(scored_df, _PREDICTION_COLUMNS))
    )
    return table.read()


def publish_diagnostics(predictions_df: DataFrame, lake: Lake) -> DataFrame:
    """Write error diagnostics for the published predictions to Gold and return a one-row report.

    The price band and summary tables cover all rows; the others use only the test split.
    """
    holdout_df = filter_by_split(features.with_split(predictions_df), "test")
    test_df = materialize(holdout_df.select(TARGET, PREDICTION, RESIDUAL))
    diagnostics = {
        "prediction_summary": partial(evaluation.prediction_summary, predictions_df),
        "error_by_price_band": partial(evaluation.error_by_price_band, predictions_df),
        "residual_summary": partial(evaluation.residual_summary, test_df),
        "residual_normality": partial(evaluation.residual_normality, test_df),
        "residual_histogram": partial(evaluation.residual_histogram, test_df),
        "residual_density": partial(evaluation.residual_density, test_df),
        "residual_qq": partial(evaluation.residual_qq, test_df),
        "prediction_scatter": partial(evaluation.prediction_scatter, test_df),
        "heteroskedasticity": partial(evaluation.heteroskedasticity, test_df),
        "error_by_price_quintile": partial(evaluation.error_by_price_quintile, test_df),
    }
    lake.publish("gold", diagnostics)
    summary_tables = lake.read(
        "gold",
        "prediction_summary",
        "residual_summary",
        "residual_normality",
        "heteroskedasticity",
    )
    return (
        union_all(summary_tables.values())
        .withColumnsRenamed({"row_count": "scored_count", "mae": "overall_mae"})
        .agg(*(F.max(name).alias(name) for name in _REPORT_COLUMNS))
    )


def publish_profiles(training_df: DataFrame, lake: Lake) -> None:
    """Write feature and price profiles of the training data to Gold."""
    profilers = {
        "feature_null_profile": profiling.null_profile,
        "target_profile": profiling.target_profile,
        "feature_correlations": profiling.correlations,
        "price_histogram": profiling.price_histogram,
        "price_density": profiling.price_density,
        "price_scatter": profiling.price_scatter,
        "price_box_stats": profiling.price_box_stats,
    }
    lake.publish(
        "gold",
        {name: partial(profiler, training_df) for name, profiler in profilers.items()},
    )


def publish_anomalies(model: PriceModel, df: DataFrame, lake: Lake) -> DataFrame:
    """Write anomalous rows to Gold ``price_anomalies`` and return all rows with anomaly labels."""
    labeled_df = materialize(anomalies.price_anomalies(model, df))
    lake.gold("price_anomalies").replace(labeled_df.filter(col("anomaly") != "none"))
    return labeled_df


def publish_pricing(
    tables: Mapping[str, DataFrame], lake: Lake, order: Sequence[str]
) -> None:
    """Fit the rate model on the four cleaned tables; write anomalies and the rate card to Gold."""
    input_df = anomalies.build_anomaly_input(tables)
    model = RateModel.fit(filter_by_split(input_df, "train"))
    offers_df = quotes.build_offers(tables["rooms"], tables["hotels"], order)
    publish_anomalies(model, input_df, lake)
    lake.gold("price_rate_card").replace(quotes.build_rate_card(model, offers_df))


def publish_forecast(
    tables: Mapping[str, DataFrame], lake: Lake, horizon: Horizon, order: Sequence[str]
) -> DataFrame:
    """Rebuild Gold ``room_demand_forecast`` from the cleaned tables and return it."""
    _write_forecast(tables, lake, horizon, order)
    return lake.gold("room_demand_forecast").read()


def _write_forecast(
    tables: Mapping[str, DataFrame], lake: Lake, horizon: Horizon, order: Sequence[str]
) -> DataFrame:
    """Write the forecast to Gold. Only the returned DataFrame is partitioned by room type."""
    bookings_df, rooms_df, hotels_df = (
        tables[name] for name in ("bookings", "rooms", "hotels")
    )
    forecast_df = demand.room_demand_forecast(
        bookings_df, rooms_df, hotels_df, horizon, order
    )
    lake.gold("room_demand_forecast").replace(forecast_df)
    return forecast_df


def publish_recommendations(
    tables: Mapping[str, DataFrame],
    price_offers_df: DataFrame,
    lake: Lake,
    horizon: Horizon,
    order: Sequence[str],
) -> DataFrame:
    """Write the forecast, elasticities and nightly prices to Gold, and return the prices.

    Base prices, demand and elasticities use only data available before the horizon starts.
    """
    as_of_tables = {**tables, "bookings": horizon.known(tables["bookings"])}
    model = RateModel.fit(
        features.get_training_rows(as_of_tables, features.MODEL_FEATURES)
    )
    forecast_df = _write_forecast(tables, lake, horizon, order)
    elasticity_table = lake.gold("price_elasticity")
    price_table = lake.gold("price_recommendations")
    hotels_df = tables["hotels"]
    elasticity_table.replace(
        demand.price_elasticity(price_offers_df, hotels_df, horizon.as_of, order)
    )
    offers_df = quotes.build_offers(tables["rooms"], hotels_df, order)
    price_table.replace(
        quotes.recommend_prices(
            model, offers_df, forecast_df, elasticity_table.read(), horizon
        )
    )
    return price_table.read()


def export(model: PriceForest, folder: Location) -> Location:
    """Save ``model`` as a single MLlib pipeline in a new version folder and mark it as current."""
    version = (
        max((int(name) for name in folder.names() if name.isdigit()), default=0) + 1
    )
    save_as_pipeline(model, folder / str(version))
    (folder / "CURRENT").write_text(str(version))
    return folder / str(version)


def score_bookings(
    pipeline: PipelineModel, tables: Mapping[str, DataFrame], order: Sequence[str]
) -> DataFrame:
    """Predict prices for the cleaned, priceable bookings using an exported ``pipeline``."""
    hotels_df = keep_first(tables["hotels"], "hotel_id", order)
    joined_df = features.star_join({**tables, "hotels": hotels_df}, ["rooms", "hotels"])
    stays_df = features.with_stay_features(joined_df).filter(features.is_priceable())
    # Sort by features for CPU cache locality: similar rows follow similar paths through the trees.
    stays_df = repartition_for_compute(stays_df).sortWithinPartitions(
        *features.get_existing_columns(stays_df, features.MODEL_FEATURES)
    )
    return with_residuals(pipeline.transform(stays_df))
