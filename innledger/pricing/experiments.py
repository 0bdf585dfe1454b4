"""Price model comparison and hyperparameter tuning on training data with a ``split`` column."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from innledger.functions.rows import create_small_dataframe
from innledger.operators.features import TARGET, filter_by_split, get_existing_columns
from innledger.pricing import evaluation
from innledger.pricing.evaluation import PREDICTION, with_residuals
from innledger.pricing.forest import ForestSettings, PriceForest
from innledger.pricing.registry import ModelRegistry
from innledger.scratch import materialize
from innledger.session import map_concurrently

# A few trees are enough to rank settings, and each experiment trains up to ten forests.
TRIAL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=10)


def compare_variants(
    df: DataFrame, base: ForestSettings = TRIAL_FOREST_SETTINGS
) -> DataFrame:
    """Compare test metrics of the ``base`` model and its log-target and hotel-country variants."""
    variants = {
        "base": base,
        "log_target": replace(base, log_target=True),
        "with_country": replace(base, categorical=(*base.categorical, "hotel_country")),
    }
    train_df = filter_by_split(df, "train")
    test_df = filter_by_split(df, "test")
    train_count = train_df.count()
    bins = variants["with_country"].bins_for(train_df)

    def evaluate_variant(settings: ForestSettings) -> dict:
        variant_bins = bins.with_categories(settings.categorical)
        predictions = PriceForest.fit(train_df, settings, variant_bins).predict(test_df)
        scored = with_residuals(
            materialize(predictions.select("split", TARGET, PREDICTION))
        )
        metrics = evaluation.regression_metrics(scored).first()
        spread_stats = evaluation.heteroskedasticity(scored).first()
        return metrics.asDict() | spread_stats.asDict()

    variant_metrics = map_concurrently(
        df.sparkSession, evaluate_variant, variants.values()
    )
    results = dict(zip(variants, variant_metrics, strict=True))
    best_variant = min(results, key=lambda name: (results[name]["test_rmse"], name))
    metric_names = ("test_count", "test_r2", "test_rmse", "test_mae", "std_ratio")
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                train_count,
                *(result[metric] for metric in metric_names),
                name == best_variant,
            )
            for name, result in results.items()
        ],
        "variant string, train_count bigint, test_count bigint, test_r2 double,"
        " test_rmse double, test_mae double, std_ratio double, is_best boolean",
    )


def tune_depth(
    df: DataFrame,
    registry: ModelRegistry,
    depths: Sequence[int] = (5, 10, 15),
    num_folds: int = 3,
    base: ForestSettings = TRIAL_FOREST_SETTINGS,
) -> DataFrame:
    """Tune ``max_depth`` by cross-validation on the train split and publish the best model.

    Folds are grouped by booking ID. The test split is only used to evaluate the final model.
    """
    spark, train_df = df.sparkSession, filter_by_split(df, "train")
    # Rows with a null ID are separate bookings, so distribute them across folds by row hash.
    group_key = coalesce("booking_id", xxhash64(*df.columns).cast("string"))
    train_df = train_df.withColumn("_fold", pmod(xxhash64(group_key), lit(num_folds)))
    columns = get_existing_columns(
        train_df, [*base.numeric, *base.categorical, TARGET, "_fold"]
    )
    train_df, fold_col = materialize(train_df.select(columns)), col("_fold")

    def evaluate_fold(fold: int) -> list[float]:
        models = PriceForest.fit_depths(train_df.filter(fold_col != fold), base, depths)
        validation_df = train_df.filter(fold_col == fold)
        rmses = map_concurrently(
            spark, lambda model: _rmse(model, validation_df), models
        )
        if None in rmses:
            raise ValueError(f"There are too few bookings for {num_folds} folds")
        return rmses

    rmses_by_depth = zip(
        *map_concurrently(spark, evaluate_fold, range(num_folds)), strict=True
    )
    cv_rmse = dict(zip(depths, map(fmean, rmses_by_depth), strict=True))
    best = min(depths, key=lambda depth: (cv_rmse[depth], depth))

    best_model = PriceForest.fit(train_df, replace(base, max_depth=best))
    train_count = train_df.count()
    test_rmse = _rmse(best_model, filter_by_split(df, "test"))
    registry.publish(
        best_model,
        {"train_count": train_count, "cv_rmse": cv_rmse, "test_rmse": test_rmse},
    )
    return create_small_dataframe(
        spark,
        [
            (
                depth,
                train_count,
                rmse,
                depth == best,
                test_rmse if depth == best else None,
            )
            for depth, rmse in cv_rmse.items()
        ],
        "max_depth int, train_count bigint, cv_rmse double, is_best boolean, test_rmse double",
    )


def _rmse(model: PriceForest, df: DataFrame) -> float | None:
    return with_residuals(model.predict(df)).agg(evaluation.rmse()).first()[0]
