"""Feature engineering, encoding and profiling of the price model's input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from innledger import schemas
from innledger.operators import cleaning, features, profiling
from innledger.operators.features import ROW_KEY, TARGET, filter_by_split
from innledger.operators.keys import union_all
from innledger.plans.inputs import (
    load_clean_table,
    load_star_tables,
    load_training_rows,
)
from innledger.pricing.encoding import OneHot, Scaling
from innledger.session import map_concurrently
from innledger.sources.exports import read_exports

_POSITION_COLUMNS = {
    "room_type_desc": "room_type_position",
    "season": "season_position",
    "is_weekend": "weekend_position",
}


def booking_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw booking to its room, hotel and customer dimensions."""
    return features.star_join(read_exports(spark, data_dir, *features.STAR_TABLES))


def booking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive length of stay, calendar features, lead time and nightly price for each booking."""
    feature_cols = [
        column.alias(name) for name, column in features.stay_features().items()
    ]
    return load_clean_table(spark, data_dir, "bookings").select(
        "line_no", "booking_id", *feature_cols
    )


def price_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined bookings with features, excluding invalid rows and price outliers."""
    return features.get_training_rows(load_star_tables(spark, data_dir))


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows left after each preprocessing step, for both raw and Silver input."""
    raw_tables = read_exports(spark, data_dir, *features.STAR_TABLES)
    tables_by_layer = {
        "raw": raw_tables
        | {"bookings": cleaning.apply_types(raw_tables["bookings"], schemas.BOOKINGS)},
        "silver": cleaning.clean_tables(raw_tables),
    }

    def build_funnel(layer: str) -> DataFrame:
        counts = profiling.training_funnel(tables_by_layer[layer])
        return counts.select(lit(layer).alias("input_layer"), "*")

    return union_all(map_concurrently(spark, build_funnel, tables_by_layer))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's assignment in the deterministic 80/20 train/test split."""
    return load_training_rows(spark, data_dir, *ROW_KEY, "booking_id", "split").drop(
        TARGET
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features using the train split's mean and standard deviation."""
    df = load_training_rows(
        spark, data_dir, *ROW_KEY, "split", *features.NUMERIC_FEATURES
    )
    z_scores = Scaling.fit(
        filter_by_split(df, "train"), features.NUMERIC_FEATURES
    ).z_scores()
    return df.select(
        *ROW_KEY, "split", *(z.alias(f"{name}_z") for name, z in z_scores.items())
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's one-hot index, fitting the encoder on the train split."""
    df = load_training_rows(
        spark, data_dir, *ROW_KEY, "split", *features.CATEGORICAL_FEATURES
    )
    encoder = OneHot.fit(filter_by_split(df, "train"), features.CATEGORICAL_FEATURES)
    return df.select(
        *ROW_KEY,
        "split",
        lit(len(encoder.names())).alias("vector_size"),
        *(
            index.alias(_POSITION_COLUMNS[name])
            for name, index in encoder.positions().items()
        ),
    )


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each model feature."""
    return profiling.null_profile(
        load_training_rows(spark, data_dir, *features.MODEL_FEATURES)
    )


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, min, max and standard deviation of the target price."""
    return profiling.target_profile(load_training_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and each numeric feature."""
    return profiling.correlations(
        load_training_rows(spark, data_dir, *profiling.CORRELATED_FEATURES)
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 50 equal-width bins."""
    return profiling.price_histogram(load_training_rows(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of prices."""
    return profiling.price_density(load_training_rows(spark, data_dir))


def price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned scatter plot counts of price against each numeric feature."""
    return profiling.price_scatter(
        load_training_rows(spark, data_dir, *profiling.CORRELATED_FEATURES)
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics overall and by room type, country, season and status."""
    return profiling.price_box_stats(
        load_training_rows(spark, data_dir, *profiling.PRICE_DIMENSIONS)
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and outlier bounds with a single-pass quantile sketch."""
    prices = features.valid_rows(load_star_tables(spark, data_dir), [TARGET])
    return profiling.approximate_fences(prices)


def approx_hotel_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quartiles per hotel and season."""
    return profiling.nightly_price_quartiles(
        load_clean_table(spark, data_dir, "bookings")
    )
