"""Input loaders and setup helpers shared by the plan modules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from innledger.operators import features
from innledger.operators.cleaning import clean_tables
from innledger.pricing.rates import RateModel
from innledger.scratch import create_scratch_folder
from innledger.session import map_concurrently
from innledger.sources import archive
from innledger.sources.exports import read_export, read_exports
from innledger.sources.lake import Lake
from innledger.sources.landing import LandingFolder

# Use a fixed run timestamp so that plan results are deterministic.
RUN_TIME = datetime(2025, 1, 1)


def load_clean_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read and clean the given raw tables, returning them keyed by table name."""
    return clean_tables(read_exports(spark, data_dir, *tables))


def load_clean_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and clean one raw table. Does not support payments, which depend on bookings."""
    return load_clean_tables(spark, data_dir, table)[table]


def load_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read and clean the four star schema tables used to train the price model."""
    return load_clean_tables(spark, data_dir, *features.STAR_TABLES)


def load_training_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the price model's training rows with the target price and the given ``columns``."""
    return features.get_training_rows(load_star_tables(spark, data_dir), columns)


def train_rate_model(spark: SparkSession, data_dir: str) -> RateModel:
    """Fit the rate model on the train split."""
    features_df = load_training_rows(spark, data_dir, "split", *features.MODEL_FEATURES)
    return RateModel.fit(features.filter_by_split(features_df, "train"))


def create_scratch_lake(
    spark: SparkSession, layer: str, tables: dict[str, DataFrame]
) -> Lake:
    """Create a temporary lake and write ``tables`` to the given layer."""
    lake = Lake.temporary(spark)
    map_concurrently(
        spark, lambda name: lake.table(layer, name).replace(tables[name]), tables
    )
    return lake


def create_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Create a temporary landing folder and restore the archived source files into it."""
    files = read_export(spark, data_dir, "landing_files")
    return archive.restore(
        files, LandingFolder(create_scratch_folder(spark, "landing"))
    )
