"""Readers for Parquet exports of the booking system's raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from innledger.schemas import RAW_TABLES, to_ddl


def export_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(RAW_TABLES[table])).parquet(
        export_path(data_dir, table)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a raw table with the schema inferred and merged from its files."""
    return spark.read.parquet(export_path(data_dir, table), mergeSchema=True)


def read_exports(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read multiple raw tables into a dict keyed by table name."""
    return {table: read_export(spark, data_dir, table) for table in tables}


def export_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> int:
    """Hash the path, size and modification time of the tables' files for change detection."""
    files = spark.read.option("recursiveFileLookup", "true").load(
        [export_path(data_dir, table) for table in tables], "binaryFile"
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
