"""Streaming file sources for raw tables delivered incrementally as Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from innledger.schemas import RAW_TABLES, to_ddl
from innledger.storage import Location

# By default, a file stream ignores files more than a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_feed(folder: Location, table: str, **options: str | int) -> DataFrame:
    """Read ``folder`` as a file stream using the raw schema of ``table``."""
    return (
        folder.spark.readStream.schema(to_ddl(RAW_TABLES[table]))
        .options(recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(folder.uri)
    )


def _arrival_order_column(table: str) -> Column:
    """Return the column that orders a raw table's rows by arrival."""
    column_by_table = {
        "booking_changes": "received_at",
        "landing_files": "modified_at",
        "payments": "transaction_date",
    }
    return col(column_by_table.get(table, "line_no"))


def build_batch_filters(df: DataFrame, table: str, num_batches: int) -> list[Column]:
    """Build predicates that split a raw table into similarly sized batches in arrival order.

    Each row matches exactly one predicate. Rows with a null arrival time go in the first batch.
    """
    arrival = _arrival_order_column(table)
    boundaries = percentile_approx(
        arrival, [n / num_batches for n in range(1, num_batches)], 100
    )
    data_type = df.select(arrival).schema[0].dataType
    above_boundary_flags = [
        when(arrival > lit(boundary).cast(data_type), 1).otherwise(0)
        for boundary in df.agg(boundaries.cast("array<string>")).first()[0] or ()
    ]
    return [
        sum(above_boundary_flags, lit(0)) == batch_id for batch_id in range(num_batches)
    ]
