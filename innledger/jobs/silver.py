"""Bronze to Silver: cast and clean the five tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from innledger import schemas
from innledger.jobs.stages import StageRunner, run_directly
from innledger.operators import cleaning, quality
from innledger.operators.cleaning import DEFAULT_SOURCE_FORMAT, SourceFormat
from innledger.operators.records import INGESTION_DATE
from innledger.schemas import LANDING_ORDER
from innledger.sources.lake import Lake
from innledger.sources.tables import Table

# Tables that need the ordering columns to identify the first row per key.
_ORDERED_TABLES = ("rooms", "customers", "bookings")


class MissingColumnError(ValueError):
    """Raised when a Bronze table is missing a column required for cleaning."""


def read_bronze(
    lake: Lake,
    order: Sequence[str] = LANDING_ORDER,
    source_format: SourceFormat = DEFAULT_SOURCE_FORMAT,
) -> dict[str, DataFrame]:
    """Read all five Bronze tables, validate required columns and standardise value formats."""
    bronze = lake.read("bronze", *schemas.TABLES)
    for table, df in bronze.items():
        required_columns = {*schemas.TABLES[table], INGESTION_DATE}
        required_columns.update(order if table in _ORDERED_TABLES else ())
        if missing := sorted(required_columns - set(df.columns)):
            raise MissingColumnError(f"Bronze table {table} lacks {', '.join(missing)}")
        df = source_format.standardise(df, schemas.TABLES[table])
        bronze[table] = cleaning.apply_types(df, schemas.LINE_NO)
    return bronze


def refresh(
    lake: Lake,
    order: Sequence[str] = LANDING_ORDER,
    source_format: SourceFormat = DEFAULT_SOURCE_FORMAT,
    run: StageRunner = run_directly,
) -> None:
    """Overwrite the five Silver tables. Nothing is written if any Bronze table fails validation.

    ``order`` lists the sort columns that determine the first row among duplicates.
    """
    cleaned = cleaning.clean_tables(read_bronze(lake, order, source_format), order)
    run(
        lake.spark,
        {
            f"silver.{name}": partial(lake.silver(name).replace, cleaned[name])
            for name in cleaned
        },
    )


def log_repairs(
    raw_bookings_df: DataFrame, lake: Lake, order: Sequence[str] = LANDING_ORDER
) -> Table:
    """Write every booking value changed by cleaning to a Silver audit table and return it."""
    table = lake.silver("bookings_repair_log")
    table.replace(quality.build_repair_log(raw_bookings_df, order))
    return table
