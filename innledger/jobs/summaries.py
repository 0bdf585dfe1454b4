"""Summaries of a run's output, read back from the lake for operational checks."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, length, lit

from innledger import schemas
from innledger.functions.arithmetic import count_sum, money_sum
from innledger.functions.rows import explode_records, create_small_dataframe
from innledger.jobs.bronze import stamp
from innledger.jobs.gold import SILVER_INPUTS, get_kpi_builders
from innledger.operators.cleaning import apply_types
from innledger.operators.features import get_existing_columns
from innledger.operators.keys import union_all
from innledger.operators.records import INGESTION_DATE, get_header_mapping
from innledger.sources.lake import Lake

# The monetary column used to reconcile each table across layers.
_CONTROL_COLUMNS = {
    "bookings": "total_amount",
    "payments": "amount",
    "daily_revenue": "gross_revenue",
    "collection_rate_by_hotel": "total_payments_value",
    "customer_value": "revenue_sum",
}


def summarize_bronze(
    lake: Lake, tables: Iterable[str], run_time: datetime
) -> DataFrame:
    """Return row, non-null and character counts per Bronze table and source column."""
    row_count = count("*")
    ingestion_date = coalesce(F.max(INGESTION_DATE), stamp(run_time))

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = explode_records(
            {
                "column_name": lit(header),
                "row_count": row_count,
                "filled_count": count(column),
                "char_count": count_sum(length(column)),
                INGESTION_DATE: ingestion_date,
            }
            for header, column in get_header_mapping(df).items()
        )
        return df.select(lit(table).alias("table_name"), column_stats)

    empty_df = create_small_dataframe(
        lake.spark,
        [],
        "table_name string, column_name string, row_count bigint, filled_count bigint,"
        f" char_count bigint, {INGESTION_DATE} timestamp_ntz",
    )
    return union_all(
        [empty_df, *starmap(summarize_table, lake.read("bronze", *tables).items())]
    )


def summarize_silver(lake: Lake) -> DataFrame:
    """Count rows before and after cleaning, nulls and true flags per Silver table and column."""
    row_count = count("*")
    null_bigint = lit(None).cast("bigint")

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        column_names = get_existing_columns(
            df, ["line_no", *schemas.TABLES[table], *schemas.PAYMENT_FLAGS]
        )
        column_stats = explode_records(
            {
                "column_name": lit(name),
                "silver_rows": row_count,
                "null_count": row_count - count(name),
                "true_count": (
                    count_if(name) if name in schemas.PAYMENT_FLAGS else null_bigint
                ),
            }
            for name in column_names
        )
        return df.select(column_stats).select(
            lit(table).alias("table_name"),
            "column_name",
            lake.bronze(table).read().agg(row_count).scalar().alias("bronze_rows"),
            "silver_rows",
            "null_count",
            "true_count",
        )

    return union_all(
        starmap(summarize_table, lake.read("silver", *schemas.TABLES).items())
    )


def _read_published_kpis(
    lake: Lake, kpi_row_counts: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Read a run's KPIs. Empty KPIs are never written, so any stale table for them is ignored."""

    def build_empty_kpi(kpi: str) -> DataFrame:
        silver = {
            name: df.limit(0)
            for name, df in lake.read("silver", *SILVER_INPUTS).items()
        }
        return get_kpi_builders(silver)[kpi]()

    return {
        kpi: lake.gold(kpi).read() if row_count else build_empty_kpi(kpi)
        for kpi, row_count in kpi_row_counts.items()
    }


def summarize_gold(lake: Lake, kpi_row_counts: Mapping[str, int]) -> DataFrame:
    """Return each KPI's row count and headline metric for the run that produced ``kpi_row_counts``.

    Cancellation and collection rates are unweighted averages over channels and hotels respectively.
    """
    headline_metrics: dict[str, Column] = {
        "daily_revenue": money_sum("gross_revenue"),
        "cancellation_rate_by_source": avg("cancellation_rate_pct"),
        "collection_rate_by_hotel": avg("collection_rate"),
        "overbooking_alerts": count("*"),
        "customer_value": money_sum("revenue_sum"),
    }
    return union_all(
        df.agg(
            lit(kpi).alias("kpi"),
            count("*").alias("row_count"),
            (count("*") > 0).alias("written"),
            headline_metrics[kpi].cast("double").alias("headline"),
        )
        for kpi, df in _read_published_kpis(lake, kpi_row_counts).items()
    )


def compute_control_totals(lake: Lake, kpi_row_counts: Mapping[str, int]) -> DataFrame:
    """Return row counts and monetary totals per table in all three layers after a full refresh."""

    def compute_table_totals(layer: str, table: str, df: DataFrame) -> DataFrame:
        control_total = lit(None).cast(schemas.MONEY_TOTAL)
        if column := _CONTROL_COLUMNS.get(table):
            df = apply_types(df, {column: schemas.MONEY})
            control_total = money_sum(column)
        return df.agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    layers = {
        layer: lake.read(layer, *schemas.TABLES) for layer in ("bronze", "silver")
    }
    layers["gold"] = _read_published_kpis(lake, kpi_row_counts)
    return union_all(
        compute_table_totals(layer, table, df)
        for layer, tables in layers.items()
        for table, df in tables.items()
    )
