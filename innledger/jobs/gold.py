"""Build the five Gold KPI tables from Silver."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import asc, desc

from innledger.jobs.stages import StageRunner, run_directly
from innledger.operators import kpis
from innledger.operators.overbooking import overbooking_alerts
from innledger.scratch import cached, scratch_scope
from innledger.sources.lake import Lake

log = logging.getLogger(__name__)

SILVER_INPUTS = ("bookings", "payments", "customers")


def get_kpi_builders(
    silver: Mapping[str, DataFrame], bookings_agg: DataFrame | None = None
) -> dict[str, Callable[..., DataFrame]]:
    """Map each KPI name to a function that builds it from clean bookings, payments and customers.

    Two KPIs share the pre-aggregated ``bookings_agg``; pass it cached to compute it only once.
    """
    bookings, payments, customers = (silver[table] for table in SILVER_INPUTS)
    bookings_agg = (
        kpis.preaggregate_bookings(bookings) if bookings_agg is None else bookings_agg
    )
    return {
        "overbooking_alerts": partial(overbooking_alerts, bookings),
        "daily_revenue": partial(kpis.daily_revenue, bookings_agg, tallied=True),
        "cancellation_rate_by_source": partial(
            kpis.cancellation_rate_by_source, bookings_agg, tallied=True
        ),
        "collection_rate_by_hotel": partial(
            kpis.collection_rate_by_hotel, bookings, payments
        ),
        "customer_value": partial(kpis.customer_value, bookings, customers),
    }


def get_kpi_sort_order(kpi: str) -> list[Column]:
    """Return the sort order used when writing a KPI table. Alerts are unsorted."""
    return {
        "daily_revenue": [asc("date")],
        "cancellation_rate_by_source": [asc("source")],
        "collection_rate_by_hotel": [asc("hotel_id")],
        "customer_value": [desc("revenue_sum"), asc("customer_id")],
    }.get(kpi, [])


def publish(
    lake: Lake, *, skip_empty: bool = True, run: StageRunner = run_directly
) -> dict[str, int]:
    """Rebuild the Gold KPI tables from Silver and return the row count of each.

    An empty KPI is skipped and its existing table is kept, unless ``skip_empty`` is false.
    """
    silver = lake.read("silver", *SILVER_INPUTS)
    bookings_agg = kpis.preaggregate_bookings(silver["bookings"])
    builders = get_kpi_builders(silver, bookings_agg)

    def overwrite_table(kpi: str, df: DataFrame, is_empty: Callable[[], bool]) -> int:
        if skip_empty and is_empty():
            log.warning("The KPI %s is empty; the earlier table stays", kpi)
            return 0
        return lake.gold(kpi).replace(df)

    def publish_kpi(kpi: str) -> int:
        if kpi == "overbooking_alerts":
            # Alerts can outnumber the bookings, so they are not cached.
            observation = Observation()
            return overwrite_table(
                kpi,
                builders[kpi](observation),
                lambda: not observation.get["has_alerts"],
            )
        df = builders[kpi]()
        # Cache so the emptiness check, sort sampling and write do not each rerun the aggregation.
        with cached(df):
            return overwrite_table(
                kpi, df.orderBy(*get_kpi_sort_order(kpi)), df.isEmpty
            )

    with scratch_scope(lake.spark), cached(bookings_agg):
        row_counts = run(
            lake.spark, {f"gold.{kpi}": partial(publish_kpi, kpi) for kpi in builders}
        )
    return dict(zip(builders, row_counts.values(), strict=True))
