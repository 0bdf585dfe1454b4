"""Data quality reports on the source tables and on how cleaning and the KPIs handle bad rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)

from innledger import schemas
from innledger.functions.arithmetic import (
    count_sum,
    null_as_false,
    money_sum,
    divide_or_zero,
)
from innledger.functions.parsing import is_blank
from innledger.functions.rows import explode_records
from innledger.operators import cleaning, kpis
from innledger.operators.keys import union_all
from innledger.schemas import EXPORT_ORDER


def load_audit(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each raw table's row and column counts, and any missing or extra columns."""

    def audit_table(table: str, df: DataFrame) -> DataFrame:
        actual = set(df.columns)
        expected = set(schemas.RAW_TABLES[table])
        return df.agg(
            lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(actual)).alias("column_count"),
            lit(",".join(sorted(expected - actual))).alias("missing_columns"),
            lit(",".join(sorted(actual - expected))).alias("extra_columns"),
        )

    return union_all(audit_table(table, df) for table, df in raw_tables.items())


def rule_report(
    raw: Mapping[str, DataFrame], order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Count the rows failing each cleaning rule in the five raw tables. A row may fail several."""
    bookings = cleaning.apply_types(raw["bookings"], schemas.BOOKINGS)
    payments = raw["payments"].withColumn(
        "bad_currency", ~cleaning.has_valid_currency()
    )
    payments = cleaning.clean_payments(
        payments, cleaning.clean_bookings(bookings), order
    )
    room_id_counts = raw["rooms"].groupBy("room_id").count()
    customer_id_counts = (
        raw["customers"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("count"),
            count_if(is_blank(col("email"))).alias("blanks"),
        )
    )
    row_count = F.count("*")
    ungrouped_row_count = count_sum("count")
    duplicate_count = ungrouped_row_count - row_count
    has_missing_date = col("checkin_date").isNull() | col("checkout_date").isNull()

    def count_failures(
        table: str, df: DataFrame, checked_count: Column, **failure_counts: Column
    ) -> DataFrame:
        return df.agg(
            lit(table).alias("table_name"),
            checked_count.alias("checked_rows"),
            *(count.alias(rule) for rule, count in failure_counts.items()),
        ).unpivot(["table_name", "checked_rows"], None, "rule", "failed_rows")

    table_reports = [
        count_failures(
            "hotels",
            raw["hotels"],
            row_count,
            invalid_country=count_if(cleaning.has_invalid_country()),
        ),
        count_failures(
            "rooms", room_id_counts, ungrouped_row_count, repeated_id=duplicate_count
        ),
        count_failures(
            "customers",
            customer_id_counts,
            ungrouped_row_count,
            repeated_id=duplicate_count,
            blank_email=count_sum("blanks"),
        ),
        count_failures(
            "bookings",
            bookings,
            row_count,
            missing_stay_date=count_if(has_missing_date),
            swapped_dates=count_if(cleaning.has_swapped_dates()),
            negative_amount=count_if(cleaning.has_negative_total()),
            invalid_currency=count_if(~cleaning.has_valid_currency()),
        ),
        count_failures(
            "payments",
            payments,
            row_count,
            invalid_currency=count_if("bad_currency"),
            orphan=count_if("dq_orphan"),
            over_amount=count_if("dq_over_amount"),
        ),
    ]
    failed_pct = divide_or_zero(100 * col("failed_rows"), col("checked_rows"))
    return union_all(table_reports).select(
        "table_name",
        "rule",
        "checked_rows",
        "failed_rows",
        failed_pct.alias("failed_pct"),
    )


def primary_key_check(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate and null primary keys in each table.

    For a duplicate key, a ``version_count`` of 1 means that its rows are exact duplicates.
    """

    def find_key_violations(table: str, df: DataFrame) -> DataFrame:
        key = col(schemas.PRIMARY_KEYS[table])
        return (
            df.groupBy(*schemas.TABLES[table])
            .count()
            .groupBy(key)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
            .filter(key.isNull() | (col("row_count") > 1))
            .select(
                lit(table).alias("table_name"),
                when(key.isNull(), "missing").otherwise("repeated").alias("problem"),
                coalesce(key, lit("")).alias("id_value"),
                "row_count",
                "version_count",
            )
        )

    return union_all(find_key_violations(table, df) for table, df in raw.items())


def foreign_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and orphaned references for each declared foreign key."""

    def check_reference(child: str, parent: str) -> DataFrame:
        key = schemas.PRIMARY_KEYS[parent]
        parent_keys = (
            tables[parent].select(key).distinct().withColumn("is_known", lit(True))
        )
        is_orphan = col(key).isNotNull() & col("is_known").isNull()
        return (
            tables[child]
            .groupBy(key)
            .count()
            .join(parent_keys, key, "left")
            .agg(
                lit(f"{child}.{key}").alias("reference"),
                count_sum("count").alias("child_rows"),
                count_sum(when(col(key).isNull(), col("count"))).alias("null_rows"),
                count_sum(when(is_orphan, col("count"))).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_ids"),
            )
        )

    return union_all(
        check_reference(child, parent) for child, parent in schemas.FOREIGN_KEYS
    )


def build_repair_log(
    raw_bookings: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return one row per booking value changed by cleaning, with the reason and original text."""
    tracked_cols = (*schemas.BOOKING_DATES, "total_amount", "currency")
    original_values = struct(
        *(col(name).cast("string").alias(name) for name in tracked_cols)
    )
    typed_bookings = cleaning.apply_types(
        raw_bookings.withColumn("old", original_values), schemas.BOOKINGS
    )

    def build_entry(
        name: str, reason: str, condition: Column, new_value_col: str | None = None
    ) -> dict:
        return {
            "column_name": lit(name),
            "reason": when(condition, reason),
            "old_value": col("old")[name],
            "new_value": when(
                condition,
                (col(new_value_col) if new_value_col else lit(None)).cast("string"),
            ),
        }

    repairs = [
        *(
            build_entry(name, "unreadable_date", col(name).isNull())
            for name in schemas.BOOKING_DATES
        ),
        build_entry(
            "checkin_date",
            "swapped_dates",
            cleaning.has_swapped_dates(),
            "checkout_date",
        ),
        build_entry(
            "checkout_date",
            "swapped_dates",
            cleaning.has_swapped_dates(),
            "checkin_date",
        ),
        build_entry("total_amount", "negative_amount", cleaning.has_negative_total()),
        build_entry("currency", "invalid_currency", ~cleaning.has_valid_currency()),
    ]
    return (
        typed_bookings.select(*order, "booking_id", explode_records(repairs))
        .dropna(subset=["reason", "old_value"])
        .select(*order, "column_name", "booking_id", "reason", "old_value", "new_value")
    )


def kpi_coverage(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Report the count and value of cleaned bookings each KPI includes or excludes, by reason."""

    def any_null(*names: str) -> Column:
        return array_contains(array(*(col(name).isNull() for name in names)), True)

    metrics = [F.sum("rows").alias("rows"), F.sum("total_amount").alias("total_amount")]
    bookings = bookings.withColumn("rows", lit(1))
    exclusion_reasons = {
        "daily_revenue": when(
            ~null_as_false(kpis.is_confirmed()), "not_confirmed"
        ).when(any_null("checkin_date"), "no_date"),
        "cancellation_rate_by_source": when(any_null("source"), "no_source"),
        "collection_rate_by_hotel": when(any_null("hotel_id"), "no_hotel"),
        "overbooking_alerts": when(any_null("room_id", "booking_id"), "no_id").when(
            any_null("checkin_date", "checkout_date"), "no_date"
        ),
    }
    booking_coverage = (
        bookings.groupBy(
            *(
                reason.otherwise("included").alias(kpi)
                for kpi, reason in exclusion_reasons.items()
            )
        )
        .agg(*metrics)
        .unpivot(["rows", "total_amount"], None, "kpi", "outcome")
    )

    customer_outcome = when(
        any_null(*kpis.CUSTOMER_IDENTITY_COLUMNS), "incomplete_customer"
    ).otherwise("included")
    customer_coverage = (
        bookings.groupBy("customer_id")
        .agg(*metrics)
        .join(
            customers.select("customer_id", customer_outcome.alias("outcome")),
            "customer_id",
            "left",
        )
        .fillna("unknown_customer", "outcome")
        .withColumn("kpi", lit("customer_value"))
    )
    return (
        union_all([booking_coverage, customer_coverage])
        .groupBy("kpi", "outcome")
        .agg(
            F.sum("rows").alias("booking_rows"),
            money_sum("total_amount").alias("booking_value"),
        )
    )
