"""Date expressions for seasons, weekends and reporting periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    format_string,
    lit,
    unix_date,
    weekday,
    when,
    year,
)

SATURDAY = 5
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def season(month: Column) -> Column:
    """Map a month number to its meteorological season. Null or invalid months map to autumn."""
    return (
        when(month.isin(12, 1, 2), "Winter")
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .otherwise("Autumn")
    )


def is_weekend(date_col: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including for null dates."""
    return when(weekday(date_col) >= SATURDAY, 1).otherwise(0)


def week_start(datetime_col: Column) -> Column:
    """Truncate a date or timezone-naive timestamp to the Monday that starts its week."""
    date_col = datetime_col.cast("date")
    return date_sub(date_col, weekday(date_col))


def month_label(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return format_string("%04d-%02d", year(date_col), F.month(date_col))


def year_label(date_col: Column) -> Column:
    """Format a date as ``YYYY``."""
    return format_string("%04d", year(date_col))


def get_date_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the min and max dates in ``column`` as literals for scan pruning; null if none."""
    min_day, max_day = df.agg(
        F.min(unix_date(column)), F.max(unix_date(column))
    ).first()
    return date_from_unix_date(lit(min_day)), date_from_unix_date(lit(max_day))
