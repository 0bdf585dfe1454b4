"""DuckDB SQL equivalents of the cleaning and data quality queries, run on the raw tables."""

from innledger import schemas


def parse_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a strict YYYY-MM-DD date, or NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


BLANK_EMAIL = r"regexp_full_match(email, '[\t-\r\x{85}\p{Z}]*')"
_VALID_CURRENCY = "coalesce(currency IN ('EUR', 'USD', 'GBP'), false)"


def parse_booking_dates(table: str) -> str:
    """Return SQL that selects from ``table`` with the three booking date columns parsed."""
    date_exprs = ", ".join(
        f"{parse_date(column)} AS {column}" for column in schemas.BOOKING_DATES
    )
    return f"SELECT * REPLACE ({date_exprs}) FROM {table}"


def cleaned_bookings(table: str) -> str:
    """Return SQL that applies the booking cleaning rules to ``table``."""
    return f"""
    SELECT * REPLACE (
        if(checkin_date > checkout_date, checkout_date, checkin_date) AS checkin_date,
        if(checkin_date > checkout_date, checkin_date, checkout_date) AS checkout_date,
        if({_VALID_CURRENCY}, currency, NULL) AS currency,
        if(total_amount >= 0, total_amount, NULL) AS total_amount)
    FROM ({parse_booking_dates(table)})"""


CLEAN_HOTELS = "SELECT * FROM hotels WHERE country IS DISTINCT FROM 'XX'"

CLEAN_ROOMS = """
SELECT * FROM rooms QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY line_no) = 1"""

CLEAN_CUSTOMERS = f"""
SELECT * REPLACE (if({BLANK_EMAIL}, NULL, email) AS email) FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1"""

CLEAN_BOOKINGS = cleaned_bookings("bookings")

DEDUPLICATED_BOOKINGS = f"""
SELECT * FROM ({CLEAN_BOOKINGS}) WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY line_no) = 1"""

FLAGGED_PAYMENTS = f"""
SELECT p.*, b.total_amount IS NULL AS dq_orphan,
    coalesce(p.amount > b.total_amount, false) AS dq_over_amount, b.total_amount AS booking_total
FROM (SELECT * REPLACE (if({_VALID_CURRENCY}, currency, NULL) AS currency) FROM payments) p
LEFT JOIN ({DEDUPLICATED_BOOKINGS}) b ON p.booking_id = b.booking_id"""

CLEAN_PAYMENTS = f"SELECT * EXCLUDE (booking_total) FROM ({FLAGGED_PAYMENTS})"

CLEAN_TABLES = {
    "hotels": CLEAN_HOTELS,
    "rooms": CLEAN_ROOMS,
    "customers": CLEAN_CUSTOMERS,
    "bookings": CLEAN_BOOKINGS,
    "payments": CLEAN_PAYMENTS,
}


def _format_list_difference(names: str, excluded_names: str) -> str:
    difference = (
        f"list_filter({names}, lambda name: NOT list_contains({excluded_names}, name))"
    )
    return f"coalesce(array_to_string(list_sort({difference}), ','), '')"


LOAD_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        len(found)::INT AS column_count, {_format_list_difference("expected", "found")} AS missing_columns,
        {_format_list_difference("found", "expected")} AS extra_columns
    FROM (SELECT list(column_name) AS found, {list(schemas.RAW_TABLES[table])} AS expected
        FROM (DESCRIBE {table}))""" for table in schemas.TABLES
)

QUALITY_RULE_REPORT = f"""
WITH typed AS ({parse_booking_dates("bookings")}), flagged AS ({CLEAN_PAYMENTS}),
verdicts (table_name, rule, failed) AS (
    SELECT 'hotels', 'invalid_country', country = 'XX' FROM hotels
    UNION ALL SELECT 'rooms', 'repeated_id', row_number() OVER (PARTITION BY room_id) > 1 FROM rooms
    UNION ALL SELECT 'customers', 'repeated_id', row_number() OVER (PARTITION BY customer_id) > 1
        FROM customers
    UNION ALL SELECT 'customers', 'blank_email', {BLANK_EMAIL} FROM customers
    UNION ALL SELECT 'bookings', 'missing_stay_date', checkin_date IS NULL OR checkout_date IS NULL
        FROM typed
    UNION ALL SELECT 'bookings', 'swapped_dates', checkin_date > checkout_date FROM typed
    UNION ALL SELECT 'bookings', 'negative_amount', total_amount < 0 FROM bookings
    UNION ALL SELECT 'bookings', 'invalid_currency', NOT {_VALID_CURRENCY} FROM bookings
    UNION ALL SELECT 'payments', 'invalid_currency', NOT {_VALID_CURRENCY} FROM payments
    UNION ALL SELECT 'payments', 'orphan', dq_orphan FROM flagged
    UNION ALL SELECT 'payments', 'over_amount', dq_over_amount FROM flagged)
SELECT table_name, rule, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
    100.0::DOUBLE * failed_rows / checked_rows AS failed_pct
FROM verdicts GROUP BY table_name, rule"""

PRIMARY_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, if({key} IS NULL, 'missing', 'repeated') AS problem,
        coalesce({key}, '') AS id_value, count(*) AS row_count,
        count(DISTINCT ({", ".join(schemas.TABLES[table])})) AS version_count
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in schemas.PRIMARY_KEYS.items()
)

FOREIGN_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{child}.{schemas.PRIMARY_KEYS[parent]}' AS reference, count(*) AS child_rows,
        count(*) - count(id) AS null_rows, count(id) FILTER (absent) AS orphan_rows,
        count(DISTINCT id) FILTER (absent) AS orphan_ids
    FROM (SELECT c.{schemas.PRIMARY_KEYS[parent]} AS id, NOT EXISTS (
            SELECT 1 FROM ({CLEAN_TABLES[parent]}) p
            WHERE p.{schemas.PRIMARY_KEYS[parent]} = c.{schemas.PRIMARY_KEYS[parent]}) AS absent
        FROM ({CLEAN_TABLES[child]}) c)"""
    for child, parent in schemas.FOREIGN_KEYS
)

BOOKINGS_REPAIR_LOG = " UNION ALL ".join(
    f"""SELECT line_no, '{column}' AS column_name, r.booking_id,
        if(c.{column} IS NULL, '{reason}', 'swapped_dates') AS reason,
        r.{column}::VARCHAR AS old_value, c.{column}::VARCHAR AS new_value
    FROM bookings r JOIN ({CLEAN_BOOKINGS}) c USING (line_no)
    WHERE r.{column}::VARCHAR IS DISTINCT FROM c.{column}::VARCHAR"""
    for column, reason in {
        "created_at": "unreadable_date",
        "checkin_date": "unreadable_date",
        "checkout_date": "unreadable_date",
        "total_amount": "negative_amount",
        "currency": "invalid_currency",
    }.items()
)

GOLD_COVERAGE_REPORT = f"""
WITH outcomes AS (
    SELECT total_amount,
        CASE WHEN status IS DISTINCT FROM 'confirmed' THEN 'not_confirmed'
            WHEN checkin_date IS NULL THEN 'no_date' ELSE 'included' END AS daily_revenue,
        if(source IS NULL, 'no_source', 'included') AS cancellation_rate_by_source,
        if(hotel_id IS NULL, 'no_hotel', 'included') AS collection_rate_by_hotel,
        CASE WHEN room_id IS NULL OR booking_id IS NULL THEN 'no_id'
            WHEN checkin_date IS NULL OR checkout_date IS NULL THEN 'no_date'
            ELSE 'included' END AS overbooking_alerts,
        CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL
            THEN 'incomplete_customer' ELSE 'included' END AS customer_value
    FROM ({CLEAN_BOOKINGS}) b LEFT JOIN ({CLEAN_CUSTOMERS}) c ON b.customer_id = c.customer_id)
SELECT kpi, outcome, count(*) AS booking_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS booking_value
FROM (UNPIVOT outcomes ON COLUMNS(* EXCLUDE (total_amount)) INTO NAME kpi VALUE outcome)
GROUP BY kpi, outcome"""
