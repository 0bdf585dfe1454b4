"""DuckDB SQL equivalents of the incremental job outputs, recomputed from scratch."""

from innledger import schemas
from innledger.plans.cleaning_sql import (
    BLANK_EMAIL,
    CLEAN_BOOKINGS,
    CLEAN_CUSTOMERS,
    CLEAN_PAYMENTS,
    cleaned_bookings,
)
from innledger.plans.kpis_sql import DAILY_REVENUE, revenue_by_day
from innledger.plans.loads_sql import select_landed_records

LATEST_VERSIONS = f"""
SELECT * FROM ({cleaned_bookings("booking_changes")})
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1"""

BOOKINGS_UPSERT = f"""
SELECT line_no, NULL::BIGINT AS change_id, * EXCLUDE (line_no)
FROM ({CLEAN_BOOKINGS}) ANTI JOIN booking_changes USING (booking_id)
UNION ALL SELECT NULL, * EXCLUDE (changed_at, received_at) FROM ({LATEST_VERSIONS})"""

DAILY_REVENUE_INCREMENTAL = f"""
SELECT date, new.gross_revenue, new.bookings_count,
    old.gross_revenue AS previous_revenue, old.bookings_count AS previous_count,
    CASE WHEN old.date IS NULL THEN 'inserted' WHEN new.date IS NULL THEN 'deleted'
        WHEN (old.gross_revenue, old.bookings_count) = (new.gross_revenue, new.bookings_count)
        THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM ({DAILY_REVENUE}) old FULL JOIN ({revenue_by_day(BOOKINGS_UPSERT)}) new USING (date)"""

PAYMENT_FLAGS_REFRESH = f"""
SELECT * FROM (
    SELECT payment_id, booking_id, amount, total_amount AS booking_total,
        p.dq_orphan AS was_orphan, p.dq_over_amount AS was_over_amount,
        total_amount IS NULL AS dq_orphan, coalesce(amount > total_amount, false) AS dq_over_amount
    FROM ({CLEAN_PAYMENTS}) p JOIN ({LATEST_VERSIONS}) USING (booking_id))
WHERE was_orphan <> dq_orphan OR was_over_amount <> dq_over_amount"""

CUSTOMERS_INCREMENTAL_LOAD = f"""
SELECT customer_id, first_name, last_name, if({BLANK_EMAIL}, NULL, email) AS email, country,
    gdpr_optin, file_path
FROM (({CLEAN_CUSTOMERS}) UNION ALL BY NAME ({select_landed_records("customers", schemas.CUSTOMERS)}))
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_path IS NOT NULL, line_no) = 1"""
