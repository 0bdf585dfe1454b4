"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from innledger.plans.cleaning_sql import CLEAN_ROOMS, FLAGGED_PAYMENTS, cleaned_bookings
from innledger.plans.kpis_sql import (
    COLLECTION_RATE_BY_HOTEL,
    DEDUPLICATED_HOTELS,
    OVERBOOKED_PAIRS,
    revenue_by_day,
)
from innledger.plans.loads_sql import LANDED_RECORDS
from innledger.plans.updates_sql import LATEST_VERSIONS

STREAM_BRONZE_INGEST = f"""
SELECT file_path, table_name, count(*) FILTER (fits) AS loaded_rows,
    count(*) FILTER (NOT fits) AS quarantined_rows,
    coalesce(sum(list_count(fields)) FILTER (fits), 0)::BIGINT AS filled_count
FROM (SELECT *, len(fields) <= len(header) AS fits FROM ({LANDED_RECORDS}) WHERE record_no > 0)
GROUP BY file_path, table_name"""

STREAM_CLEAN_BOOKINGS = cleaned_bookings("(SELECT DISTINCT * FROM booking_changes)")

STREAM_PAYMENT_FLAGS = (
    f"SELECT * FROM ({FLAGGED_PAYMENTS}) WHERE dq_orphan OR dq_over_amount"
)

STREAM_DAILY_REVENUE = revenue_by_day(LATEST_VERSIONS)

STREAM_CANCELLATION_RATE = """
SELECT date_trunc('week', changed_at)::DATE AS week_start, source,
    count(*) FILTER (NOT late) AS message_count,
    count(*) FILTER (NOT late AND status = 'cancelled') AS cancelled_count,
    count(*) FILTER (late) AS late_count,
    if(message_count = 0, 0, 100 * cancelled_count / message_count) AS cancelled_pct
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 72 HOUR AS late FROM booking_changes)
WHERE source IS NOT NULL GROUP BY 1, 2"""

STREAM_COLLECTION_RATE = COLLECTION_RATE_BY_HOTEL

STREAM_OVERBOOKING_ALERTS = OVERBOOKED_PAIRS

PRICEABLE_MESSAGES = f"""
SELECT change_id, booking_id, m.hotel_id, room_id,
    (checkout_date - checkin_date)::INT AS duration_of_stay, total_amount
FROM ({STREAM_CLEAN_BOOKINGS}) m JOIN ({CLEAN_ROOMS}) USING (room_id)
JOIN ({DEDUPLICATED_HOTELS}) h ON h.hotel_id = m.hotel_id
WHERE checkin_date < checkout_date AND created_at <= checkin_date AND max_occupancy IS NOT NULL"""
