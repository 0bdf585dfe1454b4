"""DuckDB SQL equivalents of the KPIs and management reports, run on the raw tables."""

from innledger.plans.cleaning_sql import (
    CLEAN_BOOKINGS,
    CLEAN_CUSTOMERS,
    CLEAN_HOTELS,
    CLEAN_ROOMS,
    DEDUPLICATED_BOOKINGS,
)


def sum_or_zero(amount_expr: str) -> str:
    """Return SQL that sums a monetary expression, defaulting to 0 for empty or all-null input."""
    return f"coalesce(sum({amount_expr}), 0)::DECIMAL(22, 2)"


def revenue_by_day(bookings_query: str) -> str:
    """Return SQL that aggregates daily revenue from the cleaned rows of ``bookings_query``."""
    return f"""
    SELECT checkin_date AS date, {sum_or_zero("total_amount")} AS gross_revenue,
        count(booking_id) AS bookings_count
    FROM ({bookings_query}) WHERE status = 'confirmed' AND checkin_date IS NOT NULL
    GROUP BY checkin_date"""


DAILY_REVENUE = revenue_by_day(CLEAN_BOOKINGS)

CANCELLATION_RATE_BY_SOURCE = """
SELECT source, count(booking_id) AS total_bookings,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    if(total_bookings = 0, 0, round_even(cancelled / total_bookings * 100 * 100, 0) / 100)
        AS cancellation_rate_pct
FROM bookings WHERE source IS NOT NULL GROUP BY source"""

COLLECTION_RATE_BY_HOTEL = f"""
WITH booked AS (
    SELECT hotel_id, {sum_or_zero("total_amount")} AS total_bookings_value
    FROM ({CLEAN_BOOKINGS}) WHERE hotel_id IS NOT NULL GROUP BY hotel_id),
paid AS (
    SELECT hotel_id, sum(amount) AS paid FROM payments JOIN bookings USING (booking_id)
    GROUP BY hotel_id)
SELECT hotel_id, total_bookings_value, coalesce(paid, 0)::DECIMAL(22, 2) AS total_payments_value,
    if(total_bookings_value = 0, 0, total_payments_value / total_bookings_value) AS collection_rate
FROM booked LEFT JOIN paid USING (hotel_id)"""

OVERBOOKED_PAIRS = f"""
WITH stays AS ({CLEAN_BOOKINGS})
SELECT a.line_no AS line_no_1, b.line_no AS line_no_2, a.room_id,
    a.booking_id AS booking_id_1, b.booking_id AS booking_id_2,
    greatest(a.checkin_date, b.checkin_date) AS overlap_start,
    least(a.checkout_date, b.checkout_date) AS overlap_end
FROM stays a JOIN stays b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
    AND a.checkin_date < b.checkout_date AND b.checkin_date < a.checkout_date"""

OVERBOOKING_ALERTS = (
    f"SELECT * EXCLUDE (line_no_1, line_no_2) FROM ({OVERBOOKED_PAIRS})"
)

CUSTOMER_VALUE = f"""
SELECT customer_id, first_name, last_name, email, count(booking_id) AS bookings_count,
    {sum_or_zero("total_amount")} AS revenue_sum,
    if(bookings_count = 0, 0, revenue_sum / bookings_count) AS avg_ticket
FROM ({CLEAN_BOOKINGS}) JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
GROUP BY customer_id, first_name, last_name, email"""

_PERIOD_GRAINS = "(VALUES ('day', 10), ('month', 7), ('year', 4), ('all', 0)) AS grains (grain, width)"
_PERIOD_LABEL = "if(grain = 'all', 'all', left(checkin_date::VARCHAR, width))"

REVENUE_ROLLUP = f"""
SELECT coalesce(currency, 'unknown') AS currency, {_PERIOD_LABEL} AS period, grain,
    {sum_or_zero("total_amount")} AS gross_revenue, count(booking_id) AS bookings_count
FROM ({CLEAN_BOOKINGS}), {_PERIOD_GRAINS}
WHERE status = 'confirmed' AND checkin_date IS NOT NULL GROUP BY 1, 2, 3"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT source, {_PERIOD_LABEL} AS period, count(*) AS booking_rows,
    count(DISTINCT customer_id) AS customer_count
FROM ({CLEAN_BOOKINGS}), {_PERIOD_GRAINS}
WHERE grain <> 'day' AND source IS NOT NULL AND customer_id IS NOT NULL
    AND checkin_date IS NOT NULL
GROUP BY 1, 2"""

DEDUPLICATED_HOTELS = f"""
SELECT * FROM ({CLEAN_HOTELS})
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY line_no) = 1"""

HOTEL_MONTHLY_SCORECARD = f"""
WITH stays AS (
    SELECT *, (SELECT sum(amount) FROM payments p WHERE p.booking_id = b.booking_id) AS paid,
        line_no IN (SELECT unnest([line_no_1, line_no_2]) FROM ({OVERBOOKED_PAIRS})) AS overbooked
    FROM ({CLEAN_BOOKINGS}) b WHERE hotel_id IS NOT NULL AND checkin_date IS NOT NULL)
SELECT hotel_id, date_trunc('month', checkin_date)::DATE AS month_start, hotel_name, stars,
    count(*) AS booking_rows, count(*) FILTER (status = 'cancelled') AS cancelled_rows,
    {sum_or_zero("total_amount")} AS booked_value,
    {sum_or_zero("if(status = 'confirmed', total_amount, NULL)")} AS confirmed_revenue,
    {sum_or_zero("paid")} AS paid_value,
    if(booked_value = 0, 0, paid_value / booked_value) AS collection_rate,
    count(*) FILTER (overbooked) AS overbooked_rows
FROM stays LEFT JOIN ({DEDUPLICATED_HOTELS}) USING (hotel_id) GROUP BY 1, 2, 3, 4"""

BOOKING_PAYMENT_BALANCE = f"""
SELECT b.booking_id, b.hotel_id, b.status, b.total_amount, count(p.booking_id) AS payment_count,
    {sum_or_zero("amount")} AS paid_amount, max(transaction_date) AS last_payment_date,
    (b.total_amount - paid_amount)::DECIMAL(22, 2) AS balance,
    CASE WHEN balance IS NULL THEN 'no_total' WHEN balance = 0 THEN 'settled'
        WHEN balance < 0 THEN 'overpaid' WHEN paid_amount > 0 THEN 'part_paid'
        ELSE 'unpaid' END AS balance_state
FROM ({DEDUPLICATED_BOOKINGS}) b
LEFT JOIN (SELECT DISTINCT * FROM payments WHERE status IS DISTINCT FROM 'declined') p
    ON p.booking_id = b.booking_id
GROUP BY 1, 2, 3, 4"""

HOTEL_DAILY_OCCUPANCY = f"""
WITH known AS (SELECT * FROM ({CLEAN_ROOMS}) WHERE room_id IS NOT NULL),
sizes AS (SELECT hotel_id, count(*) AS room_count FROM known GROUP BY hotel_id),
nights AS (
    SELECT known.hotel_id, room_id, booking_id,
        checkin_date + unnest(range(checkout_date - checkin_date))::INT AS stay_date
    FROM ({CLEAN_BOOKINGS}) JOIN known USING (room_id)
    WHERE status = 'confirmed' AND booking_id IS NOT NULL),
claims AS (
    SELECT hotel_id, stay_date, count(DISTINCT booking_id) AS ids
    FROM nights GROUP BY hotel_id, stay_date, room_id)
SELECT hotel_id, stay_date, room_count, count(*) AS occupied_rooms,
    count(*) FILTER (ids > 1) AS overbooked_rooms, occupied_rooms / room_count AS occupancy_rate
FROM claims JOIN sizes USING (hotel_id) GROUP BY 1, 2, 3"""

HOTEL_MONTHLY_YIELD = f"""
WITH known AS (SELECT * FROM ({CLEAN_ROOMS}) WHERE room_id IS NOT NULL),
sizes AS (SELECT hotel_id, count(*) AS room_count FROM known GROUP BY hotel_id),
nights AS (
    SELECT known.hotel_id, checkin_date, (total_amount * 100)::BIGINT AS cents,
        checkout_date - checkin_date AS stay, unnest(range(checkout_date - checkin_date)) AS n
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM ({CLEAN_BOOKINGS}))
    JOIN known USING (room_id) WHERE status = 'confirmed')
SELECT hotel_id, date_trunc('month', checkin_date + n::INT)::DATE AS month_start,
    room_count * day(last_day(month_start)) AS available_nights, count(*) AS sold_nights,
    {sum_or_zero("(cents * (n + 1) // stay - cents * n // stay) * 0.01")} AS revenue,
    revenue / nullif(count(cents), 0) AS average_daily_rate,
    revenue / available_nights AS revenue_per_available_night
FROM nights JOIN sizes USING (hotel_id) GROUP BY 1, 2, room_count"""

TOP_CUSTOMERS_BY_HOTEL = f"""
WITH spend AS (
    SELECT hotel_id, customer_id, count(booking_id) AS bookings_count,
        {sum_or_zero("total_amount")} AS revenue_sum
    FROM ({CLEAN_BOOKINGS})
    WHERE hotel_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM ({CUSTOMER_VALUE}))
    GROUP BY hotel_id, customer_id)
SELECT hotel_id,
    row_number() OVER (PARTITION BY hotel_id ORDER BY revenue_sum DESC, customer_id)::INT
        AS customer_rank,
    customer_id, email, gdpr_optin, bookings_count, revenue_sum
FROM spend JOIN ({CLEAN_CUSTOMERS}) USING (customer_id) QUALIFY customer_rank <= 10"""

OVERBOOKING_CLUSTERS = f"""
WITH RECURSIVE alerts AS MATERIALIZED ({OVERBOOKING_ALERTS}),
links (room_id, booking_id, other, overlap_start, overlap_end) AS MATERIALIZED (
    SELECT * FROM alerts
    UNION SELECT room_id, booking_id_2, booking_id_1, overlap_start, overlap_end FROM alerts),
reach (room_id, booking_id, origin) AS (
    SELECT room_id, booking_id, booking_id FROM links
    GROUP BY room_id, booking_id HAVING booking_id < min(other)
    UNION SELECT room_id, other, origin FROM reach JOIN links USING (room_id, booking_id)),
members AS (SELECT room_id, booking_id, min(origin) AS cluster_id FROM reach GROUP BY 1, 2),
clusters AS (
    SELECT room_id, cluster_id, count(DISTINCT booking_id) AS cluster_size,
        min(overlap_start) AS conflict_start, max(overlap_end) AS conflict_end
    FROM members JOIN links USING (room_id, booking_id) GROUP BY 1, 2)
SELECT * FROM members JOIN clusters USING (room_id, cluster_id)"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, translate(trim(email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM customers WHERE customer_id IS NOT NULL AND contains(email, '@')),
personal AS MATERIALIZED (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY address) <= 20),
reach (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION SELECT b.customer_id, origin
    FROM reach JOIN personal a USING (customer_id) JOIN personal b USING (address)),
members AS (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY customer_id),
people AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size,
        {sum_or_zero("total_amount")} AS group_revenue
    FROM members LEFT JOIN ({CLEAN_BOOKINGS}) USING (customer_id) GROUP BY group_id)
SELECT * FROM members JOIN people USING (group_id)"""
