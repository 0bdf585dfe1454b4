"""DuckDB SQL equivalents of the exactly reproducible pricing results, over the raw tables."""

from innledger.plans.cleaning_sql import CLEAN_BOOKINGS, CLEAN_ROOMS
from innledger.plans.kpis_sql import DEDUPLICATED_HOTELS

_ELASTICITY_IF_VALID_FIT = """CASE WHEN count(*) >= 1000 AND min(x) < max(x) AND regr_slope(y, x) < 0
    AND regr_intercept(y, x) > 0 THEN regr_slope(y, x) / regr_intercept(y, x) END"""

PRICE_ELASTICITY = f"""
WITH rated AS (
    SELECT hotel_id, coalesce(stars, 0) AS stars FROM ({DEDUPLICATED_HOTELS}) WHERE hotel_id IS NOT NULL),
seasons (number, season) AS (VALUES (0, 'Winter'), (1, 'Spring'), (2, 'Summer'), (3, 'Autumn')),
counted AS (
    SELECT stars, month(checkin_date) % 12 // 3 AS number, booked::INT AS y,
        (offered_price * 100) / (list_price * 100) - 1 AS x
    FROM (SELECT DISTINCT * FROM price_offers) JOIN rated USING (hotel_id)
    WHERE shown_at < '2024-07-01' AND checkin_date IS NOT NULL AND booked IS NOT NULL
        AND list_price > 0 AND 2 * offered_price >= list_price AND offered_price <= 2 * list_price),
fits AS (
    SELECT stars, number, count(*) AS offers, sum(y) AS booked, {_ELASTICITY_IF_VALID_FIT} AS own
    FROM counted GROUP BY stars, number),
cells AS (
    FROM (SELECT DISTINCT stars FROM rated), seasons, (SELECT {_ELASTICITY_IF_VALID_FIT} AS overall FROM counted))
SELECT stars, season, coalesce(offers, 0) AS offer_count,
    coalesce(booked, 0)::BIGINT AS booked_count, coalesce(own, overall, -1) AS elasticity,
    CASE WHEN own IS NOT NULL THEN 'group' WHEN overall IS NOT NULL THEN 'overall'
        ELSE 'default' END AS basis
FROM cells LEFT JOIN fits USING (stars, number)"""

# Same rows as the demand forecast, with actual later bookings instead of expected bookings.
ACTUAL_ROOM_DEMAND = f"""
WITH typed AS (
    SELECT room_id, hotel_id, room_type_desc FROM ({CLEAN_ROOMS})
    WHERE room_id IS NOT NULL AND room_type_desc IS NOT NULL
        AND hotel_id IN (SELECT hotel_id FROM ({DEDUPLICATED_HOTELS}))),
stays AS (
    SELECT typed.*, checkin_date, checkout_date, status, created_at < '2024-07-01' AS known
    FROM (FROM ({CLEAN_BOOKINGS}) WHERE booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY line_no) = 1)
    JOIN typed USING (room_id)),
nights AS (
    SELECT hotel_id, room_type_desc, checkin_date + n::INT AS stay_date,
        count(DISTINCT room_id) FILTER (known AND status = 'confirmed') AS taken,
        count(*) FILTER (NOT known) AS later
    FROM (SELECT *, unnest(range(checkout_date - checkin_date)) AS n FROM stays) GROUP BY ALL),
rates AS (
    SELECT hotel_id, count(*) FILTER (status = 'cancelled') / count(*) AS rate
    FROM stays WHERE known GROUP BY hotel_id),
cells AS (
    SELECT hotel_id, room_type_desc, DATE '2024-07-01' + n::INT AS stay_date, count(*) AS room_count
    FROM typed, range(180) AS days (n) GROUP BY ALL)
SELECT hotel_id, room_type_desc, stay_date, room_count,
    room_count - coalesce(taken, 0) AS free_rooms, coalesce(rate, 0) AS cancel_rate,
    coalesce(later, 0) AS later_bookings
FROM cells LEFT JOIN nights USING (hotel_id, room_type_desc, stay_date)
LEFT JOIN rates USING (hotel_id)"""
