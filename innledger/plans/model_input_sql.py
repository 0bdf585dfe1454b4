"""DuckDB SQL equivalents of the price model's input and its profiles, over the raw tables."""

from collections.abc import Iterable

from innledger.operators.features import MODEL_FEATURES, NUMERIC_FEATURES
from innledger.operators.profiling import CORRELATED_FEATURES
from innledger.plans.cleaning_sql import (
    CLEAN_BOOKINGS,
    CLEAN_TABLES,
    parse_booking_dates,
)


def quantile(amount_col: str, probability: float | str) -> str:
    """Build SQL for an interpolated quantile of a money column, to four decimal places."""
    return f"quantile_cont({amount_col}::DOUBLE, {probability})::DECIMAL(18, 4)"


def histogram(query: str, amount_col: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram that compares each value with each bin's edges."""
    return f"""
    WITH items AS MATERIALIZED (SELECT {amount_col} AS x FROM ({query})),
    extent AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
            max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM items)
    SELECT n::INT AS bin_no, lo + (n - 1) * ((hi - lo) / {num_bins}) AS bin_start,
        lo + n * ((hi - lo) / {num_bins}) AS bin_end,
        count(*) FILTER ((x - lo) * {num_bins} >= (n - 1) * (hi - lo)
            AND ((x - lo) * {num_bins} < n * (hi - lo) OR n = {num_bins})) AS row_count
    FROM items, extent, range(1, {num_bins} + 1) AS bins (n) GROUP BY n, lo, hi"""


def scatter(query: str, axes: Iterable[tuple[str, str]]) -> str:
    """Build SQL for scatter plots binned on a 30x30 grid, computed in integer hundredths."""
    points_sql = " UNION ALL ".join(
        f"""SELECT '{x}' AS x_name, '{y}' AS y_name, ({x}::DECIMAL(18, 2) * 100)::HUGEINT AS x,
            ({y}::DECIMAL(18, 2) * 100)::HUGEINT AS y FROM items"""
        for x, y in axes
    )
    bin_exprs = ", ".join(
        f"""least(30, 1 + coalesce(30 * ({axis} - min({axis}) OVER plot)
            // nullif(max({axis}) OVER plot - min({axis}) OVER plot, 0), 15))::INT AS {axis}_bin"""
        for axis in "xy"
    )
    return f"""
    WITH items AS MATERIALIZED ({query}),
    cells AS (SELECT *, {bin_exprs} FROM ({points_sql}) WINDOW plot AS (PARTITION BY x_name, y_name))
    SELECT x_name, y_name, x_bin, y_bin, count(*) AS row_count, avg(x) / 100 AS x_mean,
        avg(y) / 100 AS y_mean
    FROM cells WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""


def density(query: str, amount_col: str, point_alias: str) -> str:
    """Build SQL for an exact Gaussian kernel density evaluated at 200 points."""
    return f"""
    WITH items AS MATERIALIZED (SELECT {amount_col}::DOUBLE AS x FROM ({query})),
    grid AS (
        SELECT n::INT AS point_no, lo + (n - 1) * (hi - lo) / 199 AS {point_alias}, bandwidth
        FROM (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
            FROM items), range(1, 201) AS points (n)
        WHERE lo < hi)
    SELECT point_no, {point_alias}, bandwidth,
        avg(exp(-pow(({point_alias} - x) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid, items GROUP BY 1, 2, 3"""


def box_stats(query: str, keys: str) -> str:
    """Build SQL for box plot statistics of money column ``x`` in ``query``, grouped by ``keys``."""
    is_inlier = "x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)"
    return f"""
    WITH items AS MATERIALIZED ({query}),
    boxes AS (
        SELECT {keys}, {quantile("x", 0.25)} AS low, {quantile("x", 0.5)} AS middle,
            {quantile("x", 0.75)} AS high
        FROM items GROUP BY {keys})
    SELECT {keys}, count(*) AS row_count, avg(x) AS mean_error, stddev_samp(x) AS std_error,
        low::DOUBLE AS q1, middle::DOUBLE AS median, high::DOUBLE AS q3,
        min(x) FILTER ({is_inlier}) AS whisker_low, max(x) FILTER ({is_inlier}) AS whisker_high,
        count(*) FILTER (NOT {is_inlier}) AS outlier_count
    FROM items JOIN boxes USING ({keys}) GROUP BY {keys}, low, middle, high"""


BOOKING_STAR_JOIN = """
SELECT b.line_no, r.line_no AS room_line_no, h.line_no AS hotel_line_no,
    c.line_no AS customer_line_no, b.* EXCLUDE (line_no), room_type_code, room_type_desc,
    max_occupancy, hotel_name, stars, h.country AS hotel_country, first_name, last_name, email,
    c.country AS customer_country, gdpr_optin
FROM bookings b JOIN rooms r ON r.room_id = b.room_id JOIN hotels h ON h.hotel_id = b.hotel_id
JOIN customers c ON c.customer_id = b.customer_id"""

_FEATURES = """
(checkout_date - checkin_date)::INT AS duration_of_stay, month(checkin_date)::INT AS booking_month,
quarter(checkin_date)::INT AS booking_quarter,
(isodow(checkin_date) - 1)::INT AS day_of_week_checkin,
if(isodow(checkin_date) > 5, 1, 0) AS is_weekend,
coalesce(['Winter', 'Spring', 'Summer'][month(checkin_date) % 12 // 3 + 1], 'Autumn') AS season,
(checkin_date - created_at)::INT AS days_in_advance,
total_amount / nullif(checkout_date - checkin_date, 0) AS price_per_night"""

BOOKING_FEATURES = f"SELECT line_no, booking_id, {_FEATURES} FROM ({CLEAN_BOOKINGS})"

_SILVER_TABLES = ", ".join(
    f"{name} AS ({CLEAN_TABLES[name]})"
    for name in ("bookings", "rooms", "hotels", "customers")
)
_JOINED = {
    "raw": f"WITH bookings AS ({parse_booking_dates('bookings')}) {BOOKING_STAR_JOIN}",
    "silver": f"WITH {_SILVER_TABLES} {BOOKING_STAR_JOIN}",
}


def _select_valid_rows(layer: str) -> str:
    return f"""
    SELECT line_no, hotel_line_no, booking_id, customer_id, hotel_id, room_id, status, nights,
        total_amount, {", ".join(MODEL_FEATURES)}, hotel_country
    FROM (SELECT *, {_FEATURES} FROM ({_JOINED[layer]}))
    WHERE total_amount > 0 AND duration_of_stay > 0 AND days_in_advance >= 0
        AND max_occupancy IS NOT NULL"""


_IQR_BOUNDS = f"""
SELECT {quantile("total_amount", 0.25)} AS q1, {quantile("total_amount", 0.75)} AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM valid"""

VALID_ROWS = _select_valid_rows("silver")

PRICE_TRAINING_ROWS = f"""
WITH valid AS MATERIALIZED ({VALID_ROWS})
SELECT valid.* FROM valid, ({_IQR_BOUNDS}) WHERE total_amount BETWEEN lower_bound AND upper_bound"""

TRAINING_ROW_FUNNEL = " UNION ALL ".join(
    f"""(WITH valid AS MATERIALIZED ({_select_valid_rows(layer)})
    SELECT '{layer}' AS input_layer, (SELECT count(*) FROM bookings) AS booking_rows,
        (SELECT count(*) FROM ({join_query})) AS joined_rows,
        (SELECT count(*) FROM valid) AS valid_rows,
        f.q1::DOUBLE AS q1, f.q3::DOUBLE AS q3, f.lower_bound::DOUBLE AS lower_bound,
        f.upper_bound::DOUBLE AS upper_bound,
        (SELECT count(*) FROM valid WHERE total_amount NOT BETWEEN f.lower_bound AND f.upper_bound)
            AS outliers_removed,
        (SELECT count(*) FROM valid WHERE total_amount BETWEEN f.lower_bound AND f.upper_bound)
            AS kept_rows
    FROM ({_IQR_BOUNDS}) f)""" for layer, join_query in _JOINED.items()
)

SPLIT_ROWS = f"""
SELECT *, if(left(md5('42:' || booking_id), 8) < '33333333', 'test', 'train') AS split
FROM ({PRICE_TRAINING_ROWS})"""

TRAIN_TEST_SPLIT = (
    f"SELECT line_no, hotel_line_no, booking_id, split FROM ({SPLIT_ROWS})"
)

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}_z"""
    for name in NUMERIC_FEATURES
)

STANDARD_SCALE = (
    f"SELECT line_no, hotel_line_no, split, {_Z_SCORES} FROM ({SPLIT_ROWS})"
)

ONE_HOT_ENCODE = f"""
WITH cells AS MATERIALIZED (
    SELECT line_no, hotel_line_no, split, unnest([1, 2, 3]) AS block,
        unnest([room_type_desc, season, is_weekend::VARCHAR]) AS category
    FROM ({SPLIT_ROWS})),
vector AS (
    SELECT block, category, row_number() OVER (ORDER BY block, category NULLS LAST) - 1 AS slot
    FROM cells WHERE split = 'train' GROUP BY block, category)
SELECT line_no, hotel_line_no, split, (SELECT count(*)::INT FROM vector) AS vector_size,
    max(slot) FILTER (c.block = 1)::INT AS room_type_position,
    max(slot) FILTER (c.block = 2)::INT AS season_position,
    max(slot) FILTER (c.block = 3)::INT AS weekend_position
FROM cells c LEFT JOIN vector v ON c.block = v.block AND c.category IS NOT DISTINCT FROM v.category
GROUP BY 1, 2, 3"""

_TRAINING_CTE = f"WITH training AS MATERIALIZED ({PRICE_TRAINING_ROWS}) "

FEATURE_NULL_PROFILE = _TRAINING_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, missing_count > 0 AS has_missing
    FROM training""" for name in MODEL_FEATURES
)

TARGET_PROFILE = f"""{_TRAINING_CTE}
SELECT count(*) AS row_count, avg(total_amount) AS mean_amount,
    median(total_amount::DOUBLE) AS median_amount, min(total_amount) AS min_amount,
    max(total_amount) AS max_amount, stddev_samp(total_amount) AS std_amount
FROM training"""

FEATURE_CORRELATIONS = _TRAINING_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count({name}) AS pair_count,
        nullif(corr({name}, total_amount), 'NaN') AS correlation FROM training"""
    for name in CORRELATED_FEATURES
)

PRICE_HISTOGRAM = histogram(PRICE_TRAINING_ROWS, "total_amount", 50)

PRICE_DENSITY = density(PRICE_TRAINING_ROWS, "total_amount", "price")

PRICE_SCATTER = scatter(
    PRICE_TRAINING_ROWS, [(x, "total_amount") for x in CORRELATED_FEATURES]
)

_PRICES_BY_CATEGORY = f"""
UNPIVOT (
    SELECT total_amount AS x, room_type_desc, hotel_country, season, status, 'all' AS "all"
    FROM ({PRICE_TRAINING_ROWS}))
ON COLUMNS(* EXCLUDE (x)) INTO NAME dimension VALUE category"""

PRICE_BOX_STATS = f"""
SELECT * EXCLUDE (mean_error, std_error)
FROM ({box_stats(_PRICES_BY_CATEGORY, "dimension, category")})"""
