"""DuckDB SQL equivalents of the baseline prediction and error queries, run on the raw tables."""

from statistics import NormalDist

from innledger.plans.kpis_sql import sum_or_zero
from innledger.plans.model_input_sql import (
    SPLIT_ROWS,
    box_stats,
    density,
    histogram,
    quantile,
    scatter,
)

_NIGHTLY_RATE = """((200 * sum(total_amount))::HUGEINT + sum(duration_of_stay))
    // (2 * sum(duration_of_stay)) * 0.01"""

BASELINE_PRICE_PREDICTIONS = f"""
WITH stays AS MATERIALIZED ({SPLIT_ROWS}),
train AS (SELECT * FROM stays WHERE split = 'train'),
overall AS (SELECT {_NIGHTLY_RATE} AS fallback, max(total_amount) AS cap FROM train HAVING count(*) > 0),
rates AS (SELECT stars, room_type_desc, season, {_NIGHTLY_RATE} AS rate FROM train GROUP BY 1, 2, 3)
SELECT line_no, hotel_line_no, hotel_id, split, total_amount,
    coalesce(rate, fallback)::DECIMAL(12, 2) AS nightly_rate,
    least(nightly_rate::DECIMAL(24, 2) * duration_of_stay, cap)::DECIMAL(12, 2) AS predicted_price,
    (total_amount - predicted_price)::DECIMAL(12, 2) AS price_difference,
    100 * price_difference / total_amount AS price_difference_pct
FROM overall, stays s LEFT JOIN rates r ON s.stars IS NOT DISTINCT FROM r.stars
    AND s.room_type_desc IS NOT DISTINCT FROM r.room_type_desc AND s.season = r.season"""

_TEST_PREDICTIONS = f"SELECT * FROM ({BASELINE_PRICE_PREDICTIONS}) WHERE split = 'test'"

_SPLIT_METRICS = ", ".join(
    f"""(SELECT count(*) AS n, sqrt(avg(pow(price_difference, 2))) AS rmse,
        avg(abs(price_difference)) AS mae,
        CASE WHEN n < 2 THEN NULL WHEN min(total_amount) = max(total_amount) THEN (rmse = 0)::INT
            ELSE 1 - pow(rmse, 2) / var_pop(total_amount) END AS r2
    FROM scored WHERE split = '{split}') AS {split}""" for split in ("train", "test")
)

REGRESSION_METRICS = f"""
WITH scored AS MATERIALIZED ({BASELINE_PRICE_PREDICTIONS})
SELECT train.n AS train_count, test.n AS test_count, train.r2 AS train_r2, test.r2 AS test_r2,
    train.rmse AS train_rmse, test.rmse AS test_rmse, train.mae AS train_mae, test.mae AS test_mae,
    train.r2 - test.r2 AS r2_gap, test.rmse - train.rmse AS rmse_gap,
    test.mae - train.mae AS mae_gap,
    CASE WHEN test.r2 > 0.8 THEN 'excellent' WHEN test.r2 > 0.7 THEN 'good'
        WHEN test.r2 > 0.5 THEN 'fair' ELSE 'poor' END AS grade,
    coalesce(abs(r2_gap) < 0.05, false) AS generalises
FROM {_SPLIT_METRICS}"""

RESIDUAL_SUMMARY = f"""
SELECT count(*) AS test_count, avg(price_difference) AS residual_mean,
    stddev_samp(price_difference) AS residual_std, abs(residual_mean) < 10 AS unbiased,
    least(min(total_amount), min(predicted_price)) AS range_min,
    greatest(max(total_amount), max(predicted_price)) AS range_max,
    sqrt(avg(pow(price_difference, 2))) AS rmse
FROM ({_TEST_PREDICTIONS})"""

RESIDUAL_NORMALITY = f"""
WITH centred AS (SELECT price_difference - avg(price_difference) OVER () AS d FROM ({_TEST_PREDICTIONS})),
moments AS (
    SELECT count(*) AS test_count, if(min(d) < max(d), avg(pow(d, 2)), NULL) AS m2,
        avg(pow(d, 3)) AS m3, avg(pow(d, 4)) AS m4
    FROM centred)
SELECT test_count, m3 / pow(m2, 1.5) AS skewness, m4 / pow(m2, 2) - 3 AS excess_kurtosis,
    test_count / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4) AS jb_statistic,
    if(exp(-jb_statistic / 2) < 1e-300, 0, exp(-jb_statistic / 2)) AS p_value,
    p_value > 0.05 AS is_normal
FROM moments"""

_PERCENTILES = [percent / 100 for percent in range(1, 100)]

RESIDUAL_QQ = f"""
WITH points AS (
    SELECT unnest(range(1, 100))::INT AS percent_no,
        unnest({[repr(NormalDist().inv_cdf(p)) for p in _PERCENTILES]})::DOUBLE AS normal_quantile,
        unnest(quantile_cont(price_difference::DOUBLE, {_PERCENTILES})) AS residual_quantile
    FROM ({_TEST_PREDICTIONS}) HAVING count(*) > 0)
SELECT *, regr_slope(residual_quantile, normal_quantile) OVER () AS slope,
    regr_intercept(residual_quantile, normal_quantile) OVER () AS intercept
FROM points"""

RESIDUAL_HISTOGRAM = histogram(_TEST_PREDICTIONS, "price_difference", 30)

EXACT_RESIDUAL_DENSITY = density(_TEST_PREDICTIONS, "price_difference", "residual")

PREDICTION_SCATTER = scatter(
    _TEST_PREDICTIONS,
    [("total_amount", "predicted_price"), ("predicted_price", "price_difference")],
)

HETEROSKEDASTICITY = f"""
WITH held_out AS MATERIALIZED ({_TEST_PREDICTIONS}),
cuts AS (
    SELECT {quantile("predicted_price", 0.33)} AS low, {quantile("predicted_price", 0.67)} AS high
    FROM held_out)
SELECT max(low)::DOUBLE AS low_cut, max(high)::DOUBLE AS high_cut,
    count(*) FILTER (predicted_price <= low) AS low_count,
    count(*) FILTER (predicted_price >= high) AS high_count,
    stddev_samp(price_difference) FILTER (predicted_price <= low) AS low_std,
    stddev_samp(price_difference) FILTER (predicted_price >= high) AS high_std,
    high_std / nullif(low_std, 0) AS std_ratio, coalesce(std_ratio > 2, false) AS is_heteroskedastic
FROM held_out, cuts"""

_ERRORS_BY_QUINTILE = f"""
WITH held_out AS MATERIALIZED ({_TEST_PREDICTIONS}),
edges AS (
    SELECT quantile_cont(total_amount::DOUBLE, [0.2, 0.4, 0.6, 0.8])::DECIMAL(18, 4)[] AS edges
    FROM held_out)
SELECT (1 + len(list_filter(edges, lambda edge: edge < total_amount)))::INT AS quintile,
    ['Molto Basso', 'Basso', 'Medio', 'Alto', 'Molto Alto'][quintile] AS label,
    abs(price_difference) AS x
FROM held_out, edges"""

ERROR_BY_PRICE_QUINTILE = box_stats(_ERRORS_BY_QUINTILE, "quintile, label")

ERROR_BY_PRICE_BAND = f"""
SELECT CASE WHEN total_amount < 200 THEN 'Budget' WHEN total_amount < 500 THEN 'Standard'
        WHEN total_amount < 1000 THEN 'Premium' ELSE 'Luxury' END AS price_band,
    count(*) AS row_count, avg(abs(price_difference)) AS mae
FROM ({BASELINE_PRICE_PREDICTIONS}) GROUP BY price_band"""

PREDICTION_SUMMARY = f"""
SELECT count(*) AS row_count, avg(total_amount) AS mean_actual,
    avg(predicted_price) AS mean_predicted, avg(price_difference) AS mean_difference,
    avg(price_difference_pct) AS mean_difference_pct, avg(abs(price_difference)) AS mae
FROM ({BASELINE_PRICE_PREDICTIONS})"""

HOTEL_PRICE_GAP = f"""
SELECT hotel_id, count(*) AS row_count, {sum_or_zero("total_amount")} AS actual_value,
    {sum_or_zero("predicted_price")} AS expected_value,
    (actual_value - expected_value)::DECIMAL(22, 2) AS price_gap,
    100 * price_gap / actual_value AS price_gap_pct,
    count(*) FILTER (price_difference < 0) AS underpriced_rows
FROM ({BASELINE_PRICE_PREDICTIONS}) GROUP BY hotel_id"""
