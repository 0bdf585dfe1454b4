"""Test quantiles and distributions against NumPy reference results."""

import random
from decimal import Decimal

import numpy as np
import pytest

from innledger.functions.rows import create_small_dataframe
from innledger.operators import distributions, features
from innledger.operators.quantiles import quantiles
from innledger.plans import model_input
from innledger.plans.inputs import load_clean_table
from innledger.plans.model_input_sql import VALID_ROWS
from innledger.schemas import MONEY
from tests.building import collect_column
from tests.comparing import assert_same_rows, fetch_sql_rows

_rng = random.Random(5)
SAMPLES = {
    "one value": [7.25],
    "two values": [-1.0, 2.5],
    "constant": [3.0] * 50,
    "hot value": [100.0] * 400 + [round(_rng.uniform(0, 200), 2) for _ in range(600)],
    "both signs": [round(_rng.gauss(0, 80), 2) for _ in range(1500)],
    "narrow and far": [round(9e9 + _rng.random(), 2) for _ in range(500)]
    + [0.01, 9.001e9],
}


def make_values_df(spark, values, data_type=MONEY):
    convert = float if data_type == "double" else lambda value: Decimal(f"{value:.2f}")
    return create_small_dataframe(
        spark, [(None,), *((convert(v),) for v in values)], f"x {data_type}"
    )


@pytest.mark.parametrize("kind", [MONEY, "double"])
@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_are_exact(spark, sample, kind):
    probabilities = [
        Decimal(p) for p in ("0", "0.01", "0.25", "0.33", "0.5", "0.99", "1")
    ]
    actual = quantiles(make_values_df(spark, SAMPLES[sample], kind), "x", probabilities)
    expected = np.quantile(SAMPLES[sample], [float(p) for p in probabilities])
    assert [float(value) for value in actual] == pytest.approx(
        expected, rel=1e-14, abs=1e-11
    )


def test_quantiles_distinguish_adjacent_doubles(spark):
    values = [1.0, float(np.nextafter(1.0, 2)), 1.0 + 1e-12, 1.0 + 1e-8, 1.001]
    actual = quantiles(
        make_values_df(spark, values, "double"), "x", [Decimal("0.25"), Decimal("0.5")]
    )
    assert actual == values[1:3]


def test_undefined_statistics_return_null_or_empty_results(spark):
    all_null_df = make_values_df(spark, [])
    assert quantiles(all_null_df, "x", [Decimal("0.5")]) == [None]
    assert distributions.compute_histogram(all_null_df, "x", 5).isEmpty()
    assert distributions.density(all_null_df, "x").isEmpty()
    assert distributions.density(make_values_df(spark, [4, 4]), "x").isEmpty()


def test_boxplot_stats_per_group(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    df = create_small_dataframe(
        spark, [*rows, (None, 1.0), ("constant", None)], "name string, x double"
    )
    expected = []
    for name, values in SAMPLES.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        whiskers = (min(inliers), max(inliers))
        expected.append(
            (name, len(values), q1, median, q3, *whiskers, len(values) - len(inliers))
        )
    assert_same_rows(distributions.compute_boxplot_stats(df, ["name"], "x"), expected)


def test_histogram_bins_are_right_open_except_last(spark):
    histogram_df = distributions.compute_histogram(
        make_values_df(spark, [0.1, 0.3, 0.3, 0.49, 0.6]), "x", 5
    )
    assert collect_column(histogram_df, "row_count", "bin_no") == [1, 0, 2, 1, 1]


def test_histogram_of_constant_column_has_unit_range(spark):
    histogram_df = distributions.compute_histogram(
        make_values_df(spark, [3, 3], "double"), "x", 2
    )
    assert_same_rows(histogram_df, [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)])


@pytest.mark.parametrize(("resolution", "tolerance"), [(None, 1e-12), (100, 1e-4)])
@pytest.mark.parametrize(
    "values", [SAMPLES["hot value"], [*SAMPLES["both signs"], 1e6]]
)
def test_density_matches_gaussian_kde(spark, values, resolution, tolerance):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    distances = (
        np.subtract.outer(np.linspace(min(values), max(values), 200), values)
        / bandwidth
    )
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    density_df = distributions.density(
        make_values_df(spark, values), "x", resolution=resolution
    )
    actual = collect_column(density_df, "density", "point_no")
    assert actual == pytest.approx(expected, abs=tolerance * expected.max())


def assert_quartiles_within_ranks(row, values, relative_error):
    sorted_values, count = sorted(values), len(values)
    for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        min_rank = int((p - relative_error) * count) - 1
        max_rank = int(np.ceil((p + relative_error) * count))
        assert (
            sorted_values[max(min_rank, 0)]
            <= estimate
            <= sorted_values[min(max_rank, count - 1)]
        )


def test_approx_fences_are_within_tolerance_and_outlier_count_is_exact(spark, data_dir):
    amounts = [
        x
        for (x,) in fetch_sql_rows(
            f"SELECT total_amount::DOUBLE FROM ({VALID_ROWS})", data_dir
        )
    ]
    row = model_input.approx_outlier_fences(spark, data_dir).first()
    assert_quartiles_within_ranks(row, amounts, 0.001)
    assert row.valid_rows == len(amounts)
    assert row.upper_bound == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
    assert row.outlier_count == sum(
        not row.lower_bound <= x <= row.upper_bound for x in amounts
    )


def test_approx_nightly_price_quartiles_are_within_tolerance(spark, data_dir):
    prices = {}
    for row in features.with_stay_features(
        load_clean_table(spark, data_dir, "bookings")
    ).collect():
        if row.hotel_id is not None and row.price_per_night:
            prices.setdefault((row.hotel_id, row.season), []).append(
                row.price_per_night
            )
    estimates = model_input.approx_hotel_price_quartiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        k: len(v) for k, v in prices.items()
    }
    for row in estimates:
        assert_quartiles_within_ranks(row, prices[row[:2]], 0.01)
