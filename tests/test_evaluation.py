"""Edge-case tests for the baseline model and the evaluation metrics."""

from decimal import Decimal

import pytest

from innledger.functions.rows import create_small_dataframe
from innledger.plans import baseline, baseline_sql
from innledger.pricing import evaluation
from innledger.pricing.baseline import predict_baseline
from innledger.schemas import MONEY
from tests.building import collect_column
from tests.comparing import assert_same_rows, fetch_sql_rows


def make_scored_df(spark, *pairs, split="test"):
    rows = [(split, Decimal(actual), Decimal(predicted)) for actual, predicted in pairs]
    schema = f"split string, total_amount {MONEY}, predicted_price {MONEY}"
    return evaluation.with_residuals(create_small_dataframe(spark, rows, schema))


def test_baseline_rounds_half_up_falls_back_and_is_capped(spark):
    df = create_small_dataframe(
        spark,
        [
            (1, "train", None, Decimal("100.01"), 2),
            (2, "train", 5, Decimal("500.00"), 1),
            (3, "test", 3, Decimal("1.00"), 2),
            (4, "test", None, Decimal("1.00"), 300),
        ],
        f"line_no int, split string, stars int, total_amount {MONEY}, duration_of_stay int",
    )
    predictions = collect_column(predict_baseline(df, ["stars"]), "predicted_price")
    assert predictions == [Decimal("100.02"), 500, 400, 500]
    assert predict_baseline(df.filter("split = 'test'"), ["stars"]).isEmpty()


@pytest.mark.parametrize(
    ("pairs", "r2", "grade"),
    [
        ([], None, "poor"),
        ([(10, 10)], None, "poor"),
        ([(10, 10), (10, 10)], 1.0, "excellent"),
        ([(10, 10), (10, 11)], 0.0, "poor"),
        ([(10, 15), (30, 25)], 0.75, "good"),
        ([(10, 16), (30, 24)], 0.64, "fair"),
        ([(10, 30), (30, 10)], -3.0, "poor"),
    ],
)
def test_r2_and_grade(spark, pairs, r2, grade):
    metrics_df = evaluation.regression_metrics(make_scored_df(spark, *pairs))
    actual_df = metrics_df.select(
        "test_r2", "grade", "train_count", "r2_gap", "generalises"
    )
    assert_same_rows(actual_df, [(r2, grade, 0, None, False)])


def test_boundary_price_falls_in_higher_band(spark):
    scored_df = make_scored_df(
        spark, ("199.99", "198.99"), (200, 202), (500, 497), (1000, 1004)
    )
    expected = [
        ("Budget", 1, 1.0),
        ("Standard", 1, 2.0),
        ("Premium", 1, 3.0),
        ("Luxury", 1, 4.0),
    ]
    assert_same_rows(evaluation.error_by_price_band(scored_df), expected)


def test_equal_prices_share_a_quintile(spark):
    quintiles = evaluation.error_by_price_quintile(
        make_scored_df(spark, *[(10, 9)] * 9, (50, 40))
    )
    assert_same_rows(
        quintiles.select("label", "row_count", "std_error"),
        [("Molto Basso", 9, 0.0), ("Molto Alto", 1, None)],
    )


def test_constant_residuals_give_null_normality_stats_and_spread_ratio(spark):
    scored_df = make_scored_df(spark, *[("10.10", 10)] * 3, *[("20.10", 20)] * 3)
    assert_same_rows(evaluation.residual_normality(scored_df), [(6, *[None] * 5)])
    heteroskedasticity_df = evaluation.heteroskedasticity(scored_df)
    assert_same_rows(heteroskedasticity_df, [(10.0, 20.0, 3, 3, 0.0, 0.0, None, False)])


def test_diagnostics_handle_empty_input(spark):
    empty_df = make_scored_df(spark)
    assert_same_rows(evaluation.residual_summary(empty_df), [(0, *[None] * 6)])
    assert_same_rows(evaluation.residual_normality(empty_df), [(0, *[None] * 5)])
    assert_same_rows(evaluation.prediction_summary(empty_df), [(0, *[None] * 5)])
    heteroskedasticity_df = evaluation.heteroskedasticity(empty_df)
    assert_same_rows(
        heteroskedasticity_df, [(None, None, 0, 0, None, None, None, False)]
    )
    assert evaluation.residual_qq(empty_df).isEmpty()
    assert evaluation.error_by_price_quintile(empty_df).isEmpty()


def test_approximate_residual_density_is_close_to_exact_density(spark, data_dir):
    exact = sorted(fetch_sql_rows(baseline_sql.EXACT_RESIDUAL_DENSITY, data_dir))
    estimate = sorted(baseline.residual_density(spark, data_dir).collect())
    assert_same_rows([row[:3] for row in estimate], [row[:3] for row in exact])
    densities = [row[3] for row in exact]
    assert [row.density for row in estimate] == pytest.approx(
        densities, abs=max(densities) / 1000
    )
