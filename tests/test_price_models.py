"""Evaluate the trained price models on held-out bookings against the nightly-rate baseline."""

import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import desc, explode, expr, lit
from innledger.operators import features
from innledger.operators.features import (
    MODEL_FEATURES,
    ROW_KEY,
    STAR_TABLES,
    TRAINING_COLUMNS,
    filter_by_split,
)
from innledger.plans import streams
from innledger.plans.baseline_sql import REGRESSION_METRICS
from innledger.plans.inputs import load_training_rows
from innledger.plans.streams_sql import PRICEABLE_MESSAGES
from innledger.pricing import anomalies, experiments
from innledger.pricing.rates import RateModel
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return load_training_rows(spark, data_dir, *TRAINING_COLUMNS, "split")


@pytest.fixture(scope="module")
def baseline_rmse(data_dir):
    return fetch_sql_rows(f"SELECT test_rmse FROM ({REGRESSION_METRICS})", data_dir)[0][
        0
    ]


def test_price_anomalies_flags_100x_price_but_not_normally_priced_long_stay(rows):
    model = RateModel.fit(filter_by_split(rows, "train"))
    one_night_df = model.predict(rows.filter("duration_of_stay = 1"))
    top_priced_df = one_night_df.orderBy(desc("predicted_price")).limit(1)
    long_stays_df = top_priced_df.select(
        "*", explode(lit([30, 3000])).alias("times")
    ).withColumns(
        {"duration_of_stay": lit(30), "total_amount": expr("times * predicted_price")}
    )
    results = anomalies.price_anomalies(
        model, long_stays_df.drop("predicted_price")
    ).collect()
    assert [row.anomaly for row in results] == ["none", "high"]
    assert results[0].predicted_price > 2 * model.encoding.price_range[1]


def test_stream_scores_each_priceable_message_once(spark, data_dir, baseline_rmse):
    scored = streams.stream_price_scoring(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored], fetch_sql_rows(PRICEABLE_MESSAGES, data_dir)
    )
    assert all(row.predicted_price > 0 for row in scored)
    assert (
        median(abs(row.price_difference) for row in scored if row.total_amount)
        < baseline_rmse
    )
