"""Tests that holdout data does not leak into the models. The job tests cover model accuracy."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, date_sub, lit, when

from salestrata.models.forecast import HORIZON_DAYS, forecast_latest_weeks
from salestrata.models.reorder import score_reorders
from salestrata.models.ship_days import predict_ship_days
from salestrata.operators.history import get_current_orders
from salestrata.sources.inputs import InputReader
from tests.promises import reorder_accuracy


@pytest.fixture
def inputs(spark, data_root) -> InputReader:
    return InputReader(spark, str(data_root / "sf0.01"))


def assert_only_outcomes_differ(
    left, right, key: list[str], prediction_col: str, outcome_col: str
) -> None:
    left, right = (
        df.toArrow().to_pandas().set_index(key).sort_index() for df in (left, right)
    )
    pd.testing.assert_series_equal(
        left[prediction_col], right[prediction_col], rtol=1e-6
    )
    assert not left[outcome_col].equals(right[outcome_col])


def drop_lines_between_cutoff_and_latest_day(lines_df, cutoff_fn):
    """Drop order lines dated after ``cutoff_fn(latest_date)``, except those on the latest date."""
    order_date = col("order_date")
    latest_date = lit(lines_df.select(F.max(order_date)).first()[0])
    return lines_df.where(
        (order_date <= cutoff_fn(latest_date)) | (order_date == latest_date)
    )


def test_holdout_data_does_not_affect_reorder_scores(inputs):
    filtered_df = drop_lines_between_cutoff_and_latest_day(
        inputs.lines(), lambda latest: add_months(latest, -6)
    )
    results = score_reorders(inputs.lines()), score_reorders(filtered_df)
    assert_only_outcomes_differ(*results, ["customer_id"], "score", "reordered")


@pytest.mark.parametrize("months", [9, 13, 18, 24])
def test_reorder_scores_beat_baselines_across_history_lengths(spark, data_root, months):
    lines_df = InputReader(spark, str(data_root / "sf0.1")).lines()
    history_df = lines_df.where(
        col("order_date") >= add_months(lit(date(2019, 9, 1)), -months)
    )
    scores = score_reorders(history_df).toArrow().to_pandas()
    reorder_accuracy(scores, None)
    assert scores.groupby("recent_lines").score.nunique().max() > 1


def test_holdout_data_does_not_affect_forecast(inputs):
    filtered_df = drop_lines_between_cutoff_and_latest_day(
        inputs.lines(), lambda latest: date_sub(latest, HORIZON_DAYS)
    )
    results = forecast_latest_weeks(inputs.lines()), forecast_latest_weeks(filtered_df)
    key = ["segment", "forecast_day"]
    assert_only_outcomes_differ(*results, key, "forecast_orders", "actual_orders")


def test_holdout_ship_dates_do_not_affect_predictions(inputs):
    holdout_start = date(2019, 6, 1)
    history_df = get_current_orders(inputs.history()).withColumn(
        "is_current", lit(True)
    )
    delay_days = when(col("order_date") >= holdout_start, 30).otherwise(0)
    valid_df = history_df.where(col("ship_date") >= col("order_date"))
    delayed_df = valid_df.withColumn("ship_date", date_add("ship_date", delay_days))
    results = predict_ship_days(valid_df, holdout_start), predict_ship_days(
        delayed_df, holdout_start
    )
    assert_only_outcomes_differ(*results, ["order_id"], "predicted_days", "actual_days")
