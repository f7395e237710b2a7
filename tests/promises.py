"""Checks for columns that SQL can't reproduce: estimates, predictions, paths and load timestamps.

Each check takes a job's result as a pandas DataFrame and a DuckDB connection over the same inputs.
"""

import math

import numpy as np
import pandas as pd

from salestrata.jobs.sql import prepend_ctes
from salestrata.operators.activity import ACTIVITY_COUNTS, TRAILING_COUNTS


def run_query(db, query: str) -> list[tuple]:
    return db.execute(prepend_ctes(query)).fetchall()


def one_location(result, db):
    assert result.file_path.notna().all() and result.file_path.nunique() <= 1


def load_instants(result, db):
    assert result.execution_datetime.notna().all()
    assert (result.groupby("source_file").execution_datetime.nunique() == 1).all()
    assert result.empty or result.execution_datetime.nunique() > 1


def few_files(result, db):
    assert (result.files_after <= result.files_before).all()
    assert result.files_after.between(1, np.ceil(result.bytes_after / 2**24)).all()


def fewer_files(result, db):
    assert result.files_before.sum() > 4 * result.files_after.sum()


def some_paths(result, db):
    assert (result.path_count >= 1).all()


def whole_people(result, db):
    ids_by_person = result.groupby("person_id").customer_id
    assert result.customer_id.is_unique and (result.person_accounts > 1).all()
    assert (ids_by_person.transform("size") == result.person_accounts).all()
    assert (ids_by_person.transform("min") == result.person_id).all()


def distinct_estimates(result, db):
    exact = dict(
        run_query(
            db, "SELECT column_name, count(DISTINCT cell) FROM text_cells GROUP BY 1"
        )
    )
    for name, estimate in zip(result.column_name, result.approx_distinct):
        assert abs(estimate - exact.get(name, 0)) <= max(2, 0.05 * exact.get(name, 0))


def heavy_keys(result, db):
    [(total,)] = run_query(db, "SELECT count(*) FROM bronze_lines")
    counts_query = """SELECT (column_name, cell), count(*) FROM text_cells
        WHERE column_name IN ('customer_id', 'city', 'product_id') GROUP BY 1"""
    exact = dict(run_query(db, counts_query))
    reported = {
        (name, value): count for name, value, count in result.itertuples(index=False)
    }
    assert len(reported) == len(result)
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
        reported
    )
    for key, estimate in reported.items():
        assert exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= math.ceil(0.001 * total)


def active_customers(result, db):
    for window, lookback in {
        "1m": "30 DAY",
        "6m": "6 MONTH",
        "12m": "12 MONTH",
    }.items():
        counts_query = f"""SELECT as_of, count(DISTINCT customer_id)
            FROM (SELECT DISTINCT order_date AS as_of FROM complete_lines)
            JOIN complete_lines ON order_date BETWEEN as_of - INTERVAL {lookback} AND as_of
            GROUP BY 1"""
        exact = result.as_of.map(dict(run_query(db, counts_query)))
        error = (result[f"active_{window}"] - exact).abs()
        assert (error <= np.maximum(2, 0.10 * exact)).all()
        assert (error > np.maximum(2, 0.05 * exact)).sum() <= 0.05 * len(result)


def value_quantiles(result, db):
    sorted_values_query = """SELECT (segment, country), list(value ORDER BY value) FROM (
        SELECT segment, country, sum(sales_amount) AS value FROM bronze_lines
        WHERE order_id IS NOT NULL AND isfinite(sales_amount) GROUP BY segment, country, order_id
    ) GROUP BY 1"""
    values_by_group = dict(run_query(db, sorted_values_query))
    for row in result.itertuples():
        values = values_by_group[row.segment, row.country]
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            low = values[max(math.floor((quantile - 0.005) * len(values)), 1) - 1]
            high = values[
                min(math.ceil((quantile + 0.005) * len(values)), len(values)) - 1
            ]
            tolerance = 1e-9 * max(1, abs(estimate))
            assert low - tolerance <= estimate <= high + tolerance


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def probabilities(result, db):
    assert result.score.between(0, 1).all()


def reorder_accuracy(result, db):
    labels = result.reordered
    baseline_auc = compute_roc_auc(result.recent_lines, labels)
    assert compute_roc_auc(result.score, labels) >= baseline_auc - 0.01
    assert ((result.score - labels) ** 2).mean() < labels.var(ddof=0)


def sensible_amounts(result, db):
    predictions = result.iloc[:, -1]
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def ship_days_accuracy(result, db):
    training_clause = "FROM current_orders WHERE ship_date >= order_date AND order_date < '2019-06-01'"
    mean_by_mode = dict(
        run_query(
            db,
            f"SELECT ship_mode, avg(ship_date - order_date) {training_clause} GROUP BY 1",
        )
    )
    [(overall_mean,)] = run_query(
        db, f"SELECT avg(ship_date - order_date) {training_clause}"
    )
    baseline = result.ship_mode.map(mean_by_mode | {None: overall_mean}).fillna(
        overall_mean
    )
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 1.05 * (baseline - result.actual_days).abs().mean()


def forecast_accuracy(result, db):
    counts_query = "SELECT (segment, order_date), count(DISTINCT order_id) FROM typed_lines GROUP BY 1"
    daily_orders = dict(run_query(db, counts_query))
    first_day = result.forecast_day.min()
    seasonal_baseline = [
        daily_orders.get(
            (segment, first_day + pd.Timedelta(days=(day - first_day).days % 7 - 7)), 0
        )
        for segment, day in zip(result.segment, result.forecast_day)
    ]
    mae = (result.forecast_orders - result.actual_orders).abs().mean()
    assert mae <= 1.05 * (seasonal_baseline - result.actual_orders).abs().mean()


def tight_clusters(result, db):
    if result.empty:
        return
    points = np.log1p(result[list(ACTIVITY_COUNTS)])

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert result.cluster_no.between(0, 3).all()
    assert (result.groupby(list(ACTIVITY_COUNTS)).cluster_no.nunique() == 1).all()
    empty_window_counts = (result[list(TRAILING_COUNTS)] == 0).sum(axis=1)
    assert (
        compute_inertia(result.cluster_no)
        <= compute_inertia(empty_window_counts) + 1e-9
    )
    assigned_sq_dist = (
        (points - points.groupby(result.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = points.groupby(result.cluster_no).mean().to_numpy()
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.97


# Checks that must pass on any input.
INVARIANT_CHECKS = {
    "bronze_to_silver": one_location,
    "silver_to_gold_customer": one_location,
    "silver_to_gold_sales": one_location,
    "gold_sales_first_run": one_location,
    "stream_landing_to_bronze": load_instants,
    "silver_file_compaction": few_files,
    "silver_read_by_path": some_paths,
    "customer_fuzzy_matching": whole_people,
    "account_form_matching": whole_people,
    "bronze_column_profile": distinct_estimates,
    "approx_heavy_keys": heavy_keys,
    "approx_active_customers": active_customers,
    "approx_order_value_quantiles": value_quantiles,
    "customer_reorder_model": probabilities,
    "ship_days_model": sensible_amounts,
    "daily_orders_forecast": sensible_amounts,
    "customer_activity_clusters": tight_clusters,
}

# Checks that need input with files to compact, or enough signal to predict the held-out rows.
REALISTIC_INPUT_CHECKS = {
    "silver_file_compaction": fewer_files,
    "customer_reorder_model": reorder_accuracy,
    "ship_days_model": ship_days_accuracy,
    "daily_orders_forecast": forecast_accuracy,
}
