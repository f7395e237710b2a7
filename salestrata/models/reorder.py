"""Predict which customers reorder within six months using logistic regression on recent activity."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from salestrata.operators.activity import filter_complete_lines
from salestrata.storage.workspace import materialize

_HORIZON_MONTHS = 6
_HORIZON_DAYS = 183
_YEAR_DAYS = 365
# Smooth rates with a prior of one order in this many days, so a short history can't inflate them.
_PRIOR_DAYS = 30


def _half_year_before(date_col: Column) -> Column:
    return add_months(date_col, -_HORIZON_MONTHS)


def _build_snapshot(min_date: date, cutoff: date, horizon_end: date) -> Column:
    """Aggregate a customer's features as of ``cutoff`` and label whether they reorder by ``horizon_end``.

    Counts are normalised to rates per observed day, so features are comparable across cutoffs.
    """
    order_date = col("order_date")
    as_of = lit(cutoff)
    is_recent = order_date.between(_half_year_before(as_of), as_of)
    in_past_year = order_date.between(date_sub(as_of, _YEAR_DAYS - 1), as_of)
    recent_lines = F.sum(when(is_recent, col("count")).otherwise(0))
    recency_days = F.min(when(order_date <= as_of, datediff(as_of, order_date)))

    def log_rate(count: Column, window_days: int) -> Column:
        return log(
            (count + 1) / (min((cutoff - min_date).days + 1, window_days) + _PRIOR_DAYS)
        )

    features = array(
        log_rate(count_if(in_past_year), _YEAR_DAYS),
        log_rate(count_if(is_recent), _HORIZON_DAYS),
        log_rate(recent_lines, _HORIZON_DAYS),
        least(recency_days / _YEAR_DAYS, lit(1.0)),
    )
    return struct(
        recency_days.isNotNull().alias("known"),
        recent_lines.alias("recent_lines"),
        bool_or((order_date > as_of) & (order_date <= horizon_end)).alias("reordered"),
        features.alias("features"),
    )


def _select_examples(customers: DataFrame, snapshot_col: str) -> DataFrame:
    return customers.select("customer_id", f"{snapshot_col}.*").filter("known")


def _build_prior_examples(train_df: DataFrame) -> DataFrame:
    """Build two synthetic examples so that both classes are always present.

    The positive example is a daily buyer and the negative example is a yearly buyer.
    """
    positive = struct(lit([0.0] * 4), lit(True))
    negative = struct(lit([-math.log(_YEAR_DAYS)] * 3 + [1.0]), lit(False))
    return train_df.sparkSession.range(1, numPartitions=1).select(
        inline(array(positive, negative))
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit the model and return the log-odds of a reorder as an expression over ``features``."""
    labelled = train_df.select("features", "reordered").union(
        _build_prior_examples(train_df)
    )
    examples = labelled.select(
        array_to_vector(col("features")).alias("features"),
        col("reordered").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-5).fit(examples)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def score_reorders(lines: DataFrame) -> DataFrame:
    """Return scores and actual outcomes for customers known six months before the latest order.

    Training labels come from the six months before that cutoff, so later data can't leak into the
    scores. With less than a year of history, labels come from the second half of the available
    period, and the odds are scaled up in proportion to the longer prediction horizon.
    """
    daily_counts = materialize(
        filter_complete_lines(lines).groupBy("customer_id", "order_date").count()
    )
    bounds = (
        F.min("order_date"),
        _half_year_before(F.max("order_date")),
        F.max("order_date"),
    )
    min_date, cutoff, max_date = (
        bound or date.today() for bound in daily_counts.select(*bounds).first()
    )
    min_date = min(min_date, cutoff)
    label_window_days = min(max((cutoff - min_date).days // 2, 1), _HORIZON_DAYS)
    customers = materialize(
        daily_counts.groupBy("customer_id").agg(
            _build_snapshot(
                min_date, cutoff - timedelta(label_window_days), cutoff
            ).alias("training"),
            _build_snapshot(min_date, cutoff, max_date).alias("testing"),
        )
    )
    log_odds = _fit_log_odds(_select_examples(customers, "training"))
    score = 1 / (1 + exp(-log_odds) * label_window_days / _HORIZON_DAYS)
    scored = _select_examples(customers, "testing").withColumn("score", score)
    return scored.select("customer_id", "recent_lines", "reordered", "score")
