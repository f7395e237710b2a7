"""Predict days to ship with an additive model of median effects, fitted one factor at a time.

Medians minimise the absolute error and are robust to outliers, such as orders delayed by months.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile, weekday

from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.history import get_current_orders
from salestrata.operators.skew import left_join_lookup
from salestrata.reports.shipping import days_to_ship
from salestrata.storage.workspace import Measured, materialize, materialize_with_stats

# Shrinkage per factor: the order count at which a level's effect gets half its full weight.
_FACTORS = {"ship_mode": 0, "city": 20, "weekday": 50}


def _with_weekday(orders: DataFrame) -> DataFrame:
    return orders.withColumn("weekday", weekday("order_date"))


def _median(value: Column) -> Column:
    """Return the median weighted by ``count``, rounding values to 0.1 days to limit cardinality."""
    return percentile(F.round(value, 1), 0.5, col("count"))


def _add_effects(df: DataFrame, factor: str, effects: Measured) -> DataFrame:
    prediction = col("predicted_days") + coalesce("effect", lit(0.0))
    return (
        left_join_lookup(df, effects, [factor])
        .withColumn("predicted_days", prediction)
        .drop("effect")
    )


@dataclass(frozen=True)
class ShipDaysModel:
    """Additive model: the overall median days to ship plus a table of level effects per factor."""

    typical_days: float
    effects: dict[str, Measured]

    @classmethod
    def fit(cls, orders: DataFrame) -> "ShipDaysModel":
        """Fit on orders with ``ship_mode``, ``city``, ``order_date`` and ``actual_days``."""
        counts = materialize(
            _with_weekday(orders).groupBy(*_FACTORS, "actual_days").count()
        )
        baseline = counts.select(_median(col("actual_days"))).first()[0] or 0.0
        counts = counts.withColumn("predicted_days", lit(baseline))
        residual = _median(col("actual_days") - col("predicted_days"))
        effects = {}
        for factor, shrinkage in _FACTORS.items():
            weight = F.sum("count") / (F.sum("count") + shrinkage)
            levels = filter_non_null_keys(counts, factor).groupBy(factor)
            effects[factor] = materialize_with_stats(
                levels.agg((residual * weight).alias("effect"))
            )
            counts = _add_effects(counts, factor, effects[factor])
        return cls(baseline, effects)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Null and unseen factor levels have an effect of zero."""
        df = _with_weekday(orders).withColumn("predicted_days", lit(self.typical_days))
        for factor, effects in self.effects.items():
            df = _add_effects(df, factor, effects)
        clipped_days = greatest("predicted_days", lit(0.0))
        return df.select(*orders.columns, clipped_days.alias("predicted_days"))


def predict_ship_days(history: DataFrame, test_start_date: date) -> DataFrame:
    """Fit on the current orders dated before ``test_start_date`` and predict the rest."""
    current_orders = get_current_orders(history).withColumn(
        "actual_days", days_to_ship()
    )
    orders = materialize(
        current_orders.dropna(subset="actual_days").drop("start_date", "ship_date")
    )
    is_train = col("order_date") < test_start_date
    predictions = ShipDaysModel.fit(orders.filter(is_train)).predict(
        orders.filter(~is_train)
    )
    return predictions.select("order_id", "ship_mode", "actual_days", "predicted_days")
