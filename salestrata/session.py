"""Helpers for creating a Spark session and reading or overriding its configuration."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Limits memory use: every sort and aggregation in a stage holds the task's rows uncompressed.
ROWS_PER_TASK = 250_000


def build_session(
    app_name: str = "salestrata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session. Master, memory and partitions come from ``settings`` or spark-submit."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that keeps the cores busy and averages at most ``rows_per_task`` rows."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(min_tasks, math.ceil(row_count / rows_per_task))


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Set the shuffle partition count and disable AQE coalescing within a ``with`` block."""
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))
