"""Optimizer barrier to avoid evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that Spark doesn't inline it into downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression at every use. It
    can't do that with generator output, so this emits the same value through a one-row generator.
    """
    return explode_outer(array(expr))
