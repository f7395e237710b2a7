"""Built-in jobs. Each takes a session and the input table directory and returns a DataFrame.

Jobs only wire inputs to library functions. Output tables go under ``spark.checkpoint.dir``; to
store them elsewhere, call the same library functions with your own ``Table``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salestrata.jobs import (
    checks,
    customers,
    history,
    landing,
    models,
    reports,
    runs,
    sales,
    silver,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    runs,
    landing,
    silver,
    customers,
    sales,
    history,
    checks,
    reports,
    streams,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in this package's job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
