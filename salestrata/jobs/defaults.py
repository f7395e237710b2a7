"""Default run timestamps, versioning settings and table locations for the jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from salestrata.operators.merge import Versioning
from salestrata.storage.table import Table
from salestrata.storage.workspace import new_work_folder, get_application_folder

RUN_AT = datetime(2019, 9, 1, 7, tzinfo=UTC)
NEXT_WEEK_RUN_AT = RUN_AT + timedelta(days=7)

# Sentinel end date for current versions in the existing gold sales table.
OPEN_END = datetime(2020, 12, 31, tzinfo=UTC)
ORDER_VERSIONING = Versioning(open_end=OPEN_END)


def new_table(
    spark: SparkSession, name: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return a handle to a table that doesn't exist yet, in a new working directory."""
    return Table(spark, new_work_folder(spark, name), partition_by)


def get_shared_table(
    spark: SparkSession, name: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return the application-wide table with this name, which each full refresh overwrites."""
    return Table(spark, get_application_folder(spark, name), partition_by)
