"""The daily pipeline from landing files to both gold tables, and the incremental update run.

Each task reads the stored output of its upstream task, and the first failure stops the run. Every
edition (table snapshot) is labelled with the run timestamp in the same step that publishes it, so a
retry skips exactly the completed tasks without needing a separate checkpoint.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructField, StructType, TimestampType

from salestrata.operators.conform import with_parsed_dates
from salestrata.plans.bronze import load_bronze
from salestrata.plans.gold_customer import refresh_gold_customer, update_gold_customer
from salestrata.plans.gold_sales import propagate_silver_updates, merge_gold_sales
from salestrata.plans.settings import LAYERS, Settings
from salestrata.plans.silver import read_latest_partition, refresh_silver, upsert_silver
from salestrata.quality.gates import make_row_count_gate
from salestrata.storage.catalog import register
from salestrata.storage.table import QualityGate, Table

log = logging.getLogger(__name__)

Task = Callable[[Table], object]

_EXECUTION_DATETIME_FIELD = StructField("execution_datetime", TimestampType())


class TaskReport(NamedTuple):
    """The edition a task published in this attempt or, if ``skipped``, in an earlier one."""

    layer: str
    edition: int
    counts: dict[str, int]
    skipped: bool


class RunFailedError(RuntimeError):
    """A task failed. Its table is unchanged, and later tasks were not started."""

    def __init__(self, layer: str, finished: list[TaskReport], cause: Exception):
        first_line = str(cause).strip().partition("\n")[0]
        super().__init__(f"the run failed while writing {layer}: {first_line}")
        self.layer = layer
        self.finished = finished


def format_run_label(run_at: datetime) -> str:
    """Format the run timestamp as an edition label. Labels sort chronologically."""
    if run_at.utcoffset() is None:
        raise ValueError("the run instant needs a time zone")
    return run_at.astimezone(UTC).isoformat(timespec="microseconds")


def open_layer(spark: SparkSession, settings: Settings, layer: str, **options) -> Table:
    """Open a layer's table at its current edition."""
    table_settings = settings.tables[layer]
    return Table(spark, table_settings.location, table_settings.partition_by, **options)


def _open_tables_for_run(
    spark: SparkSession,
    settings: Settings,
    run_at: datetime,
    gates: Mapping[str, QualityGate],
) -> dict[str, Table]:
    tables = {}
    for layer in settings.tables:
        checks = [gates[layer]] if layer in gates else []
        if (max_shrink := settings.max_shrink(layer)) < 1:
            checks.append(
                make_row_count_gate(open_layer(spark, settings, layer), max_shrink)
            )
        tables[layer] = open_layer(
            spark, settings, layer, label=format_run_label(run_at), gates=checks
        )
        tables[layer].refuse_if_ahead()
    return tables


def _run_task(
    layer: str, task: Task, table: Table, table_name: str | None
) -> TaskReport:
    skipped = table.is_up_to_date
    previous_edition = table.current
    if not skipped:
        task(table)
    if table_name:
        register(table, table_name)
    counts = (
        table.current.counts
        if skipped or table.current != previous_edition
        else {"rows_written": 0}
    )
    report = TaskReport(layer, table.current.number, counts, skipped)
    log.info("run %s: %s", table.label, report)
    return report


def _run_tasks_sequentially(
    tasks: dict[str, Task], tables: dict[str, Table], settings: Settings
) -> list[TaskReport]:
    reports: list[TaskReport] = []
    for layer, task in tasks.items():
        try:
            reports.append(
                _run_task(layer, task, tables[layer], settings.tables[layer].name)
            )
        except Exception as error:
            log.error("run %s failed while writing %s", tables[layer].label, layer)
            raise RunFailedError(layer, reports, error) from error
    return reports


def run_daily(
    spark: SparkSession,
    settings: Settings,
    run_at: datetime,
    *,
    bronze: DataFrame | None = None,
    gates: Mapping[str, QualityGate] | None = None,
) -> list[TaskReport]:
    """Refresh bronze, silver and gold customer, and merge into gold sales.

    If a ``bronze`` DataFrame is provided, the run starts at silver. ``gates`` maps layers to quality
    checks that validate new rows before they are published and fail the run by raising. By default,
    an export that is empty or has under 80% of bronze's row count is rejected.
    """
    tables = _open_tables_for_run(spark, settings, run_at, gates or {})

    def read_bronze() -> DataFrame:
        return tables["bronze"].read() if bronze is None else bronze

    # Memoize the read so silver's partitions are listed only once for both gold tables.
    read_silver = cache(tables["silver"].read)
    tasks: dict[str, Task] = {
        "bronze": lambda table: load_bronze(settings.landing, table, run_at),
        "silver": lambda table: refresh_silver(
            read_bronze(), table, run_at, settings.date_format, settings.naming
        ),
        "gold_customer": lambda table: refresh_gold_customer(
            read_silver(), table, run_at, read_latest_partition(tables["silver"])
        ),
        "gold_sales": lambda table: merge_gold_sales(
            read_silver(), table, run_at, settings.versioning, settings.on_missing
        ),
    }
    if bronze is not None:
        del tasks["bronze"]
    return _run_tasks_sequentially(tasks, tables, settings)


def run_updates(
    spark: SparkSession,
    settings: Settings,
    run_at: datetime,
    updates_df: DataFrame,
    *,
    gates: Mapping[str, QualityGate] | None = None,
) -> list[TaskReport]:
    """Apply new and corrected order lines to silver and both gold tables, without a full export.

    Bronze holds only file deliveries, so the next daily export must also include these updates. If
    this run fails, retry it with the same updates and timestamp before applying further ones.
    """
    tables = _open_tables_for_run(spark, settings, run_at, gates or {})
    typed_df = with_parsed_dates(updates_df, settings.date_format)
    tasks: dict[str, Task] = {
        "silver": lambda table: upsert_silver(typed_df, table, run_at),
        "gold_customer": lambda table: update_gold_customer(
            tables["silver"], table, run_at
        ),
        "gold_sales": lambda table: propagate_silver_updates(
            typed_df,
            tables["silver"],
            table,
            run_at,
            settings.versioning,
            settings.on_missing,
        ),
    }
    return _run_tasks_sequentially(tasks, tables, settings)


def summarize_catalog_tables(spark: SparkSession, settings: Settings) -> DataFrame:
    """Count the rows and distinct orders (or customers) in each layer's catalog table."""

    def summarize_layer(layer: str) -> DataFrame:
        table_name = settings.tables[layer].name
        key = "customer_id" if layer == "gold_customer" else "order_id"
        return spark.table(table_name).agg(
            lit(layer).alias("layer"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("id_count"),
        )

    return reduce(DataFrame.union, map(summarize_layer, LAYERS))


def summarize_stored_tables(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return each layer's row count and latest run timestamp as of the time of the call."""

    def summarize_layer(layer: str) -> DataFrame:
        timestamps_df = open_layer(spark, settings, layer).read_as(
            StructType([_EXECUTION_DATETIME_FIELD])
        )
        return timestamps_df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            F.max(_EXECUTION_DATETIME_FIELD.name).alias(_EXECUTION_DATETIME_FIELD.name),
        )

    return reduce(DataFrame.union, map(summarize_layer, LAYERS))
