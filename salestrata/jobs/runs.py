"""End-to-end daily pipeline runs and the incremental update run between them."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from salestrata.jobs.defaults import ORDER_VERSIONING, NEXT_WEEK_RUN_AT, RUN_AT
from salestrata.operators.conform import MONTHLY_PARTITIONING
from salestrata.plans.daily import (
    RunFailedError,
    summarize_catalog_tables,
    open_layer,
    run_daily,
    run_updates,
    summarize_stored_tables,
)
from salestrata.plans.gold_sales import import_history, read_history
from salestrata.plans.settings import Settings, example_settings, load_settings
from salestrata.quality.gates import TooFewRowsError
from salestrata.schemas import VERSION_COLUMNS
from salestrata.sources.archive import restore_files
from salestrata.sources.exports import (
    ExportFolder,
    list_extract_dates,
    get_run_timestamp,
)
from salestrata.sources.inputs import InputReader
from salestrata.sources.landing import Landing
from salestrata.storage import files
from salestrata.storage.table import Table
from salestrata.storage.workspace import new_work_folder, materialize


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build all four tables from scratch from the landing files and return gold customer."""
    root = new_work_folder(spark, "daily_run")
    settings = Settings.under(
        root, Landing(f"{root}/landing"), versioning=ORDER_VERSIONING
    )
    restore_files(InputReader(spark, data_dir).archive(), settings.landing.folder)
    run_daily(spark, settings, run_at)
    return open_layer(spark, settings, "gold_customer").read().drop("file_path")


def daily_runs_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on each archived export in order and return the final gold sales.

    Each export replaces the landing files, and each run merges into the previous run's output.
    The archive contains only accepted exports, so none is rejected for its row count.
    """
    extracts = InputReader(spark, data_dir).extracts()
    exports = ExportFolder(spark)
    root = new_work_folder(spark, "daily_runs")
    settings = Settings.under(
        root,
        exports.landing,
        MONTHLY_PARTITIONING,
        max_export_shrink=1.0,
        versioning=ORDER_VERSIONING,
    )
    for day in list_extract_dates(extracts):
        exports.deliver(extracts.filter(col("extract_date") == day))
        run_daily(spark, settings, get_run_timestamp(day))
    return read_history(open_layer(spark, settings, "gold_sales")).drop("file_path")


def daily_run_shrink_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on each day's files, rejecting truncated or missing exports.

    Returns the outcome, input record count and resulting table state per export date and layer.
    """
    archive = InputReader(spark, data_dir).export_archive()
    exports = ExportFolder(spark, multi_line=False)
    root = new_work_folder(spark, "guarded_runs")
    settings = Settings.under(
        root, exports.landing, MONTHLY_PARTITIONING, versioning=ORDER_VERSIONING
    )

    def build_report(day: date | None, outcome: str, record_count: int) -> DataFrame:
        return summarize_stored_tables(spark, settings).select(
            lit(day).cast("date").alias("export_date"),
            "layer",
            lit(outcome).alias("outcome"),
            lit(record_count).cast("long").alias("record_count"),
            "row_count",
            "execution_datetime",
        )

    def process_export(day: date) -> DataFrame:
        exports.deliver_files(archive.filter(col("export_date") == day))
        try:
            load_result, *_ = run_daily(spark, settings, get_run_timestamp(day))
        except RunFailedError as exc:
            if not isinstance(exc.__cause__, TooFewRowsError):
                raise
            return build_report(day, "refused", exc.__cause__.offered)
        return build_report(day, "published", load_result.counts["rows_read"])

    empty_report = build_report(None, "", 0).filter(lit(False))
    return reduce(
        DataFrame.union,
        map(process_export, list_extract_dates(archive, "export_date")),
        empty_report,
    )


def update_run_end_to_end(
    spark: SparkSession, data_dir: str, *, run_at: datetime = NEXT_WEEK_RUN_AT
) -> DataFrame:
    """Build silver and both gold tables, apply a week of line updates, and return gold sales.

    Each version includes its order's line count in silver after the updates.
    """
    inputs = InputReader(spark, data_dir)
    root = new_work_folder(spark, "update_run")
    settings = Settings.under(
        root,
        Landing(f"{root}/landing"),
        MONTHLY_PARTITIONING,
        versioning=ORDER_VERSIONING,
    )
    run_daily(spark, settings, RUN_AT, bronze=inputs.bronze())
    run_updates(spark, settings, run_at, inputs.updates())
    silver, gold = (
        open_layer(spark, settings, layer).read() for layer in ("silver", "gold_sales")
    )
    versions = gold.join(silver.groupBy("order_id").count(), "order_id", "left")
    return versions.select(
        *VERSION_COLUMNS, coalesce("count", lit(0)).alias("silver_lines")
    )


class _SimulatedFailure(Exception):
    """Injected failure that aborts a run to test recovery."""


def _simulate_failure(_: DataFrame) -> None:
    raise _SimulatedFailure("stopped after writing, before publishing")


def daily_run_restart(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Test recovery by failing a run just before it publishes gold sales, then restarting it.

    Returns the committed history at each ``stage``: unchanged when ``stopped``, and merged exactly
    once when ``restarted``. The restart skips silver and gold customer, which already completed.
    """
    inputs = InputReader(spark, data_dir)
    root = new_work_folder(spark, "restart_drill")
    settings = Settings.under(
        root,
        Landing(f"{root}/landing"),
        MONTHLY_PARTITIONING,
        versioning=ORDER_VERSIONING,
    )
    import_history(
        inputs.history(), Table(spark, settings.tables["gold_sales"].location)
    )

    def read_committed(stage: str) -> DataFrame:
        history = open_layer(spark, settings, "gold_sales").read()
        return history.select(lit(stage).alias("stage"), *VERSION_COLUMNS)

    try:
        run_daily(
            spark,
            settings,
            run_at,
            bronze=inputs.bronze(),
            gates={"gold_sales": _simulate_failure},
        )
    except RunFailedError as exc:
        if not isinstance(exc.__cause__, _SimulatedFailure):
            raise
    before_restart = read_committed("stopped")
    run_daily(spark, settings, run_at, bronze=inputs.bronze())
    # Simulate a scheduler retry: rerunning a completed run is a no-op.
    run_daily(spark, settings, run_at, bronze=inputs.bronze())
    return before_restart.union(read_committed("restarted"))


def configured_run_to_catalog(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run all layers from the example settings file and count each table's rows via the catalog."""
    path = f"{new_work_folder(spark, 'configured_run')}/settings.toml"
    files.create_text(spark, path, example_settings())
    settings = load_settings(spark, path)
    restore_files(InputReader(spark, data_dir).archive(), settings.landing.folder)
    run_daily(spark, settings, run_at)
    # Materialize the counts now, because a later run would repoint the catalog tables.
    return materialize(summarize_catalog_tables(spark, settings))
