"""Jobs that parse, clean, write and upsert order lines in the silver layer."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from salestrata.jobs.defaults import (
    NEXT_WEEK_RUN_AT,
    RUN_AT,
    new_table,
    get_shared_table,
)
from salestrata.operators.conform import (
    DAILY_PARTITIONING,
    MONTHLY_PARTITIONING,
    unreadable_dates,
    with_recovered_dates,
    with_parsed_dates,
)
from salestrata.operators.dedup import deduplicate_lines
from salestrata.plans.silver import append_to_silver, refresh_silver, upsert_silver
from salestrata.quality.lines import count_by_partition
from salestrata.quality.storage import (
    build_compaction_report,
    summarize_months_from_paths,
)
from salestrata.schemas import DATE_COLUMNS, LANDING_COLUMNS
from salestrata.sources.inputs import InputReader
from salestrata.storage.table import Table

log = logging.getLogger(__name__)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Refresh silver with normalized column names, parsed dates and audit columns.

    The table is partitioned by order date.
    """
    silver = get_shared_table(spark, "silver", DAILY_PARTITIONING)
    refresh_silver(InputReader(spark, data_dir).bronze(), silver, run_at)
    return silver.read()


def silver_partition_counts(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write silver partitioned by order month and return the counts for each partition."""
    silver = get_shared_table(spark, "silver_by_month", MONTHLY_PARTITIONING)
    refresh_silver(InputReader(spark, data_dir).bronze(), silver, run_at)
    return count_by_partition(silver.read(), MONTHLY_PARTITIONING)


def silver_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable dates with their raw value and source file, to report upstream."""
    quarantine = get_shared_table(spark, "date_quarantine")
    quarantine.publish(unreadable_dates(InputReader(spark, data_dir).bronze()))
    return quarantine.read()


def silver_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's dates with all accepted formats and flag those recovered by a fallback."""
    lines = (
        InputReader(spark, data_dir)
        .bronze()
        .select("row_id", "order_id", *DATE_COLUMNS)
    )
    return with_recovered_dates(lines)


def silver_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines so that redelivered files don't inflate the counts."""
    return deduplicate_lines(InputReader(spark, data_dir).bronze())


def silver_upsert_updates(
    spark: SparkSession, data_dir: str, *, run_at: datetime = NEXT_WEEK_RUN_AT
) -> DataFrame:
    """Load silver, then upsert the line updates, rewriting only the affected monthly partitions."""
    inputs = InputReader(spark, data_dir)
    silver = new_table(spark, "updated_silver", MONTHLY_PARTITIONING)
    refresh_silver(inputs.bronze(), silver, RUN_AT)
    upsert_silver(with_parsed_dates(inputs.updates()), silver, run_at)
    return silver.read().select(*LANDING_COLUMNS, "update_id", *MONTHLY_PARTITIONING)


def silver_file_compaction(
    spark: SparkSession, data_dir: str, *, appends: int = 8, run_at: datetime = RUN_AT
) -> DataFrame:
    """Append bronze to silver in batches, compact the small files, and report per-month stats.

    Each batch contains whole source files from across the date range. Obsolete paths are logged.
    """
    bronze = InputReader(spark, data_dir).bronze()
    silver = new_table(spark, "appended_silver", MONTHLY_PARTITIONING)
    for batch_id in range(appends):
        batch = bronze.filter(pmod(F.hash("source_file"), lit(appends)) == batch_id)
        append_to_silver(batch, silver, run_at)
    compacted = Table(spark, silver.location)
    files_before = compacted.data_files()
    compacted.compact()
    for path in compacted.unused_paths(keep=1):
        log.info("no longer needed: %s", path)
    return build_compaction_report(compacted, files_before)


def silver_read_by_path(
    spark: SparkSession, data_dir: str, *, run_at: datetime = NEXT_WEEK_RUN_AT
) -> DataFrame:
    """Read silver by path like an external reader, counting rows after a load and an upsert."""
    inputs = InputReader(spark, data_dir)
    silver = new_table(spark, "listed_silver", MONTHLY_PARTITIONING)

    def summarize_current_paths(stage: str) -> DataFrame:
        summary = summarize_months_from_paths(
            spark, Table(spark, silver.location).current_paths()
        )
        return summary.select(lit(stage).alias("stage"), "*")

    refresh_silver(inputs.bronze(), silver, RUN_AT)
    before_upsert = summarize_current_paths("loaded")
    upsert_silver(with_parsed_dates(inputs.updates()), silver, run_at)
    return before_upsert.union(summarize_current_paths("updated"))
