"""Jobs that profile landing files and ingest them into bronze."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from salestrata.jobs.defaults import RUN_AT, new_table, get_shared_table
from salestrata.operators.conform import DAILY_PARTITIONING
from salestrata.plans.bronze import (
    LINEAGE_COLUMNS,
    QUARANTINE,
    load_bronze,
    load_bronze_by_name,
    load_bronze_strict,
)
from salestrata.plans.silver import refresh_silver
from salestrata.quality.landing import (
    build_file_manifest,
    detect_header_drift,
    audit_header_names,
    infer_types,
)
from salestrata.quality.profile import profile_completeness, profile_typed_columns
from salestrata.schemas import AUDIT_COLUMNS
from salestrata.sources.archive import restore_files
from salestrata.sources.exports import restore_by_day
from salestrata.sources.inputs import InputReader
from salestrata.sources.landing import Landing
from salestrata.storage.workspace import new_work_folder

_DEFAULT_FIRST_LOAD_AT = datetime(2019, 1, 1, tzinfo=UTC)


def _restore_and_load(
    archive: DataFrame, pattern: str, name: str, run_at: datetime
) -> DataFrame:
    spark = archive.sparkSession
    landing = Landing(new_work_folder(spark, "landing"), pattern)
    bronze = get_shared_table(spark, name)
    restore_files(archive, landing.folder)
    load_bronze(landing, bronze, run_at)
    return bronze.read()


def landing_to_bronze(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Refresh bronze from landing CSV files, adding each row's source file and load timestamp."""
    return _restore_and_load(
        InputReader(spark, data_dir).archive(), "*.csv", "bronze", run_at
    )


def landing_json_to_bronze(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Refresh bronze from landing JSON files, quarantining lines that aren't a single object."""
    archive = InputReader(spark, data_dir).archive()
    return _restore_and_load(archive, "*.json", "bronze_from_json", run_at)


def inferred_load_to_silver(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load all exports into silver with an inferred schema and profile every column."""
    folder = restore_by_day(InputReader(spark, data_dir).export_archive())
    bronze = new_table(spark, "inferred_bronze")
    silver = new_table(spark, "inferred_silver", DAILY_PARTITIONING)
    load_bronze(
        Landing(folder, "*/*.csv", infer_schema=True, full_paths=True), bronze, run_at
    )
    refresh_silver(bronze.read(), silver, run_at, as_text=())
    profile = profile_typed_columns(
        silver.read().drop("source_file", *AUDIT_COLUMNS, *DAILY_PARTITIONING),
        "source_path",
    )
    return profile.withColumn("source_path", substring_index("source_path", "/", -2))


def landing_record_quarantine(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load bronze strictly; return the CSV lines a permissive load would pad, truncate or null."""
    bronze = new_table(spark, "strict_bronze")
    load_bronze_strict(InputReader(spark, data_dir).archive(), bronze, run_at)
    return bronze.companion(QUARANTINE).read()


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_at: datetime = _DEFAULT_FIRST_LOAD_AT,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load bronze by column name from the early files, then from all files; profile each load."""
    archive = InputReader(spark, data_dir).archive()
    bronze = new_table(spark, "evolving_bronze")

    def profile_load(load_no: int) -> DataFrame:
        df = bronze.read().drop(*LINEAGE_COLUMNS)
        return profile_completeness(df, df.columns).select(
            lit(load_no).alias("load_no"), "*"
        )

    load_bronze_by_name(archive, bronze, first_load_at, arrived_before=first_load_at)
    first_profile = profile_load(1)
    load_bronze_by_name(archive, bronze, run_at)
    return first_profile.union(profile_load(2))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing column's type from all values and count leading zeros lost by casting."""
    return infer_types(InputReader(spark, data_dir).archive())


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the expected header before a positional load misaligns columns."""
    return detect_header_drift(InputReader(spark, data_dir).archive())


def header_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every header field to its silver column name and flag name collisions."""
    return audit_header_names(InputReader(spark, data_dir).archive())


def landing_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each CSV's size, arrival time, record and order counts, order dates."""
    return build_file_manifest(InputReader(spark, data_dir).archive())
