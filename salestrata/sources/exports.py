"""Restore archived daily exports to a landing folder, all at once or one at a time."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salestrata.operators.versions import RUN_HOUR
from salestrata.schemas import LANDING_COLUMNS, LANDING_HEADERS
from salestrata.sources.archive import build_file_writer, restore_files
from salestrata.sources.landing import Landing
from salestrata.storage import files
from salestrata.storage.workspace import new_work_folder


def list_extract_dates(
    extracts: DataFrame, date_column: str = "extract_date"
) -> list[date]:
    """Return the distinct export dates in ascending order."""
    return sorted(day for (day,) in extracts.select(date_column).distinct().collect())


def get_run_timestamp(export_date: date, run_hour: int = RUN_HOUR) -> datetime:
    """Return the UTC timestamp of the run that ingests the given date's export."""
    return datetime.combine(export_date, time(run_hour), UTC)


def restore_by_day(exports: DataFrame) -> str:
    """Restore files to a new landing folder, one subfolder per ``export_date``, and return its path."""
    spark = exports.sparkSession
    folder = new_work_folder(exports.sparkSession, "landing")
    restore_files(exports, folder, subfolders=["export_date"])
    for partition_path in files.glob(spark, f"{folder}/export_date=*"):
        files.rename(
            spark, partition_path, f"{folder}/{partition_path.rpartition('=')[2]}"
        )
    return folder


class ExportFolder:
    """A new landing folder that holds one export at a time and overwrites only its own files."""

    def __init__(self, spark: SparkSession, *, multi_line: bool = True):
        self.landing = Landing(new_work_folder(spark, "landing"), multi_line=multi_line)

    def deliver_files(self, archive: DataFrame) -> None:
        """Overwrite the previous export with the archived files, regardless of their names."""
        writer = build_file_writer(archive).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").text(self.landing.folder)

    def deliver(self, export: DataFrame) -> None:
        """Write the rows as CSV files with the declared header, overwriting the previous export."""
        fields = [
            (col(name) if name in export.columns else lit(None))
            .cast("string")
            .alias(header)
            for name, header in zip(LANDING_COLUMNS, LANDING_HEADERS, strict=True)
        ]
        export.select(fields).write.csv(
            f"{self.landing.folder}/export.csv",
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
