"""Input tables for the built-in jobs, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salestrata import schemas
from salestrata.operators.conform import normalize_column_names, with_parsed_dates

INPUT_SCHEMAS: dict[str, StructType] = {
    "landing_lines": schemas.ARCHIVE_SCHEMA,
    "bronze_lines": schemas.BRONZE_SCHEMA,
    "order_history": schemas.HISTORY_SCHEMA,
    "daily_extracts": schemas.EXTRACT_SCHEMA,
    "line_updates": schemas.UPDATE_SCHEMA,
    "export_lines": schemas.EXPORT_ARCHIVE_SCHEMA,
    "account_forms": schemas.FORM_SCHEMA,
}


@dataclass(frozen=True)
class InputReader:
    """Reads ``<folder>/<table>.parquet`` with the declared schemas."""

    spark: SparkSession
    folder: str

    def archive(self) -> DataFrame:
        """Read the landing archive: one row of raw text per line of every uploaded file."""
        return self._read("landing_lines")

    def bronze(self) -> DataFrame:
        """Read bronze order lines, with dates as strings and their ``source_file``."""
        return normalize_column_names(self._read("bronze_lines"))

    def lines(self) -> DataFrame:
        """Read order lines with parsed dates."""
        return with_parsed_dates(self.bronze())

    def history(self) -> DataFrame:
        """Read the gold sales history from the previous run: one row per order version."""
        return self._read("order_history")

    def extracts(self) -> DataFrame:
        """Read full daily exports: one row per order line and ``extract_date``, with string dates."""
        return self._read("daily_extracts")

    def updates(self) -> DataFrame:
        """Read change events, each a complete new or corrected order line with dates as strings."""
        return self._read("line_updates")

    def export_archive(self) -> DataFrame:
        """Read full daily exports as raw text: one row per ``export_date``, file and line."""
        return self._read("export_lines")

    def forms(self) -> DataFrame:
        """Read the raw names and home addresses entered in the sign-up form."""
        return self._read("account_forms")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
