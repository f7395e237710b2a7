"""Quality gates that validate a table's new rows before publishing and raise to reject them."""

from fractions import Fraction

from pyspark.sql import DataFrame

from salestrata.storage.table import QualityGate, Table


class QualityGateError(RuntimeError):
    """New rows were written but not published; readers still see the previous edition."""


class TooFewRowsError(QualityGateError):
    """An edition was rejected because the row count would drop from ``stored`` to ``offered``."""

    def __init__(self, location: str, current_count: int, new_count: int):
        super().__init__(
            f"{location} would shrink from {current_count} to {new_count} rows"
        )
        self.stored = current_count
        self.offered = new_count


def make_row_count_gate(table: Table, max_shrink: float) -> QualityGate:
    """Build a gate that rejects a drop in row count of more than the fraction ``max_shrink``.

    A full refresh would otherwise accept a truncated export, and gold sales would then drop every
    order missing from it. Rows are counted from Parquet footers.
    """

    def check_row_count(df: DataFrame) -> None:
        if table.current is None:
            return
        current_count = table.read().count()
        new_count = df.count()
        if current_count - new_count > Fraction(str(max_shrink)) * current_count:
            raise TooFewRowsError(table.location, current_count, new_count)

    return check_row_count
