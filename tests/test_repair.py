"""Tests that history repair and compaction account for every row and are idempotent."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from salestrata.jobs.defaults import OPEN_END
from salestrata.operators.repair import compact_history, repair_intervals
from salestrata.plans.gold_sales import REMOVED, publish_repaired_history
from salestrata.quality.history import audit_history
from salestrata.schemas import HISTORY_SCHEMA
from salestrata.storage.table import Table
from salestrata.storage.workspace import materialize
from tests.awkward import EdgeCaseGenerator
from tests.helpers import assert_same_rows, make_df, collect_tuples


@pytest.fixture(scope="module")
def history(spark):
    generator = EdgeCaseGenerator(seed=6, size=1000)
    return make_df(spark, HISTORY_SCHEMA, generator.history(generator.bronze()))


def test_repaired_history_passes_audit_and_row_counts_reconcile(
    spark, history, tmp_path
):
    table = Table(spark, str(tmp_path / "history"))
    rows_written = publish_repaired_history(history, table, OPEN_END).rows_written
    removed_counts = dict(
        collect_tuples(table.companion(REMOVED).read().groupBy("reason").sum("copies"))
    )
    assert set(removed_counts) == {"null_key", "repeated", "superseded", "empty"}
    assert rows_written + sum(removed_counts.values()) == history.count()

    max_violations = greatest("repeated_count", "empty_count", "overlap_count")
    audit_df = audit_history(table.read(), OPEN_END)
    assert audit_df.filter((max_violations > 0) | (col("current_count") > 1)).isEmpty()
    assert_same_rows(repair_intervals(table.read(), OPEN_END).history, table.read())


def test_compact_history_is_idempotent(history):
    compacted_df = materialize(compact_history(history))
    assert (
        compacted_df.count()
        < history.count()
        == compacted_df.select(F.sum("merged_count")).first()[0]
    )
    recompacted_df = compact_history(compacted_df)
    assert_same_rows(
        recompacted_df.drop("merged_count"), compacted_df.drop("merged_count")
    )
