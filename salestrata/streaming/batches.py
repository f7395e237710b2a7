"""Helpers for applying streaming micro-batches to tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salestrata.storage.table import Table


def foreach_batch_with_table(
    stream_df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    batch_fn: Callable[[DataFrame, Table], object],
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and the table at ``location``, labelled by batch ID.

    A retried batch keeps its ID, so appends are idempotent. Batch IDs are scoped to the stream's
    checkpoint; a table that is ahead belongs to a different checkpoint and is rejected.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(
            batch_df.sparkSession,
            location,
            partition_by,
            label=f"batch {batch_id:012d}",
        )
        table.refuse_if_ahead()
        batch_fn(batch_df, table)

    return stream_df.writeStream.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Resume from the checkpoint, process all available data and stop. Query failures propagate."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
