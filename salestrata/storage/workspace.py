"""Work folders and intermediate results on storage shared by all executors.

Everything is written under ``spark.checkpoint.dir``. Returned DataFrames read these files lazily,
so nothing is deleted here: configure a retention policy for that folder.
"""

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, struct

from salestrata.session import broadcast_limit

_BYTES_PER_CELL = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="salestrata-"))
    return context.getCheckpointDir()


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Return the path of a named work folder, stable for the lifetime of the application."""
    return f"{get_shared_folder(spark)}/salestrata-{spark.sparkContext.applicationId}/{name}"


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a new work folder."""
    return get_application_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate lineage and survive executor loss."""
    spark = df.sparkSession
    folder = new_work_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with measured, rather than estimated, size statistics."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def subset(self, df: DataFrame) -> "Measured":
        """Wrap a subset of these rows, keeping the statistics as upper bounds."""
        return replace(self, rows=df)


def materialize_with_stats(df: DataFrame) -> Measured:
    """Materialize ``df``, collecting its row count and uncompressed size in the same pass."""
    text_bytes = octet_length(struct("*").cast("string"))
    observation = Observation()
    observed_df = df.observe(
        observation,
        count(lit(1)).alias("row_count"),
        F.sum(text_bytes + _BYTES_PER_CELL * len(df.columns)).alias("size_bytes"),
    )
    materialized_df = materialize(observed_df)
    stats = observation.get
    return Measured(materialized_df, stats["row_count"], stats["size_bytes"] or 0)
