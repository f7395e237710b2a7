"""Replay stored rows through a stream to rebuild its tables or test checkpoint recovery.

The rows are written once, partitioned by ``wave``: the input for one run of the stream. Waves are
fed to the stream one at a time; it stops after each and resumes from its checkpoint for the next.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from salestrata.operators.skew import left_join_lookup
from salestrata.session import session_settings
from salestrata.sources.archive import restore_files
from salestrata.sources.landing import TEXT_SCAN_CONF, Landing, stream_csv
from salestrata.storage import files
from salestrata.storage.workspace import new_work_folder, materialize_with_stats
from salestrata.streaming.batches import run_available_now

Sink = Callable[[DataFrame], DataStreamWriter]

WAVES = 3


def _assign_waves(
    df: DataFrame, sort_key: Column, num_waves: int, together: bool
) -> DataFrame:
    """Add a 1-based ``wave`` column from quantiles of the distinct sort keys. Nulls go first."""
    distinct_keys_df = df.select(sort_key.alias("at")).distinct()
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    upper_bounds = (
        distinct_keys_df.select(percentile_approx("at", quantiles)).first()[0] or []
    )
    if len(set(upper_bounds)) < 2 and not together:
        return df.withColumn("wave", monotonically_increasing_id() % num_waves + 1)
    above_bound_flags = [
        when(sort_key > bound, 1).otherwise(0) for bound in sorted(set(upper_bounds))
    ]
    return df.withColumn("wave", sum(above_bound_flags, lit(1)))


def _stream_waves(
    spark: SparkSession, root: str, build_writer: Callable[[str], DataStreamWriter]
) -> None:
    """Move each wave under ``root`` into the source directory, running the stream after each."""
    source_dir = f"{root}/inbox"
    files.make_folder(spark, source_dir)
    wave_dirs = files.glob(spark, f"{root}/waves/wave=*")
    for wave in sorted(
        int(posixpath.basename(path).removeprefix("wave=")) for path in wave_dirs
    ):
        files.rename(spark, f"{root}/waves/wave={wave}", f"{source_dir}/{wave}")
        run_available_now(build_writer(source_dir), f"{root}/checkpoint")


def replay_rows(
    df: DataFrame,
    sort_key: Column,
    sink: Sink,
    num_waves: int = WAVES,
    *,
    together: bool = False,
) -> None:
    """Stream the rows to the sink in waves of ascending ``sort_key``.

    Rows with equal keys arrive in the same wave. If that would produce a single wave, the rows are
    distributed round-robin instead, unless ``together`` is set.
    """
    spark = df.sparkSession
    root = new_work_folder(df.sparkSession, "replay")
    _assign_waves(df, sort_key, num_waves, together).write.partitionBy("wave").parquet(
        f"{root}/waves"
    )
    if not files.glob_exists(spark, f"{root}/waves/wave=*"):
        # Empty input: write an empty batch so that the sink still creates its tables.
        df.write.parquet(f"{root}/waves/wave=1")
    reader = spark.readStream.schema(df.schema)
    _stream_waves(
        spark, root, lambda source_dir: sink(reader.parquet(f"{source_dir}/*"))
    )


def replay_files(archive_df: DataFrame, sink: Sink, num_waves: int = WAVES) -> None:
    """Restore whole archived files in arrival order and stream their CSV records to the sink."""
    spark = archive_df.sparkSession
    root = new_work_folder(archive_df.sparkSession, "replay")
    arrivals_df = archive_df.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrival")
    )
    schedule = materialize_with_stats(
        _assign_waves(arrivals_df, unix_seconds("arrival"), num_waves, together=True)
    )
    restore_files(
        left_join_lookup(archive_df, schedule, ["file_name"]),
        f"{root}/waves",
        subfolders=["wave"],
    )
    with session_settings(spark, TEXT_SCAN_CONF):
        _stream_waves(
            spark,
            root,
            lambda source_dir: sink(stream_csv(spark, Landing(source_dir, "*/*.csv"))),
        )
