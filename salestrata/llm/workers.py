"""Running this package's Python code on executors, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import salestrata
from salestrata.storage import files
from salestrata.storage.workspace import new_work_folder


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, once per application."""
    _add_library_archive(spark.sparkContext)


@cache
def _add_library_archive(context: SparkContext) -> None:
    package = Path(salestrata.__file__).parent
    if not package.is_dir():
        # It was imported from an archive, which spark-submit has distributed.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as entries:
        for module in sorted(package.rglob("*.py")):
            entries.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_work_folder(spark, 'library')}.zip"
    files.create_file_atomically(spark, path, archive.getvalue())
    context.addPyFile(path)


def broadcast_model(value: object) -> Broadcast:
    """Send a model of bounded size to every executor once, along with the code that it needs."""
    spark = SparkSession.active()
    distribute_library(spark)
    return spark.sparkContext.broadcast(value)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a run of items into ranges that weigh at most ``limit``; a heavier item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        fitting = np.searchsorted(
            ends, ends[first] - sizes[first] + limit, side="right"
        )
        stop = max(int(fitting), first + 1)
        yield slice(first, stop)
        first = stop


def split_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Ranges of rows that hold about ``limit`` bytes of text each, however long the texts are."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, batch_bytes: int
) -> Callable[[Column | str], Column]:
    """An Arrow function that hands texts to ``compute`` in batches of even size, null as empty."""

    def in_batches(texts: pa.Array) -> pa.Array:
        ranges = list(split_by_bytes(texts, batch_bytes)) or [slice(0, 0)]
        return pa.concat_arrays([compute(texts[rows].fill_null("")) for rows in ranges])

    in_batches.__name__ = compute.__name__
    distribute_library(SparkSession.active())
    return arrow_udf(in_batches, result_type)
