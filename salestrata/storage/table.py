"""Versioned Parquet tables with atomic commits, so that a failed job never corrupts them.

Each write goes to a new folder under ``_data``. Once it completes, a small manifest in
``_editions`` tells readers which folders make up the table. A job can therefore replace the table
it is reading, and earlier editions stay readable. Files are never overwritten or deleted.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from salestrata.schemas import quoted
from salestrata.session import create_empty_df, session_settings, get_shuffle_partitions
from salestrata.storage import files
from salestrata.storage.edition import Edition, Partition, WriteMetadata

log = logging.getLogger(__name__)

QualityGate = Callable[[DataFrame], None]

TARGET_FILE_BYTES = 128 << 20
# A partition's appended folders are compacted once it has this many at the same level.
APPENDS_PER_COMPACTION = 10

_WRITE_ID = "write_id"
_REJECT_FLAG_COLUMN = "set_aside"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Limit consecutive shuffle-free rewrites, since each can add a few files to a partition.
_MAX_PASSES = 7

# Spark's default INT96 timestamps have no statistics, so filters on them can't skip data.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Opening a file per partition has a fixed cost, so keep even small writes parallel.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# A task that writes to one or two partitions keeps a file open for each, which avoids a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# With fewer buckets, several large partitions often hash to the same one and cause a straggler.
_MIN_BUCKETS = 64

# The last edition number published by this process, keyed by table location.
_last_published: dict[str, int] = {}


class ConcurrentWriteError(RuntimeError):
    """Another job published to the table after this one had opened it."""


class ChangeSet(NamedTuple):
    """Rows from the folders added and removed between two editions.

    An unchanged row that was copied into a rewritten folder appears in both.
    """

    added: DataFrame
    removed: DataFrame


class Table:
    """A snapshot of a table as of opening it, plus any editions published through this instance.

    ``partition_by`` lists the partition columns. ``label`` identifies the run or batch that is
    writing; labels sort in run order, which lets a restarted job detect completed work.
    ``gates`` are data quality checks that run on each edition's rows before the commit, and
    reject the edition by raising. A table supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        *,
        label: str | None = None,
        gates: Sequence[QualityGate] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partition_by = list(partition_by)
        self.label = label
        self._gates = gates
        self.latest_number = self._find_latest_number()
        if not self.latest_number:
            self._refuse_foreign_contents()
        self.current = self.edition(self.latest_number) if self.latest_number else None

    @property
    def is_up_to_date(self) -> bool:
        """Whether this run or a later one has already published."""
        last_label = self.current.label if self.current else None
        return (
            last_label is not None
            and self.label is not None
            and last_label >= self.label
        )

    def refuse_if_ahead(self) -> None:
        """Raise if a later run has already published."""
        if self.is_up_to_date and self.current.label != self.label:
            raise ValueError(f"{self.location} holds a later run, {self.current.label}")

    def edition(self, number: int) -> Edition:
        """Load the edition with the given number from its manifest."""
        try:
            manifest = json.loads(
                files.read_text(self.spark, self._record_path(number))
            )
        except FileNotFoundError:
            raise FileNotFoundError(
                f"{self.location} has no edition {number}"
            ) from None
        if "folders" in manifest:
            manifest["writes"] = self._listed(
                manifest.pop("folders"), len(manifest["partition_by"])
            )
        writes = {
            name: WriteMetadata(*write)
            for name, write in manifest.pop("writes").items()
        }
        return Edition(**manifest, writes=writes)

    def editions(self) -> list[Edition]:
        """Return all editions, oldest first."""
        return [self.edition(number) for number in self._edition_numbers()]

    def edition_before(self, label: str) -> Edition | None:
        """Return the last edition published before the run with the given label, if any."""
        edition = self.current
        while edition and (edition.label or "") >= label:
            edition = self.edition(edition.number - 1) if edition.number > 1 else None
        return edition

    def build_on(self, edition: Edition | None) -> None:
        """Base the next write on an earlier edition, or on an empty table, to rerun a step."""
        self.current = edition

    def companion(self, suffix: str, partition_by: Sequence[str] = ()) -> "Table":
        """Open a sibling table for quarantined rows or other auxiliary data."""
        return Table(
            self.spark, f"{self.location}_{suffix}", partition_by, label=self.label
        )

    def read(self, edition: Edition | None = None) -> DataFrame:
        """Read the given edition, or the current one by default."""
        edition = edition or self._published()
        return self._scan(edition, edition.folders, edition.schema)

    def read_as(
        self, schema: StructType, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read all or the given partitions with ``schema``; empty if the table doesn't exist."""
        if self.current is None:
            return create_empty_df(self.spark, schema)
        folders = (
            self.current.folders
            if partitions is None
            else self.current.leaves_of(partitions)
        )
        return self._scan(self.current, folders, schema)

    def publish(
        self,
        df: DataFrame,
        tallies: Sequence[str] = (),
        *,
        carried: DataFrame | None = None,
    ) -> Edition:
        """Overwrite the data and schema. Columns in ``tallies`` are summed as metrics, not stored.

        ``carried`` holds additional rows read directly from this table. They are already clustered
        by partition, so they are written without a shuffle unless the partitioning changes.
        """
        replaced_leaves = self.current.leaves if self.current else []
        return self._release(self._write(df, carried, replaced_leaves, tallies))

    def publish_setting_aside(
        self, df: DataFrame, error_col: str, quarantine: "Table"
    ) -> Edition:
        """Publish rows where ``error_col`` is null, and the non-null error structs to ``quarantine``.

        The rows are computed and written once, partitioned by whether they were rejected. The
        edition's counts also include ``rows_read`` and ``rows_set_aside``.
        """
        staging, name = (f"{_WRITE_ID}={uuid.uuid4().hex}" for _ in range(2))
        has_error = col(error_col).isNotNull()
        observation = Observation()
        flagged_df = _rebalance_by_partition(df, self.partition_by).withColumn(
            _REJECT_FLAG_COLUMN, has_error
        )
        counts = {
            "rows_read": lit(True),
            "rows_written": ~has_error,
            "rows_set_aside": has_error,
        }
        flagged_df = flagged_df.observe(
            observation, *(count_if(cond).alias(key) for key, cond in counts.items())
        )
        with session_settings(
            df.sparkSession, _TIMESTAMP_MICROS_CONF | _CONCURRENT_WRITERS_CONF
        ):
            flagged_df.write.partitionBy(
                _REJECT_FLAG_COLUMN, *self.partition_by
            ).parquet(*self.paths([staging]))
        valid_path, rejected_path = self.paths(
            f"{staging}/{_REJECT_FLAG_COLUMN}={value}" for value in ("false", "true")
        )
        if observation.get["rows_written"]:
            files.rename(self.spark, valid_path, *self.paths([name]))
        edition = self._draft(
            name, df.drop(error_col).schema, self.partition_by, observation.get
        )
        self._pass_gates(edition)
        reader = self.spark.read.schema(df.select(error_col).schema)
        rejected_df = reader.parquet(
            *[rejected_path] if observation.get["rows_set_aside"] else []
        )
        quarantine.publish(rejected_df.select(f"{error_col}.*"))
        return self._commit(edition)

    def append(self, df: DataFrame) -> Edition:
        """Append rows idempotently: skip the write if this run published before a restart.

        Small folders go through tiered compaction as part of the append. A row is rewritten once
        per tenfold growth of its partition, and the number of folders grows logarithmically.
        """
        return self.current if self.is_up_to_date else self.replace_partitions(df, [])

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        *,
        carried: DataFrame | None = None,
    ) -> Edition:
        """Overwrite the given partitions with ``df`` and any existing rows in ``carried``."""
        if self.current is None:
            return self.publish(df, carried=carried)
        if self.current.partition_by != self.partition_by:
            raise ValueError(
                f"{self.location} is stored by {self.current.partition_by}"
            )
        replaced_leaves = self.current.leaves_of(partitions)
        added = self._write(df, carried, replaced_leaves, ())
        edition = replace(
            added, writes=self.current.without(replaced_leaves).writes | added.writes
        )
        return self._release(self._join_small_writes(edition))

    def confirm(self) -> Edition:
        """Commit an edition with no data changes to mark this run as complete."""
        edition = replace(
            self._published(), number=self.latest_number + 1, counts={"rows_written": 0}
        )
        return self._commit(replace(edition, label=self.label or edition.label))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Edition:
        """Rewrite each partition into one file per ``file_bytes`` of data.

        Each file is written by its own task, which streams the rows instead of buffering them
        for a sort.
        """
        partition_by = self._published().partition_by
        partition_key = struct(lit(0), *partition_by).alias("_folder")
        num_files = greatest(floor(F.sum("length") / file_bytes), lit(1)).alias(
            "_files"
        )
        plan_df = self.data_files().groupBy(partition_key).agg(num_files)
        num_tasks = max(plan_df.select(F.sum("_files")).first()[0] or 0, 1)
        cumulative_files = F.sum("_files").over(
            Window.orderBy("_folder")
        )  # One row per partition.
        plan_df = plan_df.withColumn("_first", cumulative_files - col("_files"))
        file_index = pmod(xxhash64(struct("*").cast("string")), col("_files"))
        assigned_df = (
            self.read()
            .select("*", partition_key)
            .join(broadcast(plan_df), "_folder", "left")
        )
        task_id = col("_first") + when(col("_files") > 1, file_index).otherwise(0)
        assigned_df = assigned_df.withColumn(
            "_task", task_id.cast("int")
        ).repartitionById(num_tasks, "_task")
        df = assigned_df.drop(*plan_df.columns, "_task")
        level = (
            max((write.level for write in self.current.writes.values()), default=0) + 1
        )
        with session_settings(self.spark, _CONCURRENT_WRITERS_CONF):
            edition = self._store(df, partition_by, level=level)
        return self._release(edition)

    def changes_since(self, base_edition: Edition) -> ChangeSet | None:
        """Return the changes since an edition, or None if it was fully replaced or has expired."""
        old_leaves = set(base_edition.leaves)
        new_leaves = set(self.current.leaves)
        removed = sorted(old_leaves - new_leaves)
        if old_leaves.isdisjoint(new_leaves) or not all(
            files.exists(self.spark, p) for p in self.paths(removed)
        ):
            return None
        schema = self.current.schema
        return ChangeSet(
            added=self._scan(self.current, sorted(new_leaves - old_leaves), schema),
            removed=self._scan(base_edition, removed, schema),
        )

    def restore(self, number: int) -> Edition:
        """Roll back to an earlier edition. No data is copied, and the rollback can be undone."""
        edition = self.edition(number)
        for path in self.paths(edition.folders):
            if not files.exists(self.spark, path):
                raise FileNotFoundError(f"{path} has been removed")
        depth = len(edition.partition_by)
        for name, write in edition.writes.items():
            if write.whole and self._leaves_on_disk(name, depth) != write.leaves:
                raise FileNotFoundError(
                    f"parts of {self._data}/{name} have been removed"
                )
        return self._commit(replace(edition, number=self.latest_number + 1))

    def paths(self, folders: Iterable[str]) -> list[str]:
        """Resolve the folders listed in an edition to full paths."""
        return [f"{self._data}/{folder}" for folder in folders]

    def current_paths(self) -> list[str]:
        """Return the plain Parquet folders that contain only the current rows, each exactly once."""
        return self.paths(sorted(self._published().leaves))

    def data_files(self) -> DataFrame:
        """List each current file's ``path``, ``length`` and partition values without opening it."""
        edition = self._published()
        partition_fields = [edition.schema[name] for name in edition.partition_by]
        schema = StructType(
            [*StructType.fromDDL(_FILE_LISTING_SCHEMA), *partition_fields]
        )
        files_df = self._scan(edition, edition.folders, schema, "binaryFile")
        return files_df.select("path", "length", *edition.partition_by)

    def unused_paths(self, keep: int) -> list[str]:
        """Return folders unreferenced by the latest ``keep`` editions, for an operator to expire.

        In-progress writes are included, so call this only while no job is writing.
        """
        if keep < 1:
            raise ValueError("the current edition must be kept")
        retained = [self.edition(number) for number in self._edition_numbers()[-keep:]]
        depths = {
            name: len(edition.partition_by)
            for edition in retained
            for name in edition.writes
        }
        referenced = {folder for edition in retained for folder in edition.folders}
        unused = []
        for name in map(posixpath.basename, files.glob(self.spark, f"{self._data}/*")):
            if name not in referenced:
                leaves = self._leaves_on_disk(name, depths.get(name, 0))
                unused += [leaf for leaf in leaves if leaf not in referenced]
        return self.paths(unused)

    @property
    def _data(self) -> str:
        return f"{self.location}/_data"

    def _record_path(self, number: int) -> str:
        return f"{self.location}/_editions/{number:010d}.json"

    def _edition_numbers(self) -> list[int]:
        manifest_paths = files.glob(
            self.spark, f"{self.location}/_editions/[0-9]*.json"
        )
        return [
            int(posixpath.basename(path).removesuffix(".json"))
            for path in manifest_paths
        ]

    def _find_latest_number(self) -> int:
        """Search forward from this process's last commit, so a stream lists manifests only once."""
        number = _last_published.get(self.location)
        if not number or not files.exists(self.spark, self._record_path(number)):
            return max(self._edition_numbers(), default=0)
        while files.exists(self.spark, self._record_path(number + 1)):
            number += 1
        return number

    def _published(self) -> Edition:
        if self.current is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return self.current

    def _refuse_foreign_contents(self) -> None:
        """Raise if the location has untracked files, rather than silently start a new history."""
        if files.is_file(self.spark, self.location) or files.glob_exists(
            self.spark, f"{self.location}/[!_.]*"
        ):
            raise FileExistsError(
                f"{self.location} holds files that were not published as a table"
            )

    def _scan(
        self,
        edition: Edition,
        folders: list[str],
        schema: StructType,
        file_format: str = "parquet",
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        table_schema = edition.schema
        unselected = [
            table_schema[name]
            for name in edition.partition_by
            if name not in schema.names
        ]
        extra_fields = [*unselected, StructField(_WRITE_ID, StringType())]
        reader = self.spark.read.format(file_format).schema(
            StructType([*schema, *extra_fields])
        )
        df = reader.option("basePath", self._data).load(self.paths(folders))
        return df.select(*map(quoted, schema.names))

    def _leaves_on_disk(self, folder: str, depth: int) -> list[str]:
        """List a write's partition folders, or just the folder itself if it is already a leaf."""
        if folder.count("/") == depth:
            return [folder]
        paths = files.glob(self.spark, f"{self._data}/{folder}" + "/*=*" * depth)
        return ["/".join(path.split("/")[-depth - 1 :]) for path in paths]

    def _listed(self, folders: list[str], depth: int) -> dict[str, WriteMetadata]:
        """Rebuild write metadata for a legacy manifest, which omits the leaves of whole writes."""
        writes = {}
        for folder in folders:
            name = folder.partition("/")[0]
            write = writes.setdefault(name, WriteMetadata([], whole=folder == name))
            write.leaves.extend(self._leaves_on_disk(folder, depth))
        return writes

    def _write(
        self,
        df: DataFrame,
        carried: DataFrame | None,
        replaced_leaves: list[str],
        tallies: Sequence[str],
    ) -> Edition:
        partition_by, passes = self.partition_by, 0
        if (
            carried is not None
            and self.current
            and self.current.partition_by == partition_by
        ):
            passes = (self.current.passes_of(replaced_leaves) + 1) % (_MAX_PASSES + 1)
        if carried is not None and not passes:
            df, carried = df.unionByName(carried), None
        return self._store(
            cluster_for_writing(df, partition_by, carried),
            partition_by,
            tallies,
            passes=passes,
        )

    def _store(
        self,
        df: DataFrame,
        partition_by: list[str],
        tallies: Sequence[str] = (),
        **metadata: int,
    ) -> Edition:
        """Write ``df`` without repartitioning and return an uncommitted edition of just its rows."""
        name = f"{_WRITE_ID}={uuid.uuid4().hex}"
        observation = Observation()
        sums = [coalesce(F.sum(column), lit(0)).alias(column) for column in tallies]
        df = df.observe(observation, count(lit(1)).alias("rows_written"), *sums)
        df = df.drop(*tallies)
        write_conf = _PARALLEL_WRITE_CONF if partition_by else {}
        with session_settings(df.sparkSession, _TIMESTAMP_MICROS_CONF | write_conf):
            df.write.partitionBy(*partition_by).parquet(*self.paths([name]))
        return self._draft(name, df.schema, partition_by, observation.get, **metadata)

    def _draft(
        self,
        name: str,
        schema: StructType,
        partition_by: list[str],
        counts: dict,
        **metadata: int,
    ) -> Edition:
        label = self.label or (self.current.label if self.current else None)
        leaves = (
            self._leaves_on_disk(name, len(partition_by))
            if counts["rows_written"]
            else []
        )
        writes = {name: WriteMetadata(leaves, **metadata)} if leaves else {}
        number = self.latest_number + 1
        return Edition(number, label, partition_by, schema.jsonValue(), counts, writes)

    def _join_small_writes(self, edition: Edition) -> Edition:
        partition_by, level = edition.partition_by, 0
        while candidates := edition.crowded_leaves(level, APPENDS_PER_COMPACTION):
            df = self._scan(edition, candidates, edition.schema)
            level = level + 1
            df = (
                cluster_for_writing(df, partition_by)
                if partition_by
                else df.hint("rebalance")
            )
            compacted = self._store(df, partition_by, level=level)
            edition = replace(
                edition, writes=edition.without(candidates).writes | compacted.writes
            )
        return edition

    def _pass_gates(self, edition: Edition) -> None:
        for gate in self._gates:
            gate(self.read(edition))

    def _release(self, edition: Edition) -> Edition:
        self._pass_gates(edition)
        return self._commit(edition)

    def _commit(self, edition: Edition) -> Edition:
        manifest = json.dumps(asdict(edition))
        try:
            files.create_text(self.spark, self._record_path(edition.number), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during this job"
            ) from error
        self.current, self.latest_number = edition, edition.number
        _last_published[self.location] = edition.number
        log.info(
            "published edition %d of %s: %s",
            edition.number,
            self.location,
            edition.counts,
        )
        return edition


def _rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    num_buckets = max(get_shuffle_partitions(df.sparkSession), _MIN_BUCKETS)
    return df.hint("rebalance", num_buckets, *partition_by) if partition_by else df


def cluster_for_writing(
    df: DataFrame, partition_by: Sequence[str], carried: DataFrame | None = None
) -> DataFrame:
    """Cluster rows by partition to avoid small files, splitting skewed partitions across tasks.

    ``carried`` rows are added without a shuffle. The final projection lets Spark add constant
    columns last, instead of shuffling and sorting a copy of them with every row.
    """
    clustered_df = _rebalance_by_partition(df, partition_by)
    if carried is not None:
        clustered_df = clustered_df.unionByName(carried)
    if not partition_by:
        return clustered_df
    return clustered_df.sortWithinPartitions(*partition_by).toDF(*df.columns)
