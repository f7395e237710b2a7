"""Metadata for an edition, a published snapshot of a table. It tracks all of the table's folders,
so planning a change requires no file system listing.

A *write* is the output folder of one Spark job. Its *leaves* are the folders that contain its data
files: one per partition, or the write folder itself in an unpartitioned table.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple, get_args
from urllib.parse import unquote

from pyspark.sql.types import StructType

PartitionValue = bool | int | date | str | None
# The partition column values that identify one partition.
Partition = Sequence[PartitionValue]

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteMetadata(NamedTuple):
    """The leaf folders of a write that an edition references, and their rewrite history.

    ``whole`` is true if all of the write's leaves are referenced. ``level`` is the compaction
    level, and ``passes`` counts how many times the rows were rewritten without a shuffle.
    """

    leaves: list[str]
    whole: bool = True
    level: int = 0
    passes: int = 0


@dataclass(frozen=True)
class Edition:
    """A published snapshot of a table."""

    number: int
    label: str | None
    partition_by: list[str]
    columns: dict
    counts: dict[str, int]
    writes: dict[str, WriteMetadata] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def rows_written(self) -> int:
        return self.counts["rows_written"]

    @property
    def leaves(self) -> list[str]:
        return [leaf for write in self.writes.values() for leaf in write.leaves]

    @property
    def folders(self) -> list[str]:
        """The minimal list of folders that contain exactly this edition's files."""
        groups = (
            [name] if write.whole else write.leaves
            for name, write in self.writes.items()
        )
        return [folder for group in groups for folder in group]

    def leaves_of(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the leaf folders of the given partitions."""
        selected = {
            tuple(map(_format_partition_value, partition)) for partition in partitions
        }
        return [leaf for leaf in self.leaves if partition_of(leaf) in selected]

    def passes_of(self, leaves: Iterable[str]) -> int:
        """Return the maximum number of shuffle-free rewrites among the given leaf folders."""
        return max(
            (self.writes[leaf.partition("/")[0]].passes for leaf in leaves), default=0
        )

    def without(self, leaves: Iterable[str]) -> "Edition":
        """Return a copy of this edition without the given leaf folders."""
        removed, writes = set(leaves), {}
        for name, write in self.writes.items():
            if remaining := [leaf for leaf in write.leaves if leaf not in removed]:
                is_whole = write.whole and remaining == write.leaves
                writes[name] = write._replace(leaves=remaining, whole=is_whole)
        return replace(self, writes=writes)

    def crowded_leaves(self, level: int, threshold: int) -> list[str]:
        """Return the leaves at a compaction level in partitions with at least ``threshold`` of them."""
        by_partition = defaultdict(list)
        for write in self.writes.values():
            for leaf in write.leaves if write.level == level else ():
                by_partition[partition_of(leaf)].append(leaf)
        return [
            leaf
            for leaves in by_partition.values()
            if len(leaves) >= threshold
            for leaf in leaves
        ]


def partition_of(leaf: str) -> tuple[str | None, ...]:
    """Parse the partition values, as strings, from a leaf folder's path."""
    values = (unquote(segment.partition("=")[2]) for segment in leaf.split("/")[1:])
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else value for value in values
    )


def _format_partition_value(value: PartitionValue) -> str | None:
    """Format a value as Spark does in partition paths, treating an empty string as null."""
    if type(value) not in get_args(PartitionValue):
        raise TypeError(f"folders can't be chosen by a value like {value!r}")
    if value in (None, ""):
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)
