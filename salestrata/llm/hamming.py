"""Link 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Split the bits into m partitions and give each a threshold t >= -1. If the thresholds sum to
distance - m + 1, two fingerprints within the distance differ in at most t bits of at least one
partition (Qin et al., ICDE 2018). Thresholds are chosen per fingerprint to minimise the estimated
number of candidates, which avoids partitions where its value is common. The estimates only affect
performance: the results are exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from salestrata.llm.workers import split_by_size, broadcast_model, distribute_library
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize_with_stats

FINGERPRINT_BITS = 64

_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
# Above this many fingerprints, 21-bit buckets grow so large that two wider partitions are cheaper.
_MAX_ROWS_FOR_THREE_PARTITIONS = 1 << 30
_SAMPLES_PER_TILE = 32
_FINGERPRINTS_PER_BATCH = 2048
_ENTRIES_PER_BATCH = 1 << 18
_CANDIDATES_PER_BATCH = 1 << 20


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_bitmask(positions) -> np.int64:
    return np.uint64(sum(1 << position for position in positions)).view(np.int64)


@cache
def _generate_flip_masks(partition: tuple[int, ...], count: int) -> np.ndarray:
    """Return all masks that flip exactly ``count`` bits of the partition."""
    return np.array(
        [_build_bitmask(positions) for positions in combinations(partition, count)],
        np.int64,
    )


def _split_into_segments(partition: tuple[int, ...]) -> list[np.ndarray]:
    """Split the partition into segments short enough for an exact histogram."""
    return np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int
) -> list[tuple[int, ...]]:
    """Greedily group the most correlated bits into ``count`` partitions of near-equal width.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Concentrating the
    skew in some partitions keeps the others selective, so threshold allocation can favour those.
    """
    means = np.diag(cooccurrence)
    std = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    free = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), count)):
        chosen = []
        while len(chosen) < width:
            chosen.append(
                free.pop(correlation[np.ix_(free, chosen or free)].sum(axis=1).argmax())
            )
        partitions.append(tuple(chosen))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that miss no neighbour, by partition and fingerprint.

    ``costs[p, u, f]`` is the cost of threshold u - 1 in partition p for fingerprint f. The units u
    must sum to distance + 1, the last index of that axis. This is a knapsack over partitions.
    """
    _, num_choices, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(num_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_choices - 1)
    units = []
    for backpointer in reversed(backpointers):
        units.insert(0, backpointer[remaining, np.arange(num_fingerprints)])
        remaining = remaining - units[0]
    return np.array([remaining, *units]) - 1


@dataclass(frozen=True)
class _ProbePlan:
    """Bit partitions and, per segment, the share of fingerprints at each distance from a value."""

    max_distance: int
    print_count: int
    partitions: list[tuple[int, ...]]
    shares: list[list[np.ndarray]]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe costs, assuming a partition's segments are independent."""
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.partitions), len(distances) + 1, len(bits)))
        for cost, partition, shares in zip(
            costs, self.partitions, self.shares, strict=True
        ):
            values = [
                _pack_bits(bits, segment) for segment in _split_into_segments(partition)
            ]
            pmf, *other_pmfs = (
                table[:, value] for table, value in zip(shares, values, strict=True)
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [(pmf[d::-1] * other_pmf[: d + 1]).sum(axis=0) for d in distances]
                )
            num_probes = np.array([[math.comb(len(partition), d)] for d in distances])
            cost[1:] = np.cumsum(
                pmf * self.print_count + num_probes * _PROBE_COST, axis=0
            )
        return costs

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry in every partition, plus its probe entries."""

        def make_batch(
            buckets: np.ndarray, values: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [buckets, values, np.full(len(values), is_probe)]
            return pa.record_batch(columns, ["bucket", "fingerprint", "probes"])

        thresholds = allocate_thresholds(self.costs(unpack_bits(fingerprints)))
        for partition, threshold in zip(self.partitions, thresholds, strict=True):
            yield make_batch(
                fingerprints & _build_bitmask(partition), fingerprints, False
            )
            for distance in range(threshold.max() + 1):
                probes = fingerprints[threshold >= distance]
                flip_masks = _generate_flip_masks(partition, distance)
                buckets = (probes & _build_bitmask(partition))[:, None] ^ flip_masks
                yield make_batch(buckets.ravel(), probes.repeat(len(flip_masks)), True)


def _aggregate_bit_counts(
    fingerprints: DataFrame,
    count: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``count`` over the bits of all fingerprints, with one partial aggregate per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += count(unpack_bits(batch["fingerprint"].to_numpy()))
        cells = np.flatnonzero(total)
        yield pa.record_batch([cells, total.flat[cells]], ["cell", "count"])

    partial_sums = fingerprints.mapInArrow(sum_partition, "cell long, count long")
    cells, sums = partial_sums.groupBy("cell").sum("count").toArrow().columns
    table = np.zeros(shape)
    table.flat[cells.to_numpy()] = sums.to_numpy()
    return table


def _compute_distance_histograms(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    """Convert value frequencies to the total frequency at each Hamming distance from each value."""
    table = np.zeros((max_distance + 1, len(histogram)))
    table[0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return table


def _build_probe_plan(
    fingerprints: DataFrame, max_distance: int, partition_count: int | None
) -> _ProbePlan:
    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits.astype(float)).astype(np.int64)

    def count_segment_values(bits: np.ndarray) -> np.ndarray:
        values = (_pack_bits(bits, segment) for segment in segments)
        return np.array(
            [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
        )

    total = max(fingerprints.count(), 1)
    partition_count = partition_count or (
        3 if total <= _MAX_ROWS_FOR_THREE_PARTITIONS else 2
    )
    cooccurrence = (
        _aggregate_bit_counts(
            fingerprints, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        )
        / total
    )
    partitions = group_correlated_bits(cooccurrence, partition_count)
    segments = [
        segment
        for partition in partitions
        for segment in _split_into_segments(partition)
    ]
    histograms = iter(
        _aggregate_bit_counts(
            fingerprints, count_segment_values, (len(segments), 1 << _HISTOGRAM_BITS)
        )
        / total
    )
    shares = [
        [
            _compute_distance_histograms(next(histograms), max_distance)
            for _ in _split_into_segments(p)
        ]
        for p in partitions
    ]
    return _ProbePlan(max_distance, total, partitions, shares)


def _split_skewed_buckets(
    entries: DataFrame, sampled: DataFrame, samples_per_tile: float
) -> DataFrame:
    """Salt each skewed bucket into a grid of probe by index entries, with one bucket per tile."""
    sides = {"rows": col("probes"), "columns": ~col("probes")}
    grid_sizes = sampled.groupBy("bucket").agg(
        *(
            ceil(count_if(side) / samples_per_tile).alias(name)
            for name, side in sides.items()
        )
    )
    skewed_buckets = materialize_with_stats(grid_sizes.filter(greatest(*sides) > 1))
    if not skewed_buckets.row_count:
        return entries

    def explode_salts(axis: str) -> Column:
        num_salts = greatest(axis, lit(1))
        salt = array(pmod(F.hash("fingerprint"), num_salts))
        return explode(
            when(sides[axis], salt).otherwise(sequence(lit(0), num_salts - 1))
        )

    tiles = left_join_lookup(entries, skewed_buckets, ["bucket"])
    tiles = tiles.withColumn("row", explode_salts("rows")).withColumn(
        "column", explode_salts("columns")
    )
    return tiles.withColumn("bucket", xxhash64("bucket", "row", "column")).select(
        entries.columns
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket spans two output tables."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ENTRIES_PER_BATCH:
            table = pa.Table.from_batches(buffer)
            buckets = table["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield table[:last_bucket_start]
            buffer = table[last_bucket_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, leaving every node pointing to its set's smallest node."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _find_spanning_edges(entries: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Verify probes against their bucket's index entries; return a spanning forest of matches."""
    buckets, fingerprints, is_probe = (column.to_numpy() for column in entries.columns)
    starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
    counts = (
        np.searchsorted(buckets[~is_probe], buckets[is_probe], side="right") - starts
    )
    indexed = fingerprints[~is_probe]
    probes = fingerprints[is_probe][counts > 0]
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    nodes, node_ids = np.unique(np.concatenate([indexed, probes]), return_inverse=True)
    root = np.arange(len(nodes))
    for block in split_by_size(counts, _CANDIDATES_PER_BATCH):
        sizes = counts[block]
        left = node_ids[len(indexed) :][block].repeat(sizes)
        offsets = starts[block] - (sizes.cumsum() - sizes)
        right = node_ids[np.arange(len(left)) + offsets.repeat(sizes)]
        # Each edge is found from both endpoints, so one direction is enough.
        is_match = (left > right) & (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        _union_sets(root, left[is_match], right[is_match])
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch([nodes[root[has_parent]], nodes[has_parent]], ["a", "b"])


def find_connecting_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within the distance.

    ``fingerprints`` must hold distinct, non-null ``fingerprint`` values and is scanned several
    times. Tasks reduce their verified pairs to a spanning forest, so a cluster of near duplicates
    yields a few edges per member rather than all pairs. Buckets with more than about ``tile_rows``
    probe or index entries are split across tasks. The number of bit ``partitions`` defaults to
    three, or two for billions of rows.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    distribute_library(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    probe_plan = broadcast_model(
        _build_probe_plan(fingerprints, max_distance, partitions)
    )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINTS_PER_BATCH):
                yield from probe_plan.value.entries(
                    values[start : start + _FINGERPRINTS_PER_BATCH]
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(table, max_distance)
            for table in _rebatch_by_bucket(batches)
        )

    schema = "bucket long, fingerprint long, probes boolean"
    sample_modulus = max(tile_rows // _SAMPLES_PER_TILE, 1)
    sampled = fingerprints.filter(
        xxhash64("fingerprint") % sample_modulus == 0
    ).mapInArrow(emit_entries, schema)
    entries = _split_skewed_buckets(
        fingerprints.mapInArrow(emit_entries, schema),
        sampled,
        tile_rows / sample_modulus,
    )
    by_bucket = entries.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(verify_candidates, "a long, b long")
