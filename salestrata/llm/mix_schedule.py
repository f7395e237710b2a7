"""Deterministic assignment of source blocks to the slots of a data mix.

A shard's slots depend only on the seed and the source sizes. Tasks can therefore compute shards
independently and recompute them on retry, without materializing a list of blocks or shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

SLOT_SCHEMA = "shard long, slot long, stream long, epoch long, block long, words long"

_FEISTEL_ROUNDS = 6


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap.

    The shares sum to less than ``total`` if the caps of the positively weighted entries do.
    """
    shares = [0.0] * len(weights)
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: Fraction(caps[index]) / active_weights[index]
    ):
        share = min(
            remaining * active_weights[index] / remaining_weight, Fraction(caps[index])
        )
        shares[index] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - active_weights[index]
    return shares


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_bits = (np.frexp(sizes.astype(float))[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = _splitmix64_mix(key + 1)
            left, right = right, left ^ (_splitmix64_mix(right + key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _draw_counts(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts proportional to the quotas, resampling any draws over quota."""
    counts = np.zeros_like(quotas)
    while unfilled_slots := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """A per-shard block schedule that samples ``wanted`` words from each stream of ``sizes`` words.

    Streams are read in epochs. Each epoch reshuffles the full blocks and reads the trailing partial
    block, if any, last. The final draw is truncated to the remaining word budget.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @cached_property
    def _blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @cached_property
    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks - (-remainder // self.block_words)

    @property
    def shard_count(self) -> int:
        return -(-int(self._quotas.sum()) // self.shard_blocks)

    def draws(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-stream draw counts before the shard and within it.

        Bisects the shard range down to one shard, sampling the first half's counts from the range's
        totals at each step. The counts are random but sum exactly to the quotas.
        """
        low, high = 0, self.shard_count
        offsets = np.zeros_like(self._quotas)
        counts = self._quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _draw_counts(rng, counts, (middle - low) * self.shard_blocks)
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the shard's ``SLOT_SCHEMA`` rows; a slot uses the first ``words`` of its block."""
        offsets, counts = self.draws(shard)
        stream = np.arange(len(counts)).repeat(counts)
        draw_index = (
            np.arange(len(stream)) + (offsets - (counts.cumsum() - counts))[stream]
        )
        epoch, block = np.divmod(draw_index, self._blocks[stream])
        size = self.sizes[stream]
        remaining_words = (
            np.minimum(self.wanted[stream] - epoch * size, size)
            - block * self.block_words
        )
        key = _splitmix64_mix(((stream << 32) + epoch).astype(np.uint64)) + np.uint64(
            self.seed
        )
        is_full = block < size // self.block_words
        block[is_full] = permute(
            block[is_full], size[is_full] // self.block_words, key[is_full]
        )
        slot_order = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(stream)
        )
        return pa.record_batch(
            {
                "shard": np.full(len(stream), shard),
                "slot": slot_order,
                "stream": stream,
                "epoch": epoch,
                "block": block,
                "words": np.minimum(remaining_words, self.block_words),
            }
        )
