"""Packing of tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts the open bins (partially filled sequences) at each fill
level, and places each piece to minimize the sum of the squared counts. This keeps gaps of all sizes
available, so most bins are eventually filled exactly. It is an online algorithm: each task packs
its own documents as it tokenizes them, with no shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salestrata.llm.columns import null_to_empty
from salestrata.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder, Vocabulary, encoder_for
from salestrata.llm.workers import split_by_bytes, broadcast_model

_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "doc_number",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PLACEMENT_COLUMNS), ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1000
_MAX_BUFFERED_TOKENS = 1 << 22
# Bit width of the id range reserved for each task's document numbers and sequence ids.
_BITS_PER_TASK = 32
_INFEASIBLE_COST = 1 << 60


class _Document(NamedTuple):
    number: int
    doc_id: int | None
    ids: np.ndarray


class SumOfSquaresPacker:
    """An online bin packer that assigns pieces to bins numbered from ``first_bin_id``."""

    def __init__(self, capacity: int, first_bin_id: int = 0):
        self.capacity = capacity
        self.unused = 0
        self._next_window = first_bin_id
        self._open_at: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or enters each fill level. An empty bin is
        # always available, and empty and full bins are excluded from the sum.
        self._leaving = np.array([0] + [_INFEASIBLE_COST] * capacity)
        self._arriving = np.array([1] * capacity + [0])

    @property
    def widest_gap(self) -> int:
        """The largest remaining capacity of any open bin."""
        levels = np.flatnonzero(self._leaving < 0)
        return self.capacity - int(levels[0]) if len(levels) else 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin id and offset; ties go to the fullest bin."""
        max_level = self.capacity - length
        cost_deltas = self._leaving[: max_level + 1] + self._arriving[length:]
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            bin_id = self._open_at[level].pop()
            self._recount(level)
        else:
            bin_id = self._next_window
            self._next_window += 1
            self.unused += self.capacity
        if level < max_level:
            self._open_at[level + length].append(bin_id)
            self._recount(level + length)
        self.unused -= length
        return bin_id, level

    def _recount(self, level: int) -> None:
        num_bins = len(self._open_at[level])
        self._leaving[level] = 1 - 2 * num_bins if num_bins else _INFEASIBLE_COST
        self._arriving[level] = 1 + 2 * num_bins


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    doc_numbers: Iterator[int],
) -> Iterator[_Document]:
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            end_offsets = offsets[1:] + np.arange(1, len(offsets))
            ids_with_eos = np.split(
                np.insert(token_ids, offsets[1:], end_id), end_offsets[:-1]
            )
            for doc_id, doc_token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), ids_with_eos, strict=True
            ):
                yield _Document(next(doc_numbers), doc_id, doc_token_ids)


def _pieces(
    documents: Iterable[_Document], packer: SumOfSquaresPacker, min_gap: int
) -> Iterator[tuple]:
    """Pack documents in order, buffering enough tokens to fill the remaining gaps at the end."""

    def place_document(document: _Document, fill_gaps: bool) -> Iterator[tuple]:
        (doc_number, doc_id, token_ids), start = document, 0
        while start < len(token_ids):
            gap = packer.widest_gap if fill_gaps else 0
            piece = token_ids[
                start : start + (gap if gap >= min_gap else packer.capacity)
            ]
            sequence_id, offset = packer.place(len(piece))
            yield doc_id, start, len(piece), len(
                token_ids
            ), sequence_id, offset, doc_number, piece.tobytes()
            start += len(piece)

    buffer, buffered_tokens = deque(), 0
    for document in documents:
        buffer.append(document)
        buffered_tokens += len(document.ids)
        while buffer and buffered_tokens - len(buffer[0].ids) >= min(
            packer.unused, _MAX_BUFFERED_TOKENS
        ):
            buffered_tokens -= len(buffer[0].ids)
            yield from place_document(buffer.popleft(), fill_gaps=False)
    for document in buffer:
        yield from place_document(document, fill_gaps=True)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    min_gap: int = 32,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``; a null or empty text yields only that
    token. Documents longer than ``capacity`` are split into full sequences and a remainder. Only a
    task's last documents are split further, to fill leftover gaps of at least ``min_gap`` tokens;
    ``min_gap=capacity`` disables this. Each piece has ``doc_id``, ``start`` within the document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence (contiguous from 0),
    and its ``ids`` as little-endian unsigned 32-bit integers.

    Every row is packed, including duplicates and rows with a null id, which ``doc_number``
    distinguishes. Empty input produces no pieces. ``doc_number`` and ``sequence_id`` are unique but
    not consecutive. Task retries are deterministic because rows are sorted within each partition;
    a different input partitioning produces a different but equally valid packing.
    """
    if min(capacity, min_gap) < 1:
        raise ValueError("sequences and gaps must hold at least one token")
    vocabulary_bc = broadcast_model(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        base_id = first_batch["task"][0].as_py() << _BITS_PER_TASK
        encoder = encoder_for(vocabulary_bc.value)
        documents = _encode_documents(
            chain([first_batch], batches), encoder, end_id, count(base_id)
        )
        packer = SumOfSquaresPacker(capacity, base_id)
        for pieces in batched(_pieces(documents, packer, min_gap), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)

    texts_df = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and document boundaries.

    ``doc_ids`` and ``offsets`` list the pieces in order. A sequence is padded to ``capacity``,
    unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(capacity - col("length"))
    padding = repeat(
        lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences_df.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        concat(token_ids, unhex(padding)).alias("ids"),
    )
