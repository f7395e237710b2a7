"""Weighted mixing of data sources in blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order into a stream of numbered blocks.
Each output shard samples a slot count per source, each slot is mapped to a block by a permutation,
and slots are joined to blocks on the block index. Blocks have a fixed size, so neither large
sources nor long documents skew the join. Text is only shuffled when it is requested.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from salestrata.llm.columns import WHITESPACE_CHARS, WORD_PATTERN, let, find_all_matches
from salestrata.llm.keys import document_key, deduplicate_by_key
from salestrata.llm.mix_schedule import SLOT_SCHEMA, Schedule, allocate_capped_shares
from salestrata.llm.workers import broadcast_model
from salestrata.session import get_shuffle_partitions
from salestrata.storage.workspace import materialize

Weights = Mapping[str | None, float]
# Assigns weights to the given sources, which are sorted by code point with nulls last.
WeightFn = Callable[[Sequence[str | None]], Weights]

# A document with at least one word is uniquely identified by its stream and start offset.
_POSITION_COLUMNS = ["stream", "begins"]


def round_robin_weights(*weights: float) -> WeightFn:
    """Return a function that assigns ``weights`` to the sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def _key_column() -> Column:
    return document_key("source", "text").alias("key")


@dataclass(frozen=True)
class Mix:
    """A sampled data mix, exposed as four DataFrame views."""

    _docs: DataFrame
    _layout: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per piece: ``length`` words of a document from zero-based ``start``.

        The piece is at word ``offset`` of the block in ``slot`` of ``shard``. ``epoch`` is the
        number of previous passes over its ``source``.
        """
        return self._pieces.select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "key.doc_id",
            "start",
            "length",
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its text, ready to be written.

        Each row has ``source``, ``epoch``, the number of ``words``, and the ordered ``pieces`` with
        their ``text``. Each document is shuffled once, regardless of how many blocks it spans.
        """
        slot_cols = ["shard", "slot", "source", "epoch"]
        span_cols = ["offset", "start", "length"]
        pieces = collect_list(struct(*slot_cols, *span_cols)).alias("pieces")
        doc_pieces_df = self._pieces.groupBy(*_POSITION_COLUMNS, "key", "size").agg(
            pieces
        )
        deduped_df = deduplicate_by_key(
            self._docs.select("doc_id", "source", "text"), _key_column()
        )
        texts = _slice_text_spans(col("row.text"), col("size"), col("pieces"))
        pieces_with_text = zip_with(
            "pieces", texts, lambda piece, text: piece.withField("text", text)
        )
        exploded_df = doc_pieces_df.join(deduped_df, "key").select(
            "key.doc_id", inline(pieces_with_text)
        )
        sorted_pieces = sort_array(collect_list(struct(*span_cols, "doc_id", "text")))
        return exploded_df.groupBy(slot_cols).agg(
            F.sum("length").alias("words"), sorted_pieces.alias("pieces")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and source size and ``target``."""
        usage_df = self._pieces.groupBy(_POSITION_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        nonempty_df = self._layout.filter(col("size") > 0).join(
            usage_df, _POSITION_COLUMNS, "left"
        )
        all_df = nonempty_df.unionByName(
            self._layout.filter(col("size") == 0), allowMissingColumns=True
        )
        sampled_words = coalesce("taken", lit(0)).alias("taken")
        return all_df.select(
            "key.doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per epoch and contiguous sampled span.

        Fully sampled documents are unchanged. Otherwise ``text`` is the span, with its whitespace
        preserved, and the other columns come from the document. Rows with the same id, source and
        text all take their other columns from one of those rows.
        """
        window = Window.partitionBy(*_POSITION_COLUMNS, "epoch").orderBy("start")
        skipped_words = col("start") + col("length") - F.sum("length").over(window)
        spans_df = (
            self._pieces.repartition(*_POSITION_COLUMNS)
            .withColumn("skipped", skipped_words)
            .groupBy(*_POSITION_COLUMNS, "key", "size", "epoch", "skipped")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
            .groupBy(*_POSITION_COLUMNS, "key", "size")
            .agg(collect_list(struct("start", "length")).alias("runs"))
        )
        deduped_df = deduplicate_by_key(self._docs, _key_column())
        texts = _slice_text_spans(col("row.text"), col("size"), col("runs"))
        exploded_df = spans_df.join(deduped_df, "key").select(
            "row", explode(texts).alias("text")
        )
        return exploded_df.withColumn(
            "row", col("row").withField("text", col("text"))
        ).select("row.*")


def _slice_text_spans(text: Column, word_count: Column, spans: Column) -> Column:
    def slice_words(words: Column) -> Column:
        return transform(
            spans,
            lambda span: concat_ws(
                "", F.slice(words, span["start"] + 1, span["length"])
            ),
        )

    words_with_spaces = find_all_matches(
        text, f"[{WHITESPACE_CHARS}]*+{WORD_PATTERN}[{WHITESPACE_CHARS}]*"
    )
    full_text_case = when(
        array_min(spans["length"]) == word_count, array_repeat(text, size(spans))
    )
    return full_text_case.otherwise(let(words_with_spaces, slice_words))


def _with_stream_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``begins``, each document's word offset in its stream, using a two-stage prefix sum.

    Documents are ordered by hash. The leading bits split a stream into buckets that are summed
    separately, so no task processes an entire source. The bucket count doesn't affect the result.
    """
    bucket_bits = math.ceil(
        math.log2(8 * get_shuffle_partitions(sizes_df.sparkSession))
    )
    bucketed_df = sizes_df.withColumn("order", xxhash64(lit(seed), "key"))
    bucketed_df = bucketed_df.withColumn(
        "stretch", shiftright("order", 64 - bucket_bits)
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    totals_df = bucketed_df.groupBy("stream", "stretch").agg(
        F.sum("size").alias("size")
    )
    base_offset = exclusive_prefix_sum(
        Window.partitionBy("stream").orderBy("stretch")
    ).alias("base")
    joined_df = bucketed_df.join(
        totals_df.select("stream", "stretch", base_offset), ["stream", "stretch"]
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("stream", "stretch").orderBy("order", "key")
    )
    return joined_df.select(
        *sizes_df.columns, (col("base") + local_offset).alias("begins")
    )


def _fill_slots(layout_df: DataFrame, schedule: Schedule) -> DataFrame:
    schedule_bc = broadcast_model(schedule)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule_bc.value.slots, batch["id"].to_pylist())

    slots_df = layout_df.sparkSession.range(schedule.shard_count).mapInArrow(
        generate_slots, SLOT_SCHEMA
    )
    doc_start = col("begins")
    doc_end = col("begins") + col("size")
    block_range = [
        call_function("div", pos, lit(schedule.block_words))
        for pos in (doc_start, doc_end - 1)
    ]
    blocks_df = layout_df.filter(col("size") > 0).withColumn(
        "block", explode(sequence(*block_range))
    )
    block_start = col("block") * schedule.block_words
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + col("words"))
    # Force a sort-merge join: Spark would size the slots from the few shard ids and broadcast them.
    pieces_df = blocks_df.join(slots_df.hint("merge"), ["stream", "block"]).filter(
        start < end
    )
    return pieces_df.withColumns(
        {
            "offset": start - block_start,
            "start": start - doc_start,
            "length": end - start,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | WeightFn,
    *,
    total: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mix:
    """Sample ``total`` times the corpus word count, weighted by ``source``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others. A source contributes exactly its rounded target, and no word is sampled more than
    ``max_epochs`` times. The same rows and seed produce the same mix, regardless of partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Texts that
    are null or have no words have size 0 and are never sampled. Every row counts as a document,
    including duplicates and rows with a null id. Empty input produces an empty mix. One row per
    source is collected and broadcast, so exceeding ``max_sources`` raises ``ValueError``.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or total < 0:
        raise ValueError(
            "epochs, blocks and shards must be positive, and the total not negative"
        )
    word_count = size(find_all_matches("text", WORD_PATTERN)).cast("long").alias("size")
    sizes_df = materialize(
        docs.select(_key_column(), col("source").cast("string"), word_count)
    )
    size_by_source = dict(
        sizes_df.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(size_by_source) > max_sources:
        raise ValueError(f"there are more than {max_sources} sources")
    sources = sorted(size_by_source, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = allocate_capped_shares(
        total * sum(size_by_source.values()),
        [weights.get(source, 0) for source in sources],
        [max_epochs * size_by_source[source] for source in sources],
    )
    sizes = np.array([size_by_source[source] for source in sources], np.int64)
    streams = pa.table(
        {
            "name": pa.array(sources, pa.string()),
            "stream": np.arange(len(sources)),
            "source_size": sizes,
            "target": np.array(targets, float),
        }
    )
    join_condition = col("source").eqNullSafe(col("name"))
    joined_df = sizes_df.join(
        broadcast(docs.sparkSession.createDataFrame(streams)), join_condition
    )
    layout_df = materialize(_with_stream_offsets(joined_df.drop("name"), seed))
    schedule = Schedule(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    return Mix(docs, layout_df, _fill_slots(layout_df, schedule))
