"""Encode and count tokens in Arrow batches, using a pretrained tokenizer's vocabulary file.

Texts are split at safe boundaries: word ends that probing shows the tokenizer does not merge
across. The tokenizer therefore receives short pieces in evenly sized batches, regardless of text
length. Most words repeat, so pieces are cached and encoded once. A span with no safe boundary is
encoded whole, since splitting it could change its tokens.
"""

import hashlib
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salestrata.llm.workers import split_by_bytes, broadcast_model, make_text_udf

BATCH_BYTES = 4 << 20
ID_TYPE = np.dtype("<u4")

# The tokenizer libraries use on the order of a hundred times their input size in memory.
_BYTES_PER_CALL = 16 << 10
_MAX_CACHE_BYTES = 64 << 20
# Candidate sets of characters to split before, from most aggressive to most conservative.
_SEPARATORS = (b" \n\t\r.,", b" \n\t\r", b" ")
# Unicode has no whitespace beyond this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000
# SentencePiece represents spaces with this character and cannot distinguish the two.
_METASPACE = "\u2581"
_PROBE_WORDS = ("of", "The", "it's", "'s", "42", "...", "été", "́x", "ΟΔΟΣ", "漢字", "")
_PROBE_SEPARATORS = (
    ".",
    ", ",
    " ",
    "  ",
    "    ",
    "\n",
    "\n\n",
    " \n ",
    "\t",
    "\r\n",
    "  ",
    " 　",
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``)."""

    suffix: str
    digest: str
    contents: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a file from ``folder`` (default: ``TOKENIZER_DIR``). Executors need no local copy."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _BACKENDS_BY_SUFFIX:
            raise ValueError(f"{name} is none of {', '.join(_BACKENDS_BY_SUFFIX)}")
        contents = path.read_bytes()
        return cls(path.suffix, hashlib.sha256(contents).hexdigest(), contents)


class _TokenizersBackend:
    prefix = ""

    def __init__(self, contents: bytes):
        self._tokenizer = Tokenizer.from_buffer(contents)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_strings = [token.content for token in added_tokens]

    def token_texts(self) -> list[str]:
        return self._tokenizer.decode_batch(
            [[n] for n in range(self._tokenizer.get_vocab_size())]
        )

    def encode(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, int), minlength=len(pieces)
        )


class _SentencePieceBackend:
    # SentencePiece prepends a space to its input. To handle all pieces uniformly, each text is
    # prefixed with a space up front, and each piece is passed without its first character.
    prefix = " "
    special_strings = ()

    def __init__(self, contents: bytes):
        self._processor = SentencePieceProcessor(model_proto=contents)

    def token_texts(self) -> list[str]:
        return self._processor.decode(
            [[n] for n in range(len(self._processor))], num_threads=1
        )

    def encode(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._processor.encode([piece[1:] for piece in pieces], num_threads=1)
        return list(chain.from_iterable(encoded)), np.array(list(map(len, encoded)))


_BACKENDS_BY_SUFFIX = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}


def _word_endings() -> np.ndarray:
    """Build a byte-pair lookup table, true where the pair cannot be the end of whitespace."""
    table = np.ones((256, 256), bool)
    for space in [
        *filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))),
        _METASPACE,
    ]:
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = False
    return table


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )


class Encoder:
    """Encodes texts to the same ids as tokenizing them whole, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES):
        self._library = _BACKENDS_BY_SUFFIX[vocabulary.suffix](vocabulary.contents)
        self._batch_bytes = batch_bytes
        self._word_endings = _word_endings()
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._known = self._encoded_anew(pa.array([], pa.large_string()))
        self.separators = self._safe_separators()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its id sequence."""
        pieces, text_offsets = self._cut(texts, self.separators)
        sizes = [
            pc.binary_length(ids).take(indices)
            for ids, indices in self._in_batches(pieces)
        ]
        return np.diff(self._running_tokens(sizes)[text_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._encode(texts, self.separators)

    def _encode(
        self, texts: pa.Array, separators: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = self._cut(texts, separators)
        batches = [ids.take(indices) for ids, indices in self._in_batches(pieces)]
        data = b"".join(
            batch.buffers()[2][: _get_offsets(batch)[-1]] for batch in batches
        )
        sizes = [pc.binary_length(batch) for batch in batches]
        return np.frombuffer(data, ID_TYPE), self._running_tokens(sizes)[text_offsets]

    def _safe_separators(self) -> bytes:
        """Pick separators that preserve the encoding of edge-case probes and vocabulary tokens."""
        probes = chain(
            product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS),
            product(
                ["a", "a ", "a\n"], self._library.special_strings, ["b", " b", "\nb"]
            ),
        )
        tokens = pa.array(self._library.token_texts())
        spanning_tokens = tokens.filter(
            np.diff(self._cut(tokens, _SEPARATORS[0])[1]) > 1
        )
        texts = pa.concat_arrays(
            [pa.array(["".join(probe) for probe in probes]), spanning_tokens]
        )
        expected = self._encode(texts, b"")
        for separators in _SEPARATORS:
            if all(map(np.array_equal, expected, self._encode(texts, separators))):
                return separators
        return b""

    def _cut(self, texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pieces; also return each text's first piece index."""
        if prefix := self._library.prefix:
            texts = pa.array(
                [text and prefix + text for text in texts.to_pylist()], texts.type
            )
        texts = texts.cast(pa.large_string())
        text_bounds = _get_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_bounds[0] : text_bounds[-1]
        ]
        text_bounds = text_bounds - text_bounds[0]
        pos = np.flatnonzero(data[2:] <= max(separators, default=0)) + 2
        pos = pos[np.isin(data[pos], list(separators))]
        after_word = self._word_endings[data[pos - 2], data[pos - 1]]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[pos] = np.where(
            data[pos] <= ord(" "), after_word, self._is_letter[data[pos - 1]]
        )
        # Never split off a text's last character, which could leave a separator-only piece.
        is_start[text_bounds - 1] = False
        is_start[text_bounds] = True
        offsets = np.flatnonzero(is_start)
        pieces = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return pieces, np.searchsorted(offsets, text_bounds)

    def _in_batches(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield, per batch, the distinct pieces' token ids as bytes and the dictionary indices."""
        for batch in split_by_bytes(pieces, self._batch_bytes):
            dict_encoded = pieces[batch].dictionary_encode()
            yield self._ids(dict_encoded.dictionary), dict_encoded.indices

    def _ids(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's ids. A full cache keeps its older half, which has the common words."""
        while self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        input_indices = pc.index_in(self._known["piece"], distinct_pieces)
        cached_ids = pc.filter(self._known["ids"], input_indices.is_valid())
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        new_entries = self._encoded_anew(distinct_pieces.take(miss_indices))
        if len(miss_indices):
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded_anew(self, pieces: pa.Array) -> pa.Table:
        ids, counts = [np.empty(0, ID_TYPE)], [[0]]
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        for batch in split_by_bytes(pieces, _BYTES_PER_CALL):
            batch_ids, batch_counts = self._library.encode(strings[batch])
            ids.append(np.array(batch_ids, ID_TYPE))
            counts.append(batch_counts)
        offsets_and_ids = np.concatenate(
            counts
        ).cumsum() * ID_TYPE.itemsize, np.concatenate(ids)
        buffers = [None, *map(pa.py_buffer, offsets_and_ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers)
        return pa.table({"piece": pieces, "ids": packed_ids})

    @staticmethod
    def _running_tokens(sizes: list[pa.Array]) -> np.ndarray:
        return np.concatenate([[0], *sizes]).cumsum() // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return this Python worker's encoder, so that its piece cache is reused across tasks."""
    return Encoder(vocabulary)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text as a long, or 0 for null or empty text.

    No BOS or EOS token is added, and nothing is truncated or padded. Special token strings inside
    a text get the tokenizer library's default handling. Rows are counted independently, without a
    shuffle, and only the counts are returned to the JVM.
    """
    vocabulary_broadcast = broadcast_model(vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            encoder_for(vocabulary_broadcast.value).count(texts), pa.int64()
        )

    return make_text_udf(count_tokens, "long", BATCH_BYTES)(text)
