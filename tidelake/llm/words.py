"""Split the texts in an Arrow batch into words without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidelake.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    batch_slices,
    segment_sums,
)

# Approximate amount of text a task processes at a time. Longer texts are not split.
CHUNK_BYTES = 2 * 2**20

# Simple scans over all words are faster on chunks whose arrays fit in the CPU cache.
SMALL_CHUNK_BYTES = 2**19

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes, *, lower: bool = True) -> bytes:
    """Build a byte table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower else table)


WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]")
CASED_WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]", lower=False)
PUNCTUATION_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` at row boundaries into chunks with about `size` bytes of `text`.

    Workers are reused across tasks and Arrow's memory pool retains freed memory, so unused
    memory is released after each batch.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in batch_slices(lengths, size))
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


@dataclass(frozen=True)
class Words:
    """The concatenated words of a batch of texts, dictionary-encoded as `ids` into `vocabulary`.

    Text `i` has the words from `bounds[i]` to `bounds[i + 1]`. `starts`, `ends` and `text_starts`
    are offsets into `data`, the bytes of all texts with a space around each.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        """Split `texts` using a `table` from `build_translation_table`. Null text has no words."""
        encoded = as_bytes(texts)
        joined = b" ".join([b"", *encoded, b""]).translate(table)
        data = np.frombuffer(joined, np.uint8)
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            np.searchsorted(starts, text_starts), starts, ends, text_starts, data
        )

    @cached_property
    def _numbered(self) -> pa.DictionaryArray:
        return pa.LargeStringArray.from_buffers(
            len(self.starts),
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data.tobytes().translate(None, b" ")),
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._numbered.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._numbered.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """Like `hashes`, but several times faster: computed from `data` in 8-byte blocks."""
        padded = np.pad(self.data, (0, 8))
        sizes = self.ends - self.starts
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (blocks[starts] << 64 - 8 * np.minimum(remaining, 8))
                + remaining * _HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        hashes[long_indices] += segment_sums(
            tail_hashes, sizes_to_offsets(n_tail_blocks), np.uint64
        )
        return hashes

    def shingles(
        self, size: int, codes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each `size`-word shingle and the shingle count per text.

        A text with fewer than `size` words has a single shingle, or none if it has no words. Words
        are represented by `codes` if given, otherwise by `hashes`.
        """
        counts = self.counts
        offsets = self.bounds[:-1] + size * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + size * (len(counts) + 1), np.uint64)
        padded[concat_ranges(offsets, counts)] = self.hashes if codes is None else codes
        n_shingles = np.maximum(counts - size + 1, counts > 0)
        return (
            mix64(_rolling_hash(padded, size)[concat_ranges(offsets, n_shingles)]),
            n_shingles,
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offsets, per text, where words `first` start and `last` end."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start = self.text_starts[np.searchsorted(self.bounds, first, "right") - 1]
        offsets = np.stack([text_start, self.starts[first], self.ends[last]])
        text_start, start, end = offsets - np.searchsorted(continuations, offsets)
        return start - text_start, end - text_start


def _rolling_hash(codes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each window of `size` codes by recursive doubling."""
    if size == 1:
        return codes
    suffix_len = 1 if size % 2 else size // 2
    prefix_hashes = _rolling_hash(codes, size - suffix_len)
    hashes = prefix_hashes[:-suffix_len] * np.uint64(
        pow(int(_HASH_MULTIPLIER), suffix_len, 2**64)
    )
    hashes += (codes if suffix_len == 1 else prefix_hashes)[size - suffix_len :]
    return hashes
