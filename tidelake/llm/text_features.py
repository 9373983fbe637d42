"""Text feature vectors: character class frequencies, word lengths and repetition."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tidelake.llm.arrays import parent_indices, segment_sums
from tidelake.llm.frames import select_text_columns
from tidelake.llm.words import WHITESPACE_TABLE, Words, as_bytes, iter_chunks

# Byte class patterns. A byte that matches none of them is a lowercase letter or non-ASCII.
BYTE_CLASSES = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\n\r]",
    rb"[.]",
    rb"[,;:]",
    rb"[!?]",
    rb"""["'()-]""",
    rb"[#*$%&|<>]",
    rb"[+/=@\[\\\]^_`{}~\x00-\x08\x0B\x0C\x0E-\x1F\x7F]",
)

# Inclusive upper bounds of the word length buckets, in bytes. The last bucket is unbounded.
WORD_LENGTHS = (1, 3, 6, 10, 20)

# Smoothing terms added to each text's length, so very short texts do not get extreme ratios.
PRIOR_BYTES = 100
PRIOR_WORDS = 16

_CLASS_OF_BYTE = bytes(
    next(
        (
            n
            for n, pattern in enumerate(BYTE_CLASSES, 1)
            if re.match(pattern, bytes([byte]))
        ),
        0,
    )
    for byte in range(256)
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` with the `fingerprint`, `n_words` and `features` of its full text.

    Null text is treated as empty.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            encoded = as_bytes(chunk["text"])
            words = Words.of(chunk["text"], WHITESPACE_TABLE)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)
            features = np.hstack(
                [_compute_byte_features(encoded), _compute_word_features(words)]
            )
            offsets = features.shape[1] * np.arange(len(chunk) + 1, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(
                offsets, features.astype(np.float32).ravel()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": hashes.view(np.int64),
                    "n_words": words.counts,
                    "features": vectors,
                }
            )

    schema = "doc_id long, fingerprint long, n_words long, features array<float>"
    return select_text_columns(docs).mapInArrow(featurize_batches, schema)


def as_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of feature vectors to a matrix with one row per vector."""
    values = pc.list_flatten(features).to_numpy()
    return values.reshape(len(features), -1).astype(np.float64)


def _compute_byte_features(encoded: list[bytes]) -> np.ndarray:
    lengths = np.array([len(text) for text in encoded])
    classes = np.frombuffer(b"".join(encoded).translate(_CLASS_OF_BYTE), np.uint8)
    counts = _compute_histograms(classes, lengths, 1 + len(BYTE_CLASSES))
    compress = zstandard.ZstdCompressor(level=1).compress
    bytes_saved = np.maximum(lengths - [len(compress(text)) for text in encoded], 0)
    return np.column_stack([counts, bytes_saved]) / (lengths[:, None] + PRIOR_BYTES)


def _compute_word_features(words: Words) -> np.ndarray:
    buckets = np.searchsorted(WORD_LENGTHS, words.ends - words.starts)
    counts = _compute_histograms(buckets, words.counts, 1 + len(WORD_LENGTHS))
    keys = words.text_of << 32 | words.ids
    adjacent_repeats = segment_sums(np.diff(keys, prepend=-1) == 0, words.bounds)
    repeats = segment_sums(np.diff(np.sort(keys), prepend=-1) == 0, words.bounds)
    ratios = np.column_stack([counts, adjacent_repeats, repeats]) / (
        words.counts[:, None] + PRIOR_WORDS
    )
    return np.column_stack([ratios, np.log1p(words.counts) / 10])


def _compute_histograms(bins: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    counts = np.bincount(
        parent_indices(sizes) * n_bins + bins, minlength=len(sizes) * n_bins
    )
    return counts.reshape(len(sizes), n_bins)
