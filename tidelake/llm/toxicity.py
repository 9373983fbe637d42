"""Toxicity classification based on compression distance.

A text window compresses better with a zstandard dictionary trained on similar text. Each window
is compressed with a toxic and a non-toxic dictionary, and the size difference is compared with a
series of thresholds. Logistic calibration converts the number of windows that reach each
threshold into a probability.

Only about one word in fifty is toxic in a toxic document, so dictionaries trained on whole
documents differ mostly by noise. Two steps prevent this:

- Each dictionary is trained on its class's texts with non-discriminative terms removed.
- Words are replaced by fixed-width codes for their stem and full form, as in word-based text
  compressors. Matches then cover whole terms rather than substrings of unrelated words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tidelake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
    segment_sums,
)
from tidelake.llm.frames import broadcast, select_text_columns
from tidelake.llm.labels import labelled_sample
from tidelake.llm.words import PUNCTUATION_TABLE, Words, as_bytes, iter_chunks

STEM_BYTES = 6
WINDOW_WORDS = 16

# Bytes the toxic dictionary must save over the non-toxic one for a window to be counted.
THRESHOLDS = np.array([3, 7, 11, 19])

# Minimum odds ratio and log-likelihood ratio for a term to be discriminative for a class.
MIN_ODDS_RATIO = 8.0
MIN_EVIDENCE = 7.0

# A document's label is attributed to its top terms: a fixed number plus a fraction of its length.
EXPLAINING_TERMS = 4
EXPLAINING_SHARE = 0.02

CALIBRATION_FOLDS = 5
CALIBRATION_RIDGE = 0.3

# Common prefix of every window and dictionary. Matching it offsets the compressed block's header
# overhead, so zstandard does not store a window uncompressed and hide a gain of a few bytes.
_PRIMER = bytes(range(1, 33))
_CODE_BYTES = 8


@dataclass(frozen=True)
class CodedTexts:
    """Texts encoded as two 64-bit term `codes` per word. Text `i` has `sizes[i]` codes."""

    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CodedTexts:
        words = Words.of(texts, PUNCTUATION_TABLE)
        prefixes = (word[:STEM_BYTES] for word in as_bytes(words.vocabulary))
        stems = np.fromiter(map(xxhash.xxh64_intdigest, prefixes), np.uint64)
        return cls(
            np.column_stack([stems[words.ids], words.hashes]).ravel(), 2 * words.counts
        )

    def only(self, mask: np.ndarray) -> CodedTexts:
        """Return the texts selected by a boolean mask."""
        return CodedTexts(self.codes[np.repeat(mask, self.sizes)], self.sizes[mask])

    def reduced_to(self, terms: np.ndarray) -> CodedTexts:
        """Filter each text to the codes in `terms`."""
        mask = pc.is_in(self.codes, pa.array(terms)).to_numpy(zero_copy_only=False)
        return CodedTexts(
            self.codes[mask], segment_sums(mask, sizes_to_offsets(self.sizes), np.int64)
        )

    def windows(self) -> tuple[list[bytes], np.ndarray]:
        """Return all windows, serialised for compression, and the window count per text."""
        width = 2 * WINDOW_WORDS
        counts = -(-self.sizes // width)
        starts = sizes_to_offsets(self.sizes)[
            parent_indices(counts)
        ] + width * concat_ranges(0 * counts, counts)
        offsets = _CODE_BYTES * np.append(starts, len(self.codes))
        data = self.codes.astype("<u8").tobytes()
        return [
            _PRIMER + data[start:end] for start, end in pairwise(offsets.tolist())
        ], counts


@dataclass(frozen=True)
class Dictionaries:
    """A zstandard dictionary for each class."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, encoded: CodedTexts) -> np.ndarray:
        """Return one row per text: its window count, then the count reaching each threshold."""
        windows, counts = encoded.windows()
        gains = _compute_compressed_lengths(
            windows, self.ordinary
        ) - _compute_compressed_lengths(windows, self.toxic)
        return np.column_stack(
            [
                counts,
                segment_sums(gains[:, None] >= THRESHOLDS, sizes_to_offsets(counts)),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier made of two compression dictionaries and logistic calibration weights."""

    dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, dictionary_bytes: int
    ) -> ToxicityModel:
        """Train on labelled texts, calibrating on out-of-fold evidence."""
        encoded = CodedTexts.of(texts)
        occurrences = _TermOccurrences.of(encoded)

        def train_dictionaries(train_mask: np.ndarray) -> Dictionaries:
            def train_for_class(class_mask: np.ndarray) -> bytes:
                terms = occurrences.telling_terms(
                    train_mask & class_mask, train_mask & ~class_mask
                )
                samples, _ = (
                    encoded.only(train_mask & class_mask).reduced_to(terms).windows()
                )
                return _train_dictionary(samples, dictionary_bytes)

            return Dictionaries(train_for_class(is_toxic), train_for_class(~is_toxic))

        evidence = np.zeros((len(texts), 1 + len(THRESHOLDS)))
        folds = np.arange(len(texts)) % CALIBRATION_FOLDS
        for fold in np.unique(folds):
            evidence[folds == fold] = train_dictionaries(folds != fold).evidence(
                encoded.only(folds == fold)
            )
        return cls(
            train_dictionaries(folds >= 0),
            _calibrate(_build_predictors(evidence), is_toxic),
        )

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability, or 0 if no window reaches a threshold."""
        return np.where(
            evidence[:, 1] > 0, sigmoid(_build_predictors(evidence) @ self.weights), 0.0
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 4000,
    bytes_per_class: int = 8 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in `labels` (`doc_id`, `toxic` 0 or 1).

    The model is fitted on a random sample of whole texts, capped at `rows_per_class` documents
    and `bytes_per_class` bytes per class. Null labels are ignored, and a text with conflicting
    labels counts once, as toxic. If either class has no examples, the model scores every text 0.
    """
    sample = labelled_sample(docs, labels, "toxic", rows_per_class, bytes_per_class)
    is_toxic = sample["label"].to_numpy() == 1
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), is_toxic, dictionary_bytes
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_windows` and `n_toxic_windows` for each row.

    Every window is scored, regardless of text length. Null and empty texts score 0. Rows with
    duplicate or null ids are scored normally, extra columns are ignored, and empty input gives an
    empty result.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            evidence = broadcast_model.value.dictionaries.evidence(
                CodedTexts.of(chunk["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": broadcast_model.value.probabilities(evidence),
                    "n_windows": evidence[:, 0].astype(np.int64),
                    "n_toxic_windows": evidence[:, 1].astype(np.int64),
                }
            )

    schema = "doc_id long, score double, n_windows long, n_toxic_windows long"
    return select_text_columns(docs).mapInArrow(score_batches, schema)


@dataclass(frozen=True)
class _TermOccurrences:
    """The stem and full-form terms of each distinct word per `text`. `term` indexes `codes`."""

    codes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    text_sizes: np.ndarray

    @classmethod
    def of(cls, encoded: CodedTexts) -> _TermOccurrences:
        terms = pa.array(encoded.codes).dictionary_encode()
        stems, forms = terms.indices.to_numpy().reshape(-1, 2).T
        stem_by_form = np.zeros(len(terms.dictionary), np.int32)
        stem_by_form[forms] = stems
        pairs = np.sort(parent_indices(encoded.sizes // 2) << 32 | forms)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        text_ids = (pairs >> 32).astype(np.int32)
        form_ids = pairs.astype(np.int32)
        term_ids = np.column_stack([stem_by_form[form_ids], form_ids]).ravel()
        return cls(
            terms.dictionary.to_numpy(), text_ids.repeat(2), term_ids, encoded.sizes
        )

    def telling_terms(
        self, class_mask: np.ndarray, other_mask: np.ndarray
    ) -> np.ndarray:
        """Return the term codes that distinguish texts in `class_mask` from those in `other_mask`.

        Each text contributes only its top-scoring terms. Otherwise a few duplicates of one toxic
        text would make every rare word in it look toxic.
        """
        class_counts = np.bincount(
            self.term[class_mask[self.text]], minlength=len(self.codes)
        )
        other_counts = np.bincount(
            self.term[other_mask[self.text]], minlength=len(self.codes)
        )
        if not class_counts.any() or not other_counts.any():
            return self.codes[:0]
        prior = class_counts.sum() / (class_counts.sum() + other_counts.sum())
        scores = _log_likelihood_ratio(class_counts, other_counts, prior)

        is_candidate = class_mask[self.text] & (scores >= MIN_EVIDENCE)[self.term]
        text_ids = self.text[is_candidate]
        term_ids = self.term[is_candidate]
        term_ids = term_ids[np.lexsort((-scores[term_ids], text_ids))]
        rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        is_top_term = (
            rank < EXPLAINING_TERMS + EXPLAINING_SHARE * self.text_sizes[text_ids]
        )
        top_counts = np.bincount(term_ids[is_top_term], minlength=len(self.codes))
        return self.codes[
            _log_likelihood_ratio(top_counts, other_counts, prior) >= MIN_EVIDENCE
        ]


def _log_likelihood_ratio(
    class_counts: np.ndarray, other_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return each term's log-likelihood ratio, or 0 if its odds ratio is below `MIN_ODDS_RATIO`.

    The null hypothesis is that a fraction `prior` of the term's occurrences are in the class.
    """
    totals = np.maximum(class_counts + other_counts, 1)
    ratio = class_counts * np.log(np.maximum(class_counts, 1) / (totals * prior))
    ratio += other_counts * np.log(np.maximum(other_counts, 1) / (totals * (1 - prior)))
    return np.where(
        class_counts * (1 - prior) >= MIN_ODDS_RATIO * other_counts * prior, ratio, 0.0
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary on `samples`, falling back to their concatenation if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=_CODE_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b"".join([_PRIMER, *samples])[:size]


def _compute_compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _build_predictors(evidence: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, log window and hit counts, and square-root hit rates."""
    window_counts = evidence[:, :1]
    hit_counts = evidence[:, 1:]
    scaled_rates = 4 * np.sqrt(hit_counts / (window_counts + 1))
    return np.hstack(
        [
            np.ones_like(window_counts),
            np.log1p(window_counts),
            np.log1p(hit_counts),
            scaled_rates,
        ]
    )


def _calibrate(
    predictors: np.ndarray, is_toxic: np.ndarray, steps: int = 25
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method."""
    weights = np.zeros(predictors.shape[1])
    ridge = CALIBRATION_RIDGE * np.eye(len(weights))
    for _ in range(steps):
        fitted = sigmoid(predictors @ weights)
        gradient = predictors.T @ (fitted - is_toxic) + ridge @ weights
        hessian = (predictors.T * fitted * (1 - fitted)) @ predictors + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights
