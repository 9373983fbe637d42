"""Language identification for texts that may mix languages.

Candidate languages for each word are filtered by script, then scored with a naive Bayes model
over character n-grams. Viterbi decoding labels all words of a text jointly, with a penalty for
each language switch, to produce single-language spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tidelake.llm.frames import broadcast, select_text_columns
from tidelake.llm.words import (
    SPACE,
    Words,
    build_translation_table,
    as_bytes,
    iter_chunks,
)
from tidelake.session import cached

UNDETERMINED = "und"

# Inclusive code point ranges of the main Unicode blocks of each script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Minimum fraction of a language's letters in a script for it to count as using that script.
MIN_SCRIPT_SHARE = 0.02

# These two limits cap the model size at 64 MiB, regardless of corpus size.
NGRAM_BITS = 16
MAX_LANGUAGES = 256

SMOOTHING = 1e-3

# Cap the per-word penalty so that a single loanword cannot force a language switch.
MAX_WORD_PENALTY = 6.0
SWITCH_PENALTY = 10.0

_NUM_BUCKETS = 2**NGRAM_BITS
_NUM_SCRIPTS = 1 + len(SCRIPT_RANGES)
_EXCLUDED_SCORE = -1e4
_LETTERS = build_translation_table(rb"[^a-z\x80-\xFF]")
_RESULT_SCHEMA = (
    "doc_id long, lang string, score double,"
    " spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class CharacterFeatures:
    """Vocabulary features: letters per word (`sizes`), and `scripts` and `ngrams` per letter."""

    sizes: np.ndarray
    scripts: np.ndarray
    ngrams: list[np.ndarray]

    @classmethod
    def of(cls, vocabulary: pa.Array) -> CharacterFeatures:
        """Extract each letter's script and the hashed 1- to 4-grams around it in its word."""
        text = (
            b" ".join([b" ", *as_bytes(vocabulary), b""])
            .decode(errors="replace")
            .lower()
        )
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(codepoints.view("<U1"))
        pos = np.flatnonzero(is_letter)
        sizes = np.diff(np.searchsorted(pos, np.flatnonzero(codepoints == SPACE)[1:]))

        codepoints = codepoints * is_letter
        current = codepoints[pos]
        previous = codepoints[pos - 1]
        ngrams, hashes = [], np.zeros(len(pos), np.uint32)
        for chars in (
            current,
            previous,
            codepoints[pos + 1],
            codepoints[pos - 2] * (previous > 0),
        ):
            hashes = (hashes ^ (hashes >> 15) ^ chars) * np.uint32(0x9E3779B1)
            ngrams.append((hashes >> (32 - NGRAM_BITS)).astype(np.intp))
        return cls(sizes, _get_script_ids(current), ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `log_likelihoods` and a script mask (`writes`), each with one column per language."""

    languages: list[str]
    log_likelihoods: np.ndarray
    writes: np.ndarray

    def word_scores(self, features: CharacterFeatures) -> np.ndarray:
        """Return a score per word and language, normalised so the most likely language scores 0."""
        offsets = sizes_to_offsets(features.sizes)
        coverage = segment_sums(
            self.writes.take(features.scripts, axis=0), offsets, np.int32
        )
        is_candidate = coverage == coverage.max(axis=1, keepdims=True)
        letter_scores = sum(
            self.log_likelihoods.take(ngrams, axis=0) for ngrams in features.ngrams
        )
        scores = segment_sums(letter_scores, offsets, np.float32) / len(features.ngrams)
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            is_candidate, np.maximum(scores, -MAX_WORD_PENALTY), _EXCLUDED_SCORE
        )


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of documents with a non-null `lang`.

    Counts are pre-aggregated per task before the shuffle, so a dominant language causes no skew.
    If the labelled documents contain no letters, the model's only language is `und`.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS))
        for chunk in iter_chunks(batches, 4 * 2**20):
            for lang in chunk["lang"].unique():
                totals[lang.as_py()] += _count_ngrams_and_scripts(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
        for lang, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            langs = pa.repeat(lang, len(feature_ids))
            yield pa.record_batch(
                {"lang": langs, "cell": feature_ids, "n": counts[feature_ids]}
            )

    labelled = select_text_columns(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    partial_counts = labelled.mapInArrow(
        count_features, "lang string, cell long, n double"
    )
    with cached(
        partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    ) as counts_df:
        by_size = (
            counts_df.groupBy("lang")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "lang")
        )
        languages = [row["lang"] for row in by_size.take(MAX_LANGUAGES + 1)] or [
            UNDETERMINED
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        counts_table = counts_df.toArrow()

    counts = np.zeros((_NUM_BUCKETS + _NUM_SCRIPTS, len(languages)), np.float32)
    lang_indices = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
    counts[counts_table["cell"].to_numpy(), lang_indices] = counts_table["n"].to_numpy()
    ngrams, scripts = (
        p / np.maximum(p.sum(axis=0), 1) for p in np.split(counts, [_NUM_BUCKETS])
    )
    log_likelihoods = np.log(ngrams + SMOOTHING / _NUM_BUCKETS)
    return LanguageModel(languages, log_likelihoods, scripts >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's `doc_id`, primary `lang`, `score` and single-language `spans`.

    Spans use code point offsets and cover every word, with no truncation. `score` is the expected
    fraction of letters in `lang`. Ties go to the language with more training text. Texts that are
    null or contain no letters are labelled `und`, with score 0 and no spans. Duplicate rows and
    rows with a null id are labelled normally, extra columns are ignored, and empty input returns
    an empty result.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    chunk_bytes = 32 * 2**20 // max(len(model.languages), 8)

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield _identify_batch_languages(
                chunk, broadcast_model.value, switch_penalty
            )

    return select_text_columns(docs).mapInArrow(identify_partition, _RESULT_SCHEMA)


def viterbi(
    scores: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the best label path per text and return each span's first word index and label.

    `scores` has shape (words, labels), and `sizes` holds each text's word count. Decoding is
    vectorised across texts, so it takes one step per word of the longest text, not of all texts.
    """
    text_starts = sizes_to_offsets(sizes)[:-1]
    longest_first = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
    step_order = text_starts[longest_first][
        concat_ranges(0 * active, active)
    ] + parent_indices(active)

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    trellis = scores[step_order]
    previous = np.zeros((len(sizes), scores.shape[1]), scores.dtype)
    for start, end in pairwise(sizes_to_offsets(active).tolist()):
        current = trellis[start:end]
        current += np.maximum(previous[: end - start], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current
    path_scores = np.empty_like(scores)
    path_scores[step_order] = trellis

    is_text_start = np.zeros(len(scores), bool)
    is_text_start[text_starts[sizes > 0]] = True
    is_span_start = (np.roll(path_scores, 1, axis=0) < -penalty) | is_text_start[
        :, None
    ]
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32)[:, None]
    )
    labels = np.full(len(scores), -1)
    last = (text_starts + sizes - 1)[sizes > 0]
    while len(last):
        label = path_scores[last].argmax(axis=1)
        first = backpointers[last, label]
        labels[first] = label
        last = first[~is_text_start[first]] - 1
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _identify_batch_languages(
    chunk: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    words = Words.of(chunk["text"], _LETTERS)
    features = CharacterFeatures.of(words.vocabulary)
    word_indices = np.flatnonzero(features.sizes[words.ids])
    ids = words.ids[word_indices]
    text_bounds = np.searchsorted(word_indices, words.bounds)
    scores = model.word_scores(features).take(ids, axis=0)
    starts, labels = viterbi(scores, np.diff(text_bounds), penalty)

    span_bounds = np.append(starts, len(ids))
    text_span_offsets = np.searchsorted(starts, text_bounds)
    span_scores = segment_sums(scores, span_bounds)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    span_letters = segment_sums(features.sizes[ids], span_bounds)
    letter_counts = segment_sums(
        odds * (span_letters / odds.sum(axis=1))[:, None], text_span_offsets
    )
    primary = np.where(
        letter_counts.any(axis=1), letter_counts.argmax(axis=1), len(model.languages)
    )

    langs = pa.array([*model.languages, UNDETERMINED])
    start, end = words.spans(word_indices[starts], word_indices[span_bounds[1:] - 1])
    spans = pa.StructArray.from_arrays(
        [start, end, langs.take(labels)], ["start", "end", "lang"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang": langs.take(primary),
            "score": letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            "spans": pa.ListArray.from_arrays(
                text_span_offsets.astype(np.int32), spans
            ),
        }
    )


def _count_ngrams_and_scripts(texts: pa.Array) -> np.ndarray:
    """Return the n-gram bucket counts of `texts`, followed by their script counts."""
    words = Words.of(texts, _LETTERS)
    features = CharacterFeatures.of(words.vocabulary)
    weights = np.repeat(
        np.bincount(words.ids, minlength=len(features.sizes)), features.sizes
    )
    ngram_counts = sum(
        np.bincount(buckets, weights, _NUM_BUCKETS) for buckets in features.ngrams
    )
    return np.concatenate(
        [ngram_counts, np.bincount(features.scripts, weights, _NUM_SCRIPTS)]
    )


def _get_script_ids(codepoints: np.ndarray) -> np.ndarray:
    """Return the 1-based script id of each code point, or 0 if its script is not listed."""
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.intp)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            lookup[first : last + 1] = script_id
    return lookup[codepoints]
