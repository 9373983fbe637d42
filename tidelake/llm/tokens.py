"""Encode texts as token ids using a Hugging Face tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidelake.llm.arrays import segment_sums
from tidelake.llm.words import CASED_WHITESPACE_TABLE, Words, as_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each worker caches token ids for this many words (about 30 MB). Others are re-encoded each time.
REMEMBERED_WORDS = 2**19

# A plain word has only Latin, Greek or Cyrillic letters and an optional trailing punctuation mark.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x0500)) if letter.isalpha()]
_PLAIN_PUNCTUATION = ".,;:!?"

_SPACING_PROBE = " It's  a\ttest,\n\nof 12 spaces\x0b\x0c and\r\nÉnds . "


class Encoder:
    """A tokenizer wrapper that caches token ids per word when they do not depend on whitespace.

    This is detected with a probe string. Whitespace-sensitive tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @classmethod
    def from_file(cls, path: str | None = None) -> Encoder:
        """Load the tokenizer at `path`, or the default tokenizer from `$TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text("utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts, adding no special tokens."""
        if not self._ignores_spacing:
            encoded = [
                np.array(_encode_text(self._tokenizer, text), np.uint32)
                for text in _decode_utf8(texts)
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = Words.of(texts, CASED_WHITESPACE_TABLE)
        ids_per_word = self._looked_up(words.vocabulary).take(words.ids)
        token_counts = segment_sums(
            ids_per_word.value_lengths().to_numpy(), words.bounds, np.int64
        )
        return ids_per_word.flatten().to_numpy(), token_counts

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        ids_per_word = [
            _encode_text(self._tokenizer, word) for word in _SPACING_PROBE.split()
        ]
        return sum(ids_per_word, []) == _encode_text(self._tokenizer, _SPACING_PROBE)

    def _looked_up(self, vocabulary: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word in `vocabulary`, using the cache where possible."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = pa.array(
            map(self._ids_of_word, _decode_utf8(new_words)), self._word_ids.type
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    @cached_property
    def _ids_of_word(self) -> Callable[[str], list[int]]:
        return _build_word_encoder(self._tokenizer)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder that skips normalisation and pre-tokenization for plain words.

    These steps dominate tokenizer runtime, so their output is precomputed per letter and plain
    words go straight to the model. This fast path is used only if it matches the full tokenizer
    on probes covering all letters, punctuation marks and added tokens.
    """
    encode_full = partial(_encode_text, tokenizer)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if normalizer is None or pre_tokenizer is None:
        return encode_full
    splits = {
        c: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
        for c in _PLAIN_LETTERS
    }
    char_map = {
        ord(letter): parts[0][0] for letter, parts in splits.items() if len(parts) == 1
    }
    letters = "".join(map(chr, char_map))
    tokenize = tokenizer.model.tokenize
    suffix_ids = {suffix: encode_full(suffix) for suffix in ["", *_PLAIN_PUNCTUATION]}
    match_plain_word = re.compile(f"([{letters}]+)([{_PLAIN_PUNCTUATION}]?)").fullmatch

    def encode_fast(word: str) -> list[int]:
        if not (match := match_plain_word(word)):
            return encode_full(word)
        return [
            token.id for token in tokenize(match[1].translate(char_map))
        ] + suffix_ids[match[2]]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [
        *added_tokens,
        letters[::-1],
        *(letters + suffix for suffix in suffix_ids),
    ]
    return (
        encode_fast
        if all(encode_fast(p) == encode_full(p) for p in probes)
        else encode_full
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]
