"""Sequence packing: exact token round trips, and histogram packing versus per-chunk packing."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_text
from tidelake.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    shortest_pack_first,
)
from tidelake.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tidelake.session import create_small_df


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_without_special_tokens(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr("tidelake.llm.tokens.REMEMBERED_WORDS", 500)
    rng = Random(16)
    encoder = Encoder.from_file(tokenizer_path(name))
    fragments = [*"  \n\t\x0b\x1c\x00\x85\xa0\u2003\u0301'ΣİeE1!🙂"]
    fragments += ["'s", "'ll", "<|endoftext|>", "word"]
    for _ in range(4):
        texts = [None, *("".join(rng.choices(fragments, k=n % 20)) for n in range(300))]
        ids, sizes = encoder.encode(pa.array(texts))
        ids_by_text = [
            text_ids.tolist() for text_ids in np.split(ids, sizes.cumsum()[:-1])
        ]
        assert ids_by_text == encode_without_special_tokens(texts, name)


def test_unicode_word_encoding_matches_reference_tokenizer():
    rng = Random(20)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    texts = [
        "".join(rng.choices(letters, k=3)) + rng.choice(" .,!?'") for _ in range(5000)
    ]
    ids, _ = Encoder.from_file().encode(pa.array(texts))
    assert ids.tolist() == [
        token for text_ids in encode_without_special_tokens(texts) for token in text_ids
    ]


def test_histogram_packing_matches_per_chunk_packing():
    rng = Random(17)
    for max_length in (3, 20, 64):
        lengths = [rng.randint(1, max_length) for _ in range(500)]
        packs = []
        for length in sorted(lengths, reverse=True):
            if packs and min(packs) + length <= 64:
                packs[packs.index(min(packs))] += length
            else:
                packs.append(length)
        patterns = shortest_pack_first(Counter(lengths), 64)
        assert sorted(map(sum, patterns.elements())) == sorted(packs)
        assert sorted(sum(patterns.elements(), ())) == sorted(lengths)


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 257)}, 256
    )
    assert len(patterns) <= 3 * 256


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(18)
    texts = (
        [generate_text(rng, rng.randrange(100)) for _ in range(200)]
        + [None, ""]
        + ["same"] * 100
    )
    packed_df = pack(
        tokenize_and_chunk(create_documents_df(spark, texts), Encoder.from_file(), 64),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64).collect()
    }
    restored_ids = defaultdict(list)
    token_counts = Counter()
    for chunk in packed_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(restored_ids[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored_ids[chunk.doc_id] += ids[chunk.offset :][: chunk.length].tolist()
        token_counts[chunk.sequence_id] += chunk.length

    assert list(restored_ids.values()) == [
        [*ids, 1] for ids in encode_without_special_tokens(texts)
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    assert token_counts.total() > 0.98 * 64 * len(sequences)
    for sequence_id, size in token_counts.items():
        assert len(sequences[sequence_id].ids) == 4 * (
            size if size.bit_count() == 1 else 64
        )


def test_ranks_are_contiguous_across_slices_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("tidelake.llm.packing.RANK_SLICES", 7)
    schema = "doc_id long, start long, length long, offset long"
    chunks_df = create_small_df(
        spark, [(doc_id, 0, 2, -1) for doc_id in range(300)], schema
    )
    packed_df = pack(chunks_df, 6)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (n // 3, n % 3 * 2) for n in range(300)
    ]
    assert collect_sorted_rows(
        pack(chunks_df.repartition(3), 6)
    ) == collect_sorted_rows(packed_df)


def test_rejects_chunk_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 4 tokens"):
        pack(
            create_small_df(spark, [(1, 0, 5)], "doc_id long, start long, length long"),
            4,
        )
