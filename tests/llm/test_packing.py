"""Tests that sequence packing preserves token ids, limits padding and follows the sum-of-squares heuristic."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.batches import WordSpans
from footfall.llm.corpus import read_table, get_tokenizer_path
from footfall.llm.packing import (
    VOCABULARY,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
    packed_pieces_query,
)
from footfall.llm.tokenizing import TextEncoder
from footfall.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support.compare import collect_rows


def encode_texts(texts, vocabulary=VOCABULARY):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def expected_padding(length, capacity):
    assert length <= capacity
    return capacity - length if length & (length - 1) else 0


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_preserves_token_ids_for_edge_case_and_long_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> a<|endoftext|>b",
        generate_text(0, 30_000),
    ]
    texts += [generate_text(count, count, "bb") for count in range(90)]
    docs = with_clashing_columns(
        create_documents_df(spark, texts), "start", "ids", "offset"
    )
    pieces = pack_documents(
        docs, get_tokenizer_path(vocabulary), capacity=128, max_padding=2, max_open=10
    ).collect()
    ids_by_doc = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == encode_texts(texts, vocabulary)
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert (
        max(expected_padding(length, 128) for length in sequence_lengths(pieces)) <= 2
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = get_tokenizer_path(VOCABULARY)
    pieces = pack_documents(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, "c")]).coalesce(1),
        path,
        8,
        max_padding=0,
    )
    assert [row.doc_id for row in pieces.collect()] == [None, 1, 1]
    (sequence,) = assemble_sequences(pieces).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == sum(
        encode_texts(["c", "a b", "a b"]), []
    )
    assert sequence.offsets == [0, 2, 5]
    assert pack_documents(create_documents_df(spark, []), path).count() == 0


def test_each_placement_minimises_sum_of_squares():
    packer = SumOfSquaresPacker(20)
    rng = random.Random(0)
    for _ in range(500):
        size, costs = rng.randint(1, 20), {}
        for level in range(21 - size):
            if level == 0 or packer.counts[level]:
                counts = packer.counts.copy()
                counts[level] -= 1
                counts[level + size] += 1
                costs[level] = (counts[1:20] ** 2).sum()
        packer.place(Piece(0, size, 0, np.zeros(size)))
        assert (packer.counts**2).sum() == min(costs.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(0, 5), st.integers(1, 6))
def test_early_window_eviction_preserves_all_tokens(sizes, max_padding, max_open):
    documents = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]
    windows = list(pack_stream(documents, 30, max_padding, max_open))
    packed = sorted(
        (piece.doc_id, token_id)
        for window in windows
        for piece in window
        for token_id in piece.ids
    )
    assert packed == [
        (doc_id, token_id)
        for doc_id, size in enumerate(sizes)
        for token_id in range(size)
    ]
    assert all(piece.start == piece.ids[0] for window in windows for piece in window)
    assert all(
        expected_padding(sum(len(piece.ids) for piece in window), 30) <= max_padding
        for window in windows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("ab\0é \n", max_size=60) | st.text("ab", min_size=13, max_size=18),
            min_size=1,
        )
    )
)
def test_word_cache_handles_slot_collisions(batches):
    def encode_words(words):
        return np.array([ord(char) for word in words for char in word]), np.array(
            [len(word) for word in words]
        )

    cache = WordCache(encode_words, n_slots=4)
    for texts in batches:
        ids, offsets = cache.encode(WordSpans.of(pa.array(texts)))
        decoded = [
            "".join(map(chr, ids[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]
        assert decoded == ["".join(split_words(text)) for text in texts]


def test_plain_word_fast_path_matches_tokenizer():
    rng = random.Random(0)
    alphabets = [
        "aJsİßΣ'.,!1 \n\u0301\u030c\xa0",
        [*map(chr, range(0x500))],
        [*map(chr, range(0xC0, 0x250))],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) + suffix
        for alphabet in alphabets
        for suffix in ["", "."] * 3000
    ]
    encoder = TextEncoder(
        Path(get_tokenizer_path(VOCABULARY)).read_text(encoding="utf-8")
    )
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        [*ids[start:end], 1] for start, end in zip(offsets, offsets[1:])
    ] == encode_texts(texts)


def test_query_preserves_tokens_with_low_padding_on_sample(spark, sample_folder):
    doc_ids, texts = zip(
        *collect_rows(
            read_table(spark, sample_folder, "documents").select("doc_id", "text")
        )
    )
    expected = dict(zip(doc_ids, encode_texts(texts)))
    token_counts = defaultdict(int)
    pieces = packed_pieces_query(spark, sample_folder).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == token_counts[piece.doc_id]
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(expected[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(pieces)
    assert sum(expected_padding(length, 2048) for length in lengths) < 0.005 * sum(
        lengths
    )


def test_packer_evicts_one_window_and_leaves_others_open():
    packer = SumOfSquaresPacker(100)
    for size in (55, 60, 70, 90):
        assert packer.place(Piece(size, size, 0, np.arange(size))) is None
    evicted = packer.evict(max_padding=0)
    assert [(piece.doc_id, piece.start, len(piece.ids)) for piece in evicted] == [
        (90, 0, 90),
        (55, 0, 10),
    ]
    assert np.flatnonzero(packer.counts).tolist() == [45, 60, 70] and packer.n_open == 3
