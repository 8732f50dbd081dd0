"""Tests that chunked encoding matches SentencePiece for any chunk boundaries and that decoding round-trips."""

import random
from functools import reduce
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm.corpus import read_table, get_tokenizer_path
from footfall.llm.piece_lattice import (
    SPACE_MARK,
    Chunk,
    PieceLattice,
    boundary_states,
    max_plus,
)
from footfall.llm.sentence_pieces import (
    MODEL,
    decode_documents,
    encode_documents,
    piece_round_trip_query,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(MODEL))


def test_handles_chunk_boundaries_inside_words_runs_and_unknown_characters(
    spark, processor
):
    rng = random.Random(0)
    unspaced_texts = [
        "".join(generate_words(seed, 80, lang))
        for seed, lang in enumerate(("aa", "bb", "cc"))
    ]
    runs = [
        "a" * 333,
        " " * 200,
        "=" * 150 + "-" * 99,
        "the" * 70,
        "<s> <unk> <0x41> </s>" * 5,
        "mark▁inside " * 9,
    ]
    random_texts = [
        "".join(rng.choices("ent  i.\n汉😀", k=length)) for length in range(14, 90)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *unspaced_texts,
                *runs,
                *random_texts,
                generate_text(0, 400),
            ]
        )
    )
    rows += [(500, generate_text(1, 30))] * 2 + [
        (500, generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (None, "short"),
    ]

    docs = with_clashing_columns(create_df(spark, rows), "ids", "chunk", "first")
    decoded = decode_documents(
        encode_documents(docs, get_tokenizer_path(MODEL), chunk_chars=17),
        get_tokenizer_path(MODEL),
    )
    expected = [
        (doc_id, processor.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert_same_rows(decoded.select("doc_id", "ids", "text"), expected)


def test_sentencepiece_encode_calls_span_at_most_two_pieces(processor, monkeypatch):
    text = generate_text(0, 1500, "bb")
    encode_calls = []
    original_encode = SentencePieceProcessor.encode
    expected = processor.encode(text)
    normalised = f" {text}".replace(" ", SPACE_MARK)
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, part: encode_calls.append(part) or original_encode(self, part),
    )
    lattice = PieceLattice(processor.serialized_model_proto())
    chunks = [
        Chunk(normalised, start, min(start + 1000, len(normalised)))
        for start in range(0, len(normalised), 1000)
    ]
    states = boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    assert (
        lattice.backtrace(chunks, states, states[1:]).flatten().to_pylist() == expected
    )
    assert lattice.encode([normalised]).to_pylist() == [expected]
    pieces = {"", *map(processor.id_to_piece, range(len(processor)))}
    assert all(
        any({part[:i], part[i:]} <= pieces for i in range(len(part) + 1))
        for part in encode_calls
    )


@pytest.mark.parametrize("n_matrices", range(1, 8))
def test_max_plus_products_find_highest_scoring_path(n_matrices):
    rng = np.random.default_rng(n_matrices)
    sizes = rng.integers(1, 4, n_matrices + 1)
    matrices = [
        rng.integers(-9, 0, shape).astype(float) for shape in zip(sizes, sizes[1:])
    ]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(states, states[1:]))
        )

    best_score = max(map(score_path, product(*map(range, sizes))))
    assert (
        score_path(boundary_states(matrices))
        == best_score
        == reduce(max_plus, matrices).max()
    )


def test_handles_empty_input_and_undecodable_ids(spark):
    assert (
        encode_documents(
            create_documents_df(spark, []), get_tokenizer_path(MODEL)
        ).count()
        == 0
    )
    token_ids = create_df(
        spark, [(None,), ([],), ([None, 1, 10**6],), ([258],)], "ids array<int>"
    )
    decoded = decode_documents(
        with_clashing_columns(token_ids, "text"), get_tokenizer_path(MODEL)
    ).select("text")
    assert_same_rows(decoded, [(None,), ("",), ("",), ("\N{REPLACEMENT CHARACTER}",)])


def test_query_matches_sentencepiece_on_sample(spark, sample_folder, processor):
    rows = collect_rows(
        read_table(spark, sample_folder, "documents").select("doc_id", "text")
    )
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        piece_round_trip_query(spark, sample_folder),
        [(doc_id, len(ids), ids, True) for doc_id, ids in encoded],
    )
