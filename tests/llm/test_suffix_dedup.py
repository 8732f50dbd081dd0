"""Tests that suffix array deduplication matches a brute-force reference that indexes every byte window."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import suffix_dedup
from footfall.llm.corpus import read_table
from footfall.llm.suffix_array import longest_previous_factors, previous_smaller
from footfall.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_suffix_dedup(rows, length, keep_first):
    """Yield each row's ID, deduplicated text, total and removed byte counts, removed spans and kept bytes."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    removal_masks = {doc_id: bytearray(len(text)) for doc_id, text in texts}
    for row, (doc_id, text) in enumerate(texts):
        for pos in range(len(text) - length + 1):
            first_row, first_pos = divmod(
                first_seen.setdefault(
                    hash(text[pos : pos + length]), row * 2**32 + pos
                ),
                2**32,
            )
            first_id = texts[first_row][0]
            if (first_id, first_pos) != (doc_id, pos):
                removal_masks[doc_id][pos : pos + length] = b"x" * length
            if (first_row, first_pos) != (row, pos) and not keep_first:
                removal_masks[first_id][first_pos : first_pos + length] = b"x" * length
    for (doc_id, text), (_, original) in zip(texts, rows):
        spans = [run.span() for run in re.finditer(b"x+", removal_masks[doc_id])]
        kept_chunks = [
            text[run.start() : run.end()]
            for run in re.finditer(b"\0+", removal_masks[doc_id])
        ]
        decoded_text = original and "".join(
            chunk.decode(errors="ignore") for chunk in kept_chunks
        )
        yield doc_id, decoded_text, len(text), removal_masks[doc_id].count(
            b"x"
        ), spans, b"".join(kept_chunks)


def assert_matches_brute_force(docs_df, length, keep_first, **options):
    deduped_df = remove_repeated_bytes(docs_df, length, keep_first, **options)
    actual = collect_rows(
        deduped_df.select(
            "doc_id", "text", "n_bytes", "n_removed", "spans", "kept_bytes"
        )
    )
    actual = [
        (*row, [tuple(span.values()) for span in spans], kept_bytes)
        for *row, spans, kept_bytes in actual
    ]
    assert_same_rows(
        actual,
        brute_force_suffix_dedup(
            collect_rows(docs_df.select("doc_id", "text")), length, keep_first
        ),
    )
    return deduped_df


@given(st.lists(st.integers(0, 99), unique=True, min_size=1))
def test_previous_smaller_values(values):
    expected = [
        next((prev for prev in values[:i][::-1] if prev < value), -1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=20), st.integers(1, 20)),
        min_size=1,
        max_size=6,
    )
)
def test_longest_previous_factors_match_brute_force(samples):
    texts, counts = zip(
        *(
            (text.encode(), min(count, len(text)))
            for text, count in samples + samples[:1]
        )
    )
    suffixes = [text[i:] for text, count in zip(texts, counts) for i in range(count)]
    for i, (length, source) in enumerate(
        zip(*longest_previous_factors(pa.array(texts), np.array(counts)))
    ):
        prefix_lengths = [
            len(commonprefix([suffixes[i], earlier])) for earlier in suffixes[:i]
        ]
        assert length == max(prefix_lengths, default=0) and (
            prefix_lengths[source] == length if length else source == -1
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_handles_duplicates_overlaps_near_matches_and_edge_cases(spark, keep_first):
    passage = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    texts = [
        f"{generate_text(3, 50)}<{passage}>{generate_text(4, 50)}",
        passage,
        *(f"{marker}{too_short}{marker}" for marker in "12"),
        *(passage[:200], passage[200:]),
        *(f"{first}{generate_text(5, 80, 'cc')}{last}" for first, last in ("éé", "©ê")),
        f"{generate_text(6, 90)}|{generate_text(6, 90)}",
        *("a" * 400, "b" * 401, "tick tock " * 300),
        f"{generate_text(7, 11_000)[:65_300]}{passage}{generate_text(8, 30_000)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(50, generate_text(9, 100))] * 2,
        (None, passage),
        (-7, generate_text(3, 50) + "<" + passage[:300]),
    ]
    docs_df = with_clashing_columns(create_df(spark, rows), "place", "own", "spans")
    deduped_df = assert_matches_brute_force(docs_df, 400, keep_first)
    assert deduped_df.columns[2:] == [
        "place",
        "own",
        "a.b",
        "two words",
        "n_bytes",
        "n_removed",
        "spans",
        "kept_bytes",
    ]


@pytest.mark.parametrize(("length", "keep_first"), [(48, True), (9, False)])
def test_splits_skewed_anchors_to_fit_size_limit(spark, length, keep_first):
    rng = random.Random(length)
    common_text = generate_text(0, 12)
    texts = [
        "".join(
            rng.choices(["a", "b", "é", common_text], [5, 5, 1, 1], k=rng.randrange(40))
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, texts + texts[:20]),
        length,
        keep_first,
        max_anchor_bytes=12 * length,
    )


def test_removes_nothing_without_suffix_array_match(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_dedup,
        "longest_previous_factors",
        lambda _, counts: np.zeros((2, counts.sum()), int),
    )
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, [generate_text(0, 200)] * 3), keep_first=False
    )
    assert collect_rows(deduped_df.select("n_removed")) == [(0,)] * 3


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0


def test_query_on_sample_data(spark, sample_folder):
    rows = collect_rows(
        read_table(spark, sample_folder, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, _, n_bytes, n_removed, spans, kept_bytes in brute_force_suffix_dedup(
            rows, 400, keep_first=False
        )
    ]
    assert_same_rows(repeated_bytes_query(spark, sample_folder), expected)
