"""Tests that substring deduplication matches a brute-force reference that counts every word n-gram."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from footfall.llm.batches import WordSpans
from footfall.llm.corpus import read_table
from footfall.llm.count_min import filter_duplicate_candidates
from footfall.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passages_query,
)
from tests.llm.corpora import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_substring_dedup(texts, window):
    documents = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(documents, doc_ngrams):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def assert_matches_brute_force(spark, rows, window):
    actual = collect_rows(remove_repeated_passages(create_df(spark, rows), window))
    expected = [
        (
            doc_id,
            kept_words,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force_substring_dedup([text for _, text in rows], window)
        )
    ]
    assert_same_rows(
        [(doc_id, split_words(text), *counts) for doc_id, text, *counts in actual],
        expected,
    )


def test_removes_all_duplicate_passages_and_keeps_near_matches(spark):
    passage = generate_text(1, 35)
    too_short = generate_text(2, 34)
    texts = [
        f"{generate_text(3, 50)} {passage} {generate_text(4, 50)}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"{too_short} left",
        f"{too_short} right",
        f"{generate_text(5, 60)} between {generate_text(5, 60)}",
        "echo " * 36,
        "alone " * 35,
        "tick tock " * 100,
        f"{generate_text(6, 100_000)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    duplicate_and_null_id_rows = [(50, generate_text(7, 40))] * 2 + [
        (50, generate_text(8, 40)),
        (None, generate_text(9, 40)),
        (None, passage),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_and_null_id_rows], 35
    )


def test_hash_collisions_do_not_remove_words(spark):
    assert len(set(WordSpans.of(pa.array(COLLIDING_WORDS)).hashes())) == 1
    deduped_df = remove_repeated_passages(
        create_documents_df(
            spark, [f"{generate_text(0, 34)} {word}" for word in COLLIDING_WORDS]
        )
    )
    assert collect_rows(deduped_df.select("n_words", "n_removed")) == [(35, 0), (35, 0)]


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate([*texts, "a rare b"])), window)


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark, ["a  b\nx y z\tc\n", " x y z", None, "", "as\r\nit  was "]
    )
    deduped_df = remove_repeated_passages(
        with_clashing_columns(docs_df, "suspects", "id_key", "other_0", "n_words"), 3
    )
    assert deduped_df.columns[1:] == [
        "text",
        "suspects",
        "id_key",
        "other_0",
        "a.b",
        "two words",
        "n_words",
        "n_removed",
    ]
    rows = sorted(collect_rows(deduped_df))
    assert [row[1] for row in rows] == ["a  b\nc\n", " ", None, "", "as\r\nit  was "]
    assert {row[2:7] for row in rows} == {("mine",) * 5}


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "size, most_others", [(30_000, 300), (5_000_000, 10), (8, 20_000)]
)
def test_count_min_sketch_has_no_false_negatives_at_any_size(spark, size, most_others):
    values = when(col("id") < 10_000, col("id") % 5000).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=7).withColumn("key", xxhash64(values))
    candidate_ids = {
        row[0] for row in collect_rows(filter_duplicate_candidates(df, "key", size))
    }
    assert candidate_ids >= set(range(10_000))
    assert len(candidate_ids) - 10_000 <= most_others


def test_query_on_sample_data(spark, sample_folder):
    ids, texts = zip(
        *collect_rows(
            read_table(spark, sample_folder, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in zip(
            ids,
            (len(split_words(text)) for text in texts),
            brute_force_substring_dedup(texts, 35),
        )
    ]
    assert_same_rows(repeated_passages_query(spark, sample_folder), expected)
