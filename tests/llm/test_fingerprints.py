"""Test Order MinHash against a brute-force reference, and its sensitivity to order, repetition and content."""

import random
import struct
from collections import Counter
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from footfall.llm.fingerprints import OrderMinHash, fingerprint_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support.compare import collect_rows


def spark_hash(*values):
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed


def parts(word):
    return (
        [word[i : i + 4] for i in range(len(word) - 3)]
        if len(word.encode()) > 32
        else [word]
    )


def brute_force_fingerprint(text, minhash):
    tokens = (
        list(text or [""])
        if minhash.by_characters
        else [part for word in split_words(text) for part in parts(word)]
    )
    kmer_counts, entries = Counter(), []
    for i in range(max(len(tokens) - minhash.k + 1, 1)):
        kmer = (
            spark_hash(*(token.encode() for token in tokens[i : i + minhash.k])) >> 32
        )
        entries.append(
            spark_hash(struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer]))
            >> 32
            << 31
            | i
        )
        kmer_counts[kmer] += 1
    fingerprint = ""
    for slot in range(minhash.n_slots):
        slot_entries = sorted(
            entry
            for entry in entries
            if entry // ((2**63 - 1) // minhash.n_slots) == slot
        )
        rehashed = {
            spark_hash(struct.pack("<i", slot), struct.pack("<q", entry >> 31)): entry
            for entry in entries
        }
        selected = list(
            dict.fromkeys([*slot_entries, *map(rehashed.get, sorted(rehashed))])
        )[: minhash.tuple_size]
        in_text_order = [
            struct.pack("<q", entry >> 31)
            for entry in sorted(selected, key=lambda entry: entry % 2**31)
        ]
        fingerprint += (
            f"{spark_hash(struct.pack('<i', slot), *in_text_order) % 2**16:04x}"
        )
    return fingerprint


@pytest.mark.parametrize(
    "shape",
    [OrderMinHash(), OrderMinHash(k=3, tuple_size=3, n_slots=10, by_characters=True)],
)
def test_fingerprints_match_brute_force_reference(spark, shape):
    texts = [
        *EDGE_CASE_TEXTS,
        "tick tock " * 300,
        generate_text(0, 5000),
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    docs = with_clashing_columns(create_documents_df(spark, texts), "fingerprint", "x")
    actual = sorted(
        collect_rows(
            fingerprint_documents(docs, shape).select("doc_id", "fingerprint", "x")
        )
    )
    assert actual == [
        (doc_id, brute_force_fingerprint(text, shape), "mine")
        for doc_id, text in enumerate(texts)
    ]


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(0)
    words = generate_words(0, 3000)

    def replace_words(rate):
        return [
            f"edit{i}" if rng.random() < rate else word for i, word in enumerate(words)
        ]

    variants = [
        words,
        replace_words(0.02),
        replace_words(0.1),
        replace_words(0.3),
        generate_words(1, 3000, "bb"),
    ]
    variants += [words[1500:] + words[:1500], words * 3]
    minhash = OrderMinHash(n_slots=256)
    similarity = minhash.likeness(
        minhash.of(lit(" ".join(words))), minhash.of(col("text"))
    )
    scores = create_documents_df(
        spark, [" ".join(variant) for variant in variants]
    ).select("doc_id", similarity)
    same, few_edits, some_edits, many_edits, unrelated, swapped, tripled = [
        value for _, value in sorted(collect_rows(scores))
    ]
    assert 1 == same > few_edits > some_edits > many_edits > unrelated == 0
    # The swapped and tripled variants have almost the same k-mer set as the original.
    assert 0.35 < swapped < 0.65 and tripled < 0.25


def compute_similarities(spark, pairs):
    minhash = OrderMinHash()
    df = create_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in collect_rows(
            df.select(
                minhash.likeness(minhash.of(col("one")), minhash.of(col("other")))
            )
        )
    ]


def test_slots_behave_like_independent_permutations_on_short_texts(spark):
    texts = [[f"{doc_id}.{i}" for i in range(20)] for doc_id in range(400)]
    scores = compute_similarities(
        spark,
        [
            (" ".join(words), " ".join([*words[:9], "edit", *words[10:]]))
            for words in texts
        ],
    )
    # A slot matches only if both of its k-mers are among the 17 shared ones, out of 21 in the union.
    match_probability = 17 / 21 * 16 / 20
    assert mean(scores) == pytest.approx(match_probability, abs=0.02)
    assert (
        stdev(scores) < 1.15 * (match_probability * (1 - match_probability) / 64) ** 0.5
    )


@pytest.mark.parametrize("first", [ord("a"), 0x4E00, 0x1F600])
def test_single_edit_in_text_without_spaces_keeps_similarity_high(spark, first):
    text, other = (
        "".join(map(chr, random.Random(seed).choices(range(first, first + 26), k=2000)))
        for seed in (0, 1)
    )
    edited, unrelated = compute_similarities(
        spark, [(text, f"{text[:900]}#{text[901:]}"), (text, other)]
    )
    assert edited > 0.9 and unrelated < 0.1


def test_handles_empty_input_and_plan_has_no_python_udfs_or_shuffles(spark):
    result = fingerprint_documents(create_documents_df(spark, []))
    assert result.collect() == []
    assert not any(
        node in result._jdf.queryExecution().toString()
        for node in ("EvalPython", "Arrow", "Exchange")
    )
