"""Tests that near-duplicate groups match a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit

from footfall.llm import count_min, near_dedup
from footfall.llm.corpus import read_table
from footfall.llm.hamming_index import HammingIndex
from footfall.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates_query,
)
from footfall.llm.prefix_filter import build_prefix_index
from footfall.llm.shingles import may_be_alike, sign
from footfall.llm.tiles import filter_candidate_buckets
from tests.llm.corpora import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.llm.overlaps import (
    find_connected_components,
    find_similar_pairs,
    build_shingle_sets,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_near_dedup(rows, length):
    sets = build_shingle_sets(rows, length)
    component = {doc_id: doc_id for doc_id in sets}
    for (a, set_a), (b, set_b) in combinations(
        sorted(sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            set_a
            and 100 * len(set_a) >= 80 * len(set_b)
            and component[a] != component[b]
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
                merged = {component[a], component[b]}
                component = {
                    doc_id: min(merged) if label in merged else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def test_handles_chains_dense_clusters_and_pairs_at_threshold(spark):
    rng = random.Random(0)
    edit_chain = [generate_words(1, 120)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 3))
    cluster = [
        apply_random_edits(generate_words(2, 100), rng, rng.randrange(6))
        for _ in range(120)
    ]
    unique_words = [f"w{i}" for i in range(104)]
    at_threshold = [
        unique_words[:83],
        unique_words[:103],
        unique_words[::-1][:83],
        unique_words[::-1],
    ]
    long_docs = [
        generate_words(3, 50_000),
        apply_random_edits(generate_words(3, 50_000), rng, 500),
    ]
    texts = [
        " ".join(words) for words in (*edit_chain, *cluster, *at_threshold, *long_docs)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "ÉCOLE",
        "a b c",
        "a b b c",
        "a b",
        "b a",
        "a a a a",
        "a " * 9,
    ]
    texts += [*COLLIDING_WORDS, " ".join(f"a b c {word}" for word in COLLIDING_WORDS)]
    rng.shuffle(texts)
    actual = near_duplicate_groups(
        create_documents_df(spark, texts),
        4,
        index=HammingIndex(tile_size=16, crowd_size=20),
    )
    assert_same_rows(actual, brute_force_near_dedup(enumerate(texts), 4))


@pytest.mark.parametrize("fills", [[350], range(100, 400)])
def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch, fills):
    n_candidates = []
    n_active = []
    original_confirm = near_dedup._confirmed
    original_compare = HammingIndex.pairs_across_groups

    def confirm_spy(pairs, *args):
        n_candidates.append(pairs.count())
        return original_confirm(pairs, *args)

    def compare_spy(index, members, *args):
        n_active.append(members.agg(F.max("n_active")).first()[0] or 0)
        return original_compare(index, members, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirm_spy)
    monkeypatch.setattr(HammingIndex, "pairs_across_groups", compare_spy)
    lengths = random.Random(0).choices(fills, k=1000)
    template = [f"t{i}" for i in range(1650)]
    texts = [
        " ".join([*template, *(f"{page}.{i}" for i in range(n_unique))])
        for page, n_unique in enumerate(lengths)
    ]
    # Two pages share the template's 1,647 shingles, so they match if they have at most 411 unique words combined.
    linked = [
        page for page, n_unique in enumerate(lengths) if n_unique + min(lengths) <= 411
    ]
    expected = [
        (page, linked[0] if page in linked else page) for page in range(len(texts))
    ]
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, texts), 4).select(
            "doc_id", "component_id"
        ),
        expected,
    )
    assert sum(n_candidates) < 6 * len(texts)
    # Within a tile, each bucket member is compared only with that bucket's active members.
    assert max(n_active) <= HammingIndex().crowd_size


@pytest.mark.parametrize("sketch_bound", [0, 10**6])
def test_prefix_filter_assigns_similar_pairs_a_shared_bucket(
    spark, monkeypatch, sketch_bound
):
    monkeypatch.setattr(count_min, "_MAX_BROADCAST_BLOCKS", sketch_bound)
    rng = random.Random(0)
    sets = [
        set(rng.sample([*range(14), f"own{i}", f"more{i}"], rng.randint(1, 16)))
        for i in range(150)
    ]
    rows = [(i, " ".join(map(str, words)), len(words)) for i, words in enumerate(sets)]
    texts = create_df(spark, rows, "id long, text string, n_shingles long")
    buckets = [{} for _ in sets]
    for text_id, bucket, passive in collect_rows(
        build_prefix_index(texts, shingle_words=1, min_percent=60)
    ):
        buckets[text_id][bucket] = passive
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100
    for buckets_a, buckets_b in ((buckets[a], buckets[b]) for a, b in similar_pairs):
        assert any(
            not (buckets_a[bucket] and buckets_b[bucket])
            for bucket in buckets_a.keys() & buckets_b.keys()
        )


def test_texts_sharing_a_doc_id_merge_their_components(spark):
    rows = [
        (5, generate_text(1, 99)),
        (5, generate_text(2, 99)),
        (5, None),
        (7, generate_text(1, 100)),
        (3, generate_text(2, 100)),
        (9, generate_text(3, 99)),
    ]
    actual = near_duplicate_groups(create_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(actual, [(5, 3), (5, 3), (5, 5), (7, 3), (3, 3), (9, 9)])


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_hamming_index_finds_exactly_the_pairs_within_radius(spark, errors):
    index = HammingIndex(n_chunks=3, chunk_length=4, chunk_errors=errors, tile_size=8)
    rng = random.Random(errors)
    rows = [(i, rng.choices([-1, 1], k=12)) for i in range(80)]
    signatures = create_df(
        spark, [*rows, (80, [7] * 12)], "id long, signature array<smallint>"
    )
    signatures = signatures.join(index.ids_with_neighbours(signatures), "id")
    assert {row.id for row in signatures.collect()} == set(range(80))

    signatures = signatures.withColumns({"n_shingles": lit(1), "parities": array("id")})
    followers = (
        index.followers(signatures)
        .withColumns({"group": col("id"), "passive": lit(False)})
        .cache()
    )
    cross_group_pairs = index.pairs_across_groups(
        filter_candidate_buckets(followers),
        signatures,
        screen=lambda sizes, parities, a, b: a != b,
    )
    leader_pairs = index.pairs_with_leaders(followers, signatures).select(
        least("a", "b"), greatest("a", "b")
    )
    actual = leader_pairs.union(cross_group_pairs.drop("distance"))
    distances = {
        (a, b): sum(x != y for x, y in zip(sig_a, sig_b))
        for (a, sig_a), (b, sig_b) in combinations(rows, 2)
    }
    assert index.radius in distances.values()
    assert set(collect_rows(actual)) == {
        pair for pair, distance in distances.items() if distance <= index.radius
    }
    followers.unpersist()


def test_pairs_at_threshold_pass_prefilter_and_are_within_radius():
    texts = [
        " ".join(f"w{pair}.{i}" for i in range(pair * factor))
        for pair in range(1, 300)
        for factor in (4, 5)
    ]
    table = pa.Table.from_batches(
        sign([pa.record_batch({"text": texts})], 1, HammingIndex().length, in_full=True)
    )
    filter_args = (
        table["n_shingles"].to_numpy(),
        table["parities"].to_numpy(),
        *np.arange(len(texts)).reshape(-1, 2).T,
    )
    assert (
        may_be_alike(*filter_args, 80).all()
        and not may_be_alike(*filter_args, 81).any()
    )
    signatures = np.array(table["signature"].to_pylist())
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.max() <= HammingIndex().radius
    assert (distances.mean(), distances.std()) == pytest.approx((20, 4), abs=0.7)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (None, other_text),
        (7, None),
        (8, None),
        (6, ""),
    ]
    docs = with_clashing_columns(
        create_df(spark, rows), "kept", "digest", "row", "id", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, text), (None, other_text), (7, None), (8, None), (6, "")]
    assert_same_rows(deduplicated, [(*row, *["mine"] * 7) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample_folder):
    rows = collect_rows(
        read_table(spark, sample_folder, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        near_duplicates_query(spark, sample_folder), brute_force_near_dedup(rows, 4)
    )


def test_query_matches_exact_components_on_large_sample(spark, large_folder):
    sets = build_shingle_sets(
        collect_rows(
            read_table(spark, large_folder, "documents").select("doc_id", "text")
        ),
        4,
    )
    edges = [(a, b) for a, b, _ in find_similar_pairs(sets, min_percent=80)]
    assert len(edges) > 100
    expected = [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(sets, edges).items()
    ]
    assert_same_rows(near_duplicates_query(spark, large_folder), expected)
