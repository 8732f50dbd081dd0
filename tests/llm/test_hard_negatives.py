"""Tests that mined hard-negative triplets match brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.corpus import read_table
from footfall.llm.hard_negatives import SegmentIndex, mine_hard_negatives
from footfall.llm.segment_bounds import Vectors, prune_by_bounds, with_summaries
from tests.llm.corpora import create_df, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

COLUMNS = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, anchor_stride):
    valid_vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    }
    for anchor in (vec_id for vec_id in valid_vectors if vec_id % anchor_stride == 0):
        label, vector = valid_vectors[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (_, other) in valid_vectors.items()
        }
        ranking = sorted(
            valid_vectors.keys() - {anchor},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        for positive in [
            vec_id for vec_id in ranking if valid_vectors[vec_id][0] == label
        ][:5]:
            negatives = (
                vec_id for vec_id in ranking if valid_vectors[vec_id][0] != label
            )
            hard_negatives = [
                other
                for other in negatives
                if 80 * scores[positive]
                <= 100 * scores[other]
                <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:5], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def build_summarised_vectors(values, lengths):
    ids = np.arange(len(values))
    batch = pa.record_batch({"vec_id": ids, "label": ids, "vector": values.tolist()})
    return Vectors.of(
        pa.Table.from_batches(with_summaries([batch], lengths)), lengths
    ).take(ids)


@pytest.mark.parametrize(
    "index", [SegmentIndex(), SegmentIndex(lengths=(5, 3), block_components=300)]
)
def test_handles_ties_duplicates_large_scores_and_invalid_rows(spark, index):
    rng = random.Random(0)
    rows = [
        (n, rng.choices([-0.5, 0.0, 0.003, 0.5, 1.0], k=7), rng.randrange(3))
        for n in range(-20, 300)
    ]
    rows += [(n, [1.0] * 7, n % 2) for n in range(300, 450)]
    rows += [
        (n, [rng.uniform(1e6, 1.1e6) for _ in range(7)], n % 4) for n in range(450, 471)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 7,
        [1.0],
        [1.0] * 9,
        [None] * 7,
        [math.nan] * 7,
        [math.inf, 1.0],
        [1e30] * 7,
    ]
    rows += [(500 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (600, [1.0] * 7, None),
        (None, [1.0] * 7, 1),
        (610, [1.0], 8),
        (620, [1.0], 9),
        (621, [-1.0], 9),
    ]
    embeddings = with_clashing_columns(
        create_df(spark, rows + rows[:30], COLUMNS), "vector", "anchor", "score", "row"
    )
    assert_same_rows(
        mine_hard_negatives(embeddings, col("vec_id") % 10 == 0, index=index),
        brute_force_hard_negatives(rows, 10),
    )


@pytest.mark.parametrize("size", [3, 2**28])
def test_pruning_keeps_pairs_with_tight_bounds(size):
    values = np.random.default_rng(size).integers(-size, size, (400, 13))
    queries = build_summarised_vectors(values, (16, 4, 2, 1))
    indices = np.arange(len(values))
    for candidates in (values, -values, np.ones_like(values), values[::-1]):
        scores = (values * candidates).sum(axis=1)
        assert len(
            prune_by_bounds(
                queries,
                build_summarised_vectors(candidates, (16, 4, 2, 1)),
                indices,
                indices,
                scores,
                scores,
            )[0]
        ) == len(indices)


def test_each_finer_level_prunes_more_pairs():
    noise = np.random.default_rng(0).integers(-40, 40, (3, 300, 64))
    values = (
        noise[0, :, ::16].repeat(16, axis=1)
        + noise[1, :, ::4].repeat(4, axis=1) // 2
        + noise[2] // 4
    )
    tenth_best, best = np.sort(values @ values.T, axis=1)[:, [-10, -1]].T
    pair_counts = []
    for lengths in [(16,), (16, 4), (16, 4, 2)]:
        vectors = build_summarised_vectors(values, lengths)
        pair_counts.append(
            len(
                prune_by_bounds(
                    vectors,
                    vectors,
                    *np.indices((300, 300)).reshape(2, -1),
                    tenth_best,
                    best
                )[0]
            )
        )
    assert 300 * 300 / 3 > pair_counts[0] > pair_counts[1] > pair_counts[2] >= 300 * 10


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(create_df(spark, [], COLUMNS), lit(True)).count() == 0


def test_matches_brute_force_on_large_sample(spark, large_folder):
    embeddings = read_table(spark, large_folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert_same_rows(
        mine_hard_negatives(embeddings, col("vec_id") % 50 == 0),
        brute_force_hard_negatives(collect_rows(embeddings), 50),
    )
