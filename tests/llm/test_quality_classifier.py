"""Tests that the ordinal model recovers known parameters and grades held-out documents correctly."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from footfall.llm import quality_classifier
from footfall.llm.corpus import read_table
from footfall.llm.quality_classifier import (
    OrdinalModel,
    fit_ordinal,
    grade_documents,
    quality_grades_query,
    labels_to_ratings,
    train_ordinal_model,
)
from footfall.llm.text_features import SparseRows, extract_hashed_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import NO_BROADCASTS, collect_plan_metric

RATING_COLUMNS = "doc_id long, grade int"


def generate_text_for_grade(grade, seed, n_words=60):
    """Return symbol-heavy text (grade 0), prose ending in a made-up insult (1) or clean prose (2)."""
    text = generate_text(seed, n_words)
    return [text.replace(" ", "### "), f"{text} Grumpwit!", text][grade]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.random((20_000, 3)) < 0.3
    weights = np.array([2.0, -1.5, 0.0])
    thresholds = np.array([-1, 0.5, 2])
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        np.arange(0, values.size + 1, 3),
        np.tile(np.arange(3), len(values)),
        values.ravel() * 1.0,
    )
    model = fit_ordinal(features, grades, n_grades=4, n_features=3, sparsity=1.0)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert (
        np.diff(fit_ordinal(features, 3 * (grades > 1), 4, 3, 1.0).thresholds) >= 0
    ).all()


def test_grades_unseen_edge_case_and_long_texts(spark):
    train_rows = [(i, generate_text_for_grade(i % 3, i, 30 + 5 * i)) for i in range(90)]
    ratings = [
        *((i, i % 3) for i in range(90)),
        (0, 2),
        (None, 1),
        (1, None),
        (2, 7),
        (500, 0),
    ]
    model = train_ordinal_model(
        create_df(spark, [*train_rows, *train_rows[:5], (500, None)]),
        create_df(spark, ratings, RATING_COLUMNS),
        n_grades=3,
    )

    unseen = [generate_text_for_grade(grade, 1000 + grade) for grade in range(3)]
    texts = [
        *unseen,
        unseen[2],
        generate_text(5, 50_000),
        generate_text_for_grade(1, 5, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    graded = grade_documents(
        with_clashing_columns(create_documents_df(spark, texts), "kept"),
        model,
        min_grade=2,
    )
    rows = collect_rows(
        graded.select("doc_id", "expected_grade", "tail_probability", "kept")
    )
    _, grades, tail_probs, kept = zip(*sorted(rows))
    assert [round(grade) for grade in grades[:4]] == [0, 1, 2, 2] and kept[:4] == (
        False,
        False,
        True,
        True,
    )
    assert grades[4] > grades[5] and grades[6] == grades[7]
    assert all(
        0 <= 2 * tail_prob <= grade <= 2 for grade, tail_prob in zip(grades, tail_probs)
    )


def test_unseen_forms_of_learned_stem_lower_grade():
    def build_features(seeds):
        """Featurise generated prose, appending a made-up insult with a unique suffix for odd seeds."""
        texts = [
            generate_text(seed, 80)
            + f" grumpw{generate_words(seed, 1)[0]}{seed}" * (seed % 2)
            for seed in seeds
        ]
        return extract_hashed_features(pa.array(texts), 2**16)

    model = fit_ordinal(
        build_features(range(200)),
        1 - np.arange(200) % 2,
        n_grades=2,
        n_features=2**16,
        sparsity=1.0,
    )
    unseen = extract_hashed_features(
        pa.array([generate_text(500, 80), f"Grumpwardly {generate_text(500, 80)}"]),
        2**16,
    )
    assert (model.tails(unseen)[:, 1] > 0.5).tolist() == [True, False]


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(2, 40, "cc")]
    weights = np.random.default_rng(0).normal(size=4096)
    unbatched_scores = [
        extract_hashed_features(pa.array([text], pa.string()), 4096).times(weights)[0]
        for text in texts
    ]
    assert extract_hashed_features(pa.array(texts), 4096).times(
        weights
    ) == pytest.approx(unbatched_scores)


def test_empty_training_sample_gives_uniform_grade_distribution(spark):
    docs = create_documents_df(spark, ["some text"])
    model = train_ordinal_model(
        docs, create_df(spark, [(0, 2)], RATING_COLUMNS), n_grades=3, max_bytes=5
    )
    assert collect_rows(grade_documents(docs, model, 2))[0][2:] == (
        pytest.approx(1),
        pytest.approx(1 / 3),
        False,
    )
    assert grade_documents(create_documents_df(spark, []), model, 2).collect() == []


def test_held_out_keep_rates_on_large_sample(spark, large_folder):
    docs = read_table(spark, large_folder, "documents")
    ratings = labels_to_ratings(read_table(spark, large_folder, "labels"))
    held_out = col("doc_id") % 4 == 0
    model = train_ordinal_model(docs, ratings.filter(~held_out), n_grades=3)
    graded = grade_documents(
        docs.join(ratings.filter(held_out), "doc_id"), model, min_grade=2
    )
    keep_rates = dict(
        collect_rows(graded.groupBy("grade").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.1 and keep_rates[2] > 0.98


def test_query_grades_every_document(spark, sample_folder):
    ids = sorted(
        row[0]
        for row in collect_rows(quality_grades_query(spark, sample_folder))
        if None not in row
    )
    assert ids == sorted(
        row[0]
        for row in collect_rows(
            read_table(spark, sample_folder, "documents").select("doc_id")
        )
    )


def test_grades_match_cumulative_link_formula_and_ties_are_kept(spark):
    model = OrdinalModel(
        np.random.default_rng(0).normal(0, 0.2, 4096),
        thresholds=np.array([-1.0, 0.0, 1.5]),
    )
    texts = [*EDGE_CASE_TEXTS, *(generate_text_for_grade(i % 3, i) for i in range(9))]
    expected = []
    for doc_id, text in enumerate(texts):
        _, columns, values = extract_hashed_features(
            pa.array([text], pa.string()), 4096
        )
        score = sum(
            model.weights[column] * float(value)
            for column, value in zip(columns, values)
        )
        cdf = [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
        mean = sum(grade * (cdf[grade + 1] - cdf[grade]) for grade in range(4))
        expected.append((doc_id, mean, 1 - cdf[2], score >= 0))
    assert_same_rows(
        grade_documents(create_documents_df(spark, texts), model, min_grade=2).drop(
            "text"
        ),
        expected,
    )
    uniform_model = OrdinalModel(np.zeros(4096), np.array([0.0]))
    assert grade_documents(
        create_documents_df(spark, ["any"]), uniform_model, min_grade=1
    ).first()[-2:] == (0.5, True)


def test_training_sample_is_capped_at_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_ordinal", lambda features, grades, *args: len(grades)
    )
    docs = create_documents_df(spark, [generate_text(i, 9) for i in range(50)])
    ratings = [(i, i % 2) for i in range(40)]
    assert (
        train_ordinal_model(
            docs, create_df(spark, ratings, RATING_COLUMNS), n_grades=2, max_rows=7
        )
        == 7
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_sampling_does_not_shuffle_unrated_documents(spark, configure, settings):
    configure(settings)
    texts = spark.range(40_000).selectExpr(
        "id % 20000 AS doc_id", "0L AS text_key", "'text' AS text"
    )
    rated = quality_classifier._join_grades(
        texts, spark.range(0, 20_000, 100).selectExpr("id AS doc_id", "1 AS grade")
    )
    assert sum(collect_plan_metric(rated, "Exchange", "shuffleRecordsWritten")) < 2000
    assert_same_rows(rated, [(doc_id, 0, 4, 1) for doc_id in range(0, 20_000, 100)])
