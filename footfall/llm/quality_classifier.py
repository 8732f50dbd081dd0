"""Grade documents using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature. A text's score is the weighted sum of its features, and
``P(grade > k) = sigmoid(score - thresholds[k])``, with thresholds kept in ascending order. Documents are filtered by
tail probability and ranked by expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from footfall.llm.batches import list_array, split_batches, slice_texts
from footfall.llm.corpus import read_documents, read_table
from footfall.llm.text_features import (
    N_FREQUENCY_FEATURES,
    SparseRows,
    extract_hashed_features,
)
from footfall.operators.bloom import bloom_filtered_join

_NEW_WEIGHTS_PER_SWEEP = 32


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature ``weights`` and ascending ``thresholds``, one between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return each row's tail probabilities ``P(grade >= k)``, for k from 0 to the number of grades inclusive."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return _sigmoid(features.times(self.weights)[:, None] - bounds)


def train_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = 10_000,
    max_bytes: int = 32 * 2**20,
    n_features: int = 2**20,
    sparsity: float = 1.0,
) -> OrdinalModel:
    """Train the model on the documents labelled in ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``).

    The training set is a sample of full texts, selected from all rated documents by id hash and capped at
    ``max_rows`` rows and ``max_bytes`` bytes. ``sparsity`` is the L1 penalty on word weights, in log-likelihood units.

    Null ids and null or out-of-range grades are ignored, and a document with multiple ratings gets its lowest grade.
    If there are no valid ratings, the model predicts a uniform distribution over grades.
    """
    if n_grades < 2 or n_features <= N_FREQUENCY_FEATURES:
        raise ValueError(
            f"there must be at least two grades and more than {N_FREQUENCY_FEATURES} features"
        )
    valid_ratings = ratings.filter(col("grade").between(0, n_grades - 1))
    grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    texts = docs.select("doc_id", xxhash64("text").alias("text_key"), "text")
    candidates = _join_grades(texts, grades).filter(col("size") <= max_bytes)
    sampled_keys = (
        candidates.orderBy(xxhash64("doc_id"), "text_key").limit(max_rows).toArrow()
    )
    n_within_budget = sum(
        total <= max_bytes for total in accumulate(sampled_keys["size"].to_pylist())
    )
    sample = broadcast(
        docs.sparkSession.createDataFrame(sampled_keys[:n_within_budget])
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets, *entries = extract_hashed_features(batch["text"], n_features)
            arrays = [list_array(offsets, part) for part in entries]
            yield pa.record_batch(
                [batch["order"], batch["grade"], *arrays],
                ["order", "grade", "columns", "values"],
            )

    train_df = texts.join(sample, ["doc_id", "text_key"])
    train_df = train_df.select(
        xxhash64("doc_id", "text_key").alias("order"), "grade", "text"
    ).distinct()
    rows = train_df.mapInArrow(
        featurise, "order long, grade int, columns array<int>, values array<float>"
    ).toArrow()
    if not rows.num_rows:
        return OrdinalModel(np.zeros(n_features), _prior_thresholds(np.zeros(n_grades)))
    labels, columns, values = (
        column.combine_chunks() for column in rows.sort_by("order").columns[1:]
    )
    features = SparseRows(
        columns.offsets.to_numpy(), columns.values.to_numpy(), values.values.to_numpy()
    )
    return fit_ordinal(features, labels.to_numpy(), n_grades, n_features, sparsity)


def _join_grades(texts: DataFrame, grades: DataFrame) -> DataFrame:
    """Return each distinct rated text's key, size and grade. Most documents are unrated, so filter before shuffling."""
    text_sizes = texts.select(
        "doc_id", "text_key", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    return bloom_filtered_join(text_sizes, grades, ["doc_id"], "inner").distinct()


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    sparsity: float,
    n_sweeps: int = 40,
) -> OrdinalModel:
    """Maximise the penalised likelihood by coordinate descent.

    Each sweep takes a Newton step for the thresholds, then for every active weight and the inactive ones with the
    highest estimated gain. Frequency features are few and small in value, so they are penalised much less than words.
    """
    offsets, rows, values = by_feature = features.transposed(n_features)
    squared_features = by_feature._replace(values=values**2)
    penalties = (
        np.where(np.arange(n_features) < N_FREQUENCY_FEATURES, 0.05, 1.0) * sparsity
    )
    weights = np.zeros(n_features)
    scores = np.zeros(len(grades))
    bounds = np.concatenate(
        [
            [-np.inf],
            _prior_thresholds(np.bincount(grades, minlength=n_grades)),
            [np.inf],
        ]
    )

    for _ in range(n_sweeps):
        _update_thresholds(bounds, scores, grades)
        gradients, curvatures = _derivatives(scores, bounds[grades], bounds[grades + 1])
        kkt_violations = np.abs(by_feature.times(gradients)) - penalties
        candidates = np.flatnonzero((kkt_violations > 0) & (weights == 0))
        gains = kkt_violations[candidates] ** 2 / (
            squared_features.times(curvatures)[candidates] + 1
        )
        for column in [
            *candidates[np.argsort(-gains)[:_NEW_WEIGHTS_PER_SWEEP]],
            *np.flatnonzero(weights),
        ]:
            row_idx = rows[offsets[column] : offsets[column + 1]]
            x = values[offsets[column] : offsets[column + 1]]
            gradients, curvatures = _derivatives(
                scores[row_idx], bounds[grades[row_idx]], bounds[grades[row_idx] + 1]
            )
            curvature = curvatures @ x**2 + 1e-6
            target = weights[column] + gradients @ x / curvature
            step = (
                np.sign(target) * max(abs(target) - penalties[column] / curvature, 0)
                - weights[column]
            )
            step = np.clip(step, -2 / x.max(), 2 / x.max())
            weights[column] += step
            scores[row_idx] += step * x
    _update_thresholds(bounds, scores, grades)
    return OrdinalModel(weights, bounds[1:-1])


def _prior_thresholds(counts: np.ndarray) -> np.ndarray:
    """Return the thresholds at which a score of 0 reproduces the grade frequencies, with add-one smoothing."""
    cdf = np.cumsum(counts + 1)[:-1] / (counts + 1).sum()
    return np.log(cdf / (1 - cdf))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _derivatives(
    scores: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-likelihood gradient and negated curvature w.r.t. its score, given its grade's bounds."""
    p_at_least = _sigmoid(scores - lower)
    p_above = _sigmoid(scores - upper)
    return 1 - p_at_least - p_above, p_at_least * (1 - p_at_least) + p_above * (
        1 - p_above
    )


def _update_thresholds(
    bounds: np.ndarray, scores: np.ndarray, grades: np.ndarray
) -> None:
    """Apply one Newton step in place to all thresholds jointly, then to each individually, preserving their order."""
    gradients, curvatures = _derivatives(scores, bounds[grades], bounds[grades + 1])
    bounds -= np.clip(gradients.sum() / (curvatures.sum() + 1), -1, 1)
    for k in range(1, len(bounds) - 1):
        likelihood = np.maximum(
            _sigmoid(scores - bounds[grades]) - _sigmoid(scores - bounds[grades + 1]),
            1e-12,
        )
        tail = _sigmoid(scores - bounds[k])
        gradients = (
            ((grades == k - 1) * 1.0 - (grades == k)) * tail * (1 - tail) / likelihood
        )
        step = gradients.sum() / ((gradients**2 + gradients * (1 - 2 * tail)).sum() + 1)
        bounds[k] += np.clip(
            step, *np.clip((bounds[[k - 1, k + 1]] - bounds[k]) / 2, -1, 1)
        )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept`` columns.

    ``kept`` is true when ``tail_probability >= min_probability``. Each row is graded independently on its full
    ``text``, so duplicate rows and nulls in other columns pass through. Null text is treated as empty. Existing columns
    with the same names are replaced, and empty input gives empty output. The model is broadcast because its size is
    fixed by the number of features.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"the model's grades go from 0 to {len(model.thresholds)}, not to {min_grade}"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.thresholds)
    )

    @arrow_udf("expected_grade double, tail_probability double")
    def predict_grades(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = OrdinalModel(*broadcast_model.value)
        for texts in batches:
            features = (
                extract_hashed_features(texts[rows], len(local_model.weights))
                for rows in slice_texts(texts)
            )
            tails = np.concatenate([local_model.tails(chunk) for chunk in features])
            columns = [tails[:, 1:].sum(axis=1), tails[:, min_grade]]
            yield pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

    result = predict_grades("text")
    keep = result.tail_probability >= min_probability
    return docs.withColumns(
        {name: result[name] for name in ("expected_grade", "tail_probability")}
        | {"kept": keep}
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to grades: 0 for low ``quality``, 1 for good but ``toxic``, 2 for good and non-toxic, else null."""
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade (0 to 2), with ``kept`` true if P(good and non-toxic) is at least 0.5."""
    ratings = labels_to_ratings(read_table(spark, folder, "labels"))
    model = train_ordinal_model(
        read_table(spark, folder, "documents"), ratings, n_grades=3
    )
    return grade_documents(
        read_documents(spark, folder).select("doc_id", "text"), model, min_grade=2
    ).drop("text")
