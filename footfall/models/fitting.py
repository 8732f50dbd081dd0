"""Helpers to fit, persist and apply Spark ML pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.sinks.scratch import create_scratch_folder
from footfall.sinks.store import Store

# Light regularization keeps coefficients finite when features are collinear or classes are perfectly separable.
_REG_PARAM = 1e-3


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label`` from ``features``."""
    estimator = LogisticRegression(weightCol="weight", regParam=_REG_PARAM, tol=1e-5)
    assembler, classifier = _fit(estimator, train_df, features, label, lit(1)).stages
    return PipelineModel(
        [assembler, _without_summary(classifier, train_df.sparkSession)]
    )


def fit_regression(
    train_df: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> PipelineModel:
    """Fit a weighted linear regression in a single pass over the training data."""
    estimator = LinearRegression(
        weightCol="weight", regParam=_REG_PARAM, solver="normal"
    )
    return _fit(estimator, train_df, features, label, weight)


def probability() -> Column:
    """Extract the positive-class probability from the output of a ``fit_classifier`` model."""
    return vector_to_array(col("probability"))[1]


class StoredModel(PipelineModel):
    """A fitted pipeline with metadata (``notes``) describing what it was trained for."""

    def __init__(self, model: PipelineModel, notes: Mapping[str, str]):
        super().__init__(model.stages)
        self.notes = notes


def save_model(model: PipelineModel, store: Store, **notes: str) -> StoredModel:
    """Save ``model`` as a new revision of a dedicated store. The previous one stays current until the write ends."""
    with store.revise(**notes) as revision:
        model.save((revision.folder / "model").path)
    return StoredModel(model, notes)


def load_model(store: Store) -> StoredModel:
    """Load the latest model written by ``save_model``."""
    if not store.revision:
        raise FileNotFoundError(f"{store.root.path} holds no complete model")
    return StoredModel(PipelineModel.load(f"{store.path}/model"), store.notes)


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
) -> PipelineModel:
    """Fit a pipeline, adding two low-weight prior rows so that too little data still yields a valid, neutral model."""
    columns = [
        *features,
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    ]
    prior_label = col("id").cast("double")
    prior = train_df.sparkSession.range(0, 2, 1, 1).select(
        *[lit(0.0)] * len(features), prior_label, lit(0.01)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        train_df.select(*columns).union(prior)
    )


def _without_summary(
    classifier: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Return a copy of the classifier without its training summary, so that it is always serializable.

    A newly fitted model references the session through its summary, and a session that has ever used an
    ``Observation`` cannot be serialized. The summary is not persisted, so a save/load round trip drops it.
    """
    path = f"{create_scratch_folder(spark, 'classifier')}/model"
    classifier.save(path)
    return LogisticRegressionModel.load(path)
