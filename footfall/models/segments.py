"""Segment members by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, log1p

from footfall.models.fitting import save_model
from footfall.plans.membership import build_buyer_profiles
from footfall.presets import REPORT_WEEK
from footfall.sinks.scratch import materialize
from footfall.sinks.store import Store
from footfall.sources.tables import Tables

RFM_FEATURES = ("recency_days", "frequency", "invoiced")


def member_segments(
    tables: Tables, store: Store, as_of: date, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the buyers in good standing, save the model, and assign each buyer a ``segment``.

    The RFM features are long-tailed, so they are log-transformed and standardised before k-means.
    """
    profiles = materialize(
        build_buyer_profiles(tables, as_of).select("member_id", *RFM_FEATURES)
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    # The block solver has no benefit in three dimensions, and fails when there are fewer buyers than segments.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=5e-3,
        solver="row",
        predictionCol="segment",
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(profiles))
    save_model(model, store, learned_before=as_of.isoformat())
    return _assign_segments(profiles, model)


def assign_segments(tables: Tables, model: PipelineModel, as_of: date) -> DataFrame:
    """Assign buyers to the segments of a saved model, using their profiles as of the given date."""
    return _assign_segments(build_buyer_profiles(tables, as_of), model)


def _assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(_with_log_features(profiles)).select(
        "member_id", *RFM_FEATURES, "segment"
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, RFM_FEATURES)))
    )


def member_segments_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments as of the end of the report week."""
    return member_segments(
        Tables.from_folder(spark, folder),
        Store.scratch(spark, "segments"),
        REPORT_WEEK.end,
    )
