"""Score buyers by how closely their purchase behaviour resembles that of frozen members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, log1p, pmod, xxhash64

from footfall.functions.dates import to_local_date
from footfall.functions.predicates import holds, is_frozen
from footfall.models.fitting import fit_classifier, probability
from footfall.operators.frames import union_by_name
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    filter_purchases,
)
from footfall.session import run_concurrently
from footfall.sinks.scratch import materialize
from footfall.sources.tables import Tables


def build_purchase_features(sales: DataFrame) -> DataFrame:
    """Build per-member features for points abuse: same-day repeats at one shop, and invoices in multiples of 100."""
    purchases = filter_purchases(sales, having=["member_id"])
    is_round_amount = (col(INVOICED_AMOUNT) % 100 == 0).alias("even")
    daily_shop_counts = (
        deduplicate_sales(
            purchases,
            "member_id",
            "shop_id",
            to_local_date(SOLD_AT).alias("day"),
            is_round_amount,
        )
        .groupBy("member_id", "shop_id", "day")
        .agg(count("*").alias("n_purchases"), count_if("even").alias("n_even"))
    )
    n_purchases = F.sum("n_purchases")
    return daily_shop_counts.groupBy("member_id").agg(
        log(n_purchases).alias("log_purchases"),
        log(F.max("n_purchases")).alias("log_longest_run"),
        log1p(F.max("n_even")).alias("log_longest_even_run"),
        (1 - count("*") / n_purchases).alias("repeat_share"),
        (F.sum("n_even") / n_purchases).alias("even_share"),
    )


def freeze_risk_scores(tables: Tables, folds: int = 4) -> DataFrame:
    """Return a ``risk`` score from 0 to 1 and the current ``frozen`` flag for every known member with purchases.

    Scores are out-of-fold: members are hashed into folds by id, and each fold is scored by a model trained on the
    others. A member's own label never leaks into their score, so high-risk active members are worth reviewing.
    """
    features_df = build_purchase_features(tables["shop_sales"])
    feature_cols = [name for name in features_df.columns if name != "member_id"]
    labels = tables["members"].select("member_id", holds(is_frozen()).alias("frozen"))
    examples = materialize(features_df.join(labels, "member_id"))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = pmod(xxhash64("member_id"), lit(folds)) == fold
        model = fit_classifier(
            examples.filter(~is_held_out), feature_cols, col("frozen")
        )
        return model.transform(examples.filter(is_held_out)).select(
            "member_id", probability().alias("risk"), "frozen"
        )

    return union_by_name(run_concurrently(tables.spark, score_fold, range(folds)))


def freeze_risk_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score every buyer's card abuse risk using the full sales history."""
    return freeze_risk_scores(Tables.from_folder(spark, folder))
