"""Predict whether each buyer will lapse (churn) in an upcoming period, and how much they will be invoiced.

Both models are trained on the preceding period, using features as of its start and its known outcomes as labels.
No data from the prediction period leaks into a prediction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from footfall.functions.dates import before, to_local_date, in_period
from footfall.functions.measures import total_amount
from footfall.models.fitting import (
    StoredModel,
    fit_classifier,
    fit_regression,
    probability,
    save_model,
)
from footfall.operators.members import keep_in_good_standing
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    filter_purchases,
)
from footfall.periods import Period
from footfall.presets import HOLDOUT
from footfall.sinks.scratch import materialize
from footfall.sinks.store import Store
from footfall.sources.tables import Tables

# Fixed lookback windows keep activity features comparable however long the programme has been running.
LOOKBACK_DAYS = (28, 84, 252)


def build_buyer_histories(tables: Tables, *periods: Period) -> list[DataFrame]:
    """Return, per period, a snapshot of buyers in good standing as of its start, with their ``actual_amount`` in it.

    All periods are computed in a single pass over the sales.
    """
    end = max(period.end for period in periods)
    purchases = filter_purchases(tables.before("shop_sales", end), having=["member_id"])
    histories = {
        f"history_{i}": _aggregate_history(period) for i, period in enumerate(periods)
    }
    by_member = deduplicate_sales(
        purchases, "member_id", SOLD_AT, INVOICED_AMOUNT
    ).groupBy("member_id")
    buyers = by_member.agg(
        *[history.alias(name) for name, history in histories.items()]
    )
    buyers = materialize(keep_in_good_standing(buyers, tables["members"]))
    return [
        buyers.select("member_id", f"{name}.*").filter(
            col("days_since_last").isNotNull()
        )
        for name in histories
    ]


def train_lapse_model(tables: Tables, store: Store, period: Period) -> StoredModel:
    """Train and save a model of who makes no purchase over the length of ``period``, using earlier sales."""
    return _train_lapse_model(
        *build_buyer_histories(tables, period.previous), store, period
    )


def predict_lapses(tables: Tables, model: StoredModel, period: Period) -> DataFrame:
    """Return each existing buyer's ``lapse_probability`` for the period, and whether they have ``lapsed`` so far."""
    _validate_model_target(model, _describe_target("lapses", period))
    return _predict_lapses(*build_buyer_histories(tables, period), model)


def train_value_model(tables: Tables, store: Store, period: Period) -> StoredModel:
    """Train and save a model of a buyer's invoiced amount over the length of ``period``, using earlier sales.

    The model is linear in daily rates, so it applies to occasional buyers and house cards alike. The variance of an
    amount grows with the number of purchases, so frequent buyers are down-weighted.
    """
    return _train_value_model(
        *build_buyer_histories(tables, period.previous), store, period
    )


def predict_values(tables: Tables, model: StoredModel, period: Period) -> DataFrame:
    """Return each existing buyer's ``predicted_amount`` for the period, their past amount and the actual to date."""
    _validate_model_target(model, _describe_target("amounts", period))
    return _predict_values(*build_buyer_histories(tables, period), model)


def member_lapse_prediction(tables: Tables, store: Store, period: Period) -> DataFrame:
    """Train, save and apply a model that predicts which buyers will make no purchase in the period."""
    train_df, buyers = build_buyer_histories(tables, period.previous, period)
    return _predict_lapses(buyers, _train_lapse_model(train_df, store, period))


def member_value_prediction(tables: Tables, store: Store, period: Period) -> DataFrame:
    """Train, save and apply a model that predicts each buyer's invoiced amount in the period."""
    train_df, buyers = build_buyer_histories(tables, period.previous, period)
    return _predict_values(buyers, _train_value_model(train_df, store, period))


def _aggregate_history(period: Period) -> Column:
    """Build an expression that aggregates a buyer's purchases into a struct of metrics for ``period``."""
    is_past = before(SOLD_AT, period.start)
    past_date = when(is_past, to_local_date(SOLD_AT))
    activity_aggs = []
    for days in LOOKBACK_DAYS:
        in_lookback = in_period(
            SOLD_AT, Period(period.start - timedelta(days), period.start)
        )
        activity_aggs.append(count_if(in_lookback).alias(f"purchases_{days}d"))
        activity_aggs.append(
            total_amount(INVOICED_AMOUNT, in_lookback)
            .cast("double")
            .alias(f"invoiced_{days}d")
        )
    return struct(
        datediff(lit(period.start), F.max(past_date)).alias("days_since_last"),
        datediff(lit(period.start), F.min(past_date)).alias("days_since_first"),
        *activity_aggs,
        total_amount(INVOICED_AMOUNT, is_past).alias("past_amount"),
        total_amount(INVOICED_AMOUNT, in_period(SOLD_AT, period)).alias(
            "actual_amount"
        ),
    )


def _train_lapse_model(
    train_df: DataFrame, store: Store, period: Period
) -> StoredModel:
    features = _lapse_features()
    model = fit_classifier(train_df.withColumns(features), list(features), _is_lapsed())
    return save_model(
        model,
        store,
        trained_for=str(period),
        predicts=_describe_target("lapses", period),
    )


def _predict_lapses(buyers: DataFrame, model: StoredModel) -> DataFrame:
    scored = model.transform(buyers.withColumns(_lapse_features()))
    return scored.select(
        "member_id",
        probability().alias("lapse_probability"),
        _is_lapsed().alias("lapsed"),
    )


def _train_value_model(
    train_df: DataFrame, store: Store, period: Period
) -> StoredModel:
    features = _value_features()
    weight = 1 / (1 + period.days * col(f"purchases_{LOOKBACK_DAYS[-1]}d_per_day"))
    model = fit_regression(
        train_df.withColumns(features), list(features), col("actual_amount"), weight
    )
    return save_model(
        model,
        store,
        trained_for=str(period),
        predicts=_describe_target("amounts", period),
    )


def _predict_values(buyers: DataFrame, model: StoredModel) -> DataFrame:
    scored = model.transform(buyers.withColumns(_value_features()))
    predicted = greatest("prediction", lit(0.0)).alias("predicted_amount")
    return scored.select("member_id", "past_amount", predicted, "actual_amount")


def _describe_target(outcome: str, period: Period) -> str:
    return f"{outcome} over {period.days} days"


def _validate_model_target(model: StoredModel, expected_target: str) -> None:
    if (
        actual_target := model.notes.get("predicts", "something else")
    ) != expected_target:
        raise ValueError(
            f"the model was trained to predict {actual_target}, not {expected_target}"
        )


def _is_lapsed() -> Column:
    return col("actual_amount") == 0


def _lapse_features() -> dict[str, Column]:
    input_cols = [
        "days_since_last",
        "days_since_first",
        *(f"purchases_{days}d" for days in LOOKBACK_DAYS),
    ]
    return {f"log_{name}": log1p(name) for name in input_cols}


def _value_features() -> dict[str, Column]:
    """Return daily rates per lookback window, capping each window at the buyer's tenure (floored at four weeks)."""
    tenure_days = greatest("days_since_first", lit(LOOKBACK_DAYS[0]))
    return {
        f"{measure}_{days}d_per_day": col(f"{measure}_{days}d")
        / least(tenure_days, lit(days))
        for days in LOOKBACK_DAYS
        for measure in ("purchases", "invoiced")
    }


def member_lapse_prediction_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predict lapses for the last eight weeks of sales, training on earlier data."""
    return member_lapse_prediction(
        Tables.from_folder(spark, folder), Store.scratch(spark, "lapse-model"), HOLDOUT
    )


def member_value_prediction_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predict invoiced amounts for the last eight weeks of sales, training on earlier data."""
    return member_value_prediction(
        Tables.from_folder(spark, folder), Store.scratch(spark, "value-model"), HOLDOUT
    )
