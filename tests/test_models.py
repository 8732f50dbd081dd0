"""Evaluate the models against holdout data and simple baselines, and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall import Period, Tables
from footfall.models.fitting import load_model
from footfall.models.forecast import mall_traffic_forecast
from footfall.models.freeze_risk import freeze_risk_scores
from footfall.models.outlook import (
    member_lapse_prediction,
    member_value_prediction,
    predict_lapses,
    predict_values,
)
from footfall.models.recommendations import shop_recommendations
from footfall.models.segments import RFM_FEATURES, assign_segments, member_segments
from footfall.plain_sql import build_sql
from footfall.presets import HOLDOUT, REPORT_WEEK
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows

FORTNIGHT = Period.ending("2016-03-05", 14)

MEMBER_PURCHASES_SQL = f"""(
    SELECT *, transaction_datetime AS sold, invoice_original_amount AS invoice
    FROM ({build_sql("unfrozen_purchases")}) SEMI JOIN members USING (member_id))"""

PROFILES_SQL = f"""
    SELECT member_id, DATE '2016-02-13' - CAST(max(sold) AS DATE), count(*), sum(invoice)
    FROM {MEMBER_PURCHASES_SQL} WHERE sold < '2016-02-13' GROUP BY member_id"""

LABELS_SQL = f"""
    SELECT member_id, coalesce(status <> 0, false)
    FROM members SEMI JOIN ({build_sql("purchases")}) USING (member_id)"""

OUTCOMES_SQL = f"""
    SELECT member_id, DATE '2016-01-09' - CAST(max(sold) FILTER (sold < '2016-01-09') AS DATE) AS days_away,
           sum(invoice) FILTER (sold < '2016-01-09'), coalesce(sum(invoice) FILTER (sold >= '2016-01-09'), 0)
    FROM {MEMBER_PURCHASES_SQL} WHERE sold < '2016-03-05'
    GROUP BY member_id HAVING days_away IS NOT NULL ORDER BY member_id"""


def to_pandas_by_member(df) -> pd.DataFrame:
    return df.orderBy("member_id").toArrow().to_pandas()


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.asarray(labels, bool)
    n_positives = labels.sum()
    return (
        (ranks[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def perturb_future_sales(tables, cutoff):
    """From ``cutoff`` on, keep only one shop's sales and overwrite their amounts. Earlier sales are unchanged."""
    is_future = col("transaction_datetime") >= lit(cutoff).cast("timestamp_ntz")
    invoice = when(is_future, 777).otherwise(col("invoice_original_amount"))
    sales = tables["shop_sales"].where(~is_future | (col("shop_id") == 7))
    return tables.replacing(
        shop_sales=sales.withColumn("invoice_original_amount", invoice)
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    sample, sample_folder, store
):
    result = member_segments(sample, store, REPORT_WEEK.end)
    assert_same_rows(
        result.drop("segment"), fetch_sql_rows(sample_folder, PROFILES_SQL)
    )

    members = to_pandas_by_member(result)
    features = np.log1p(members[list(RFM_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(members.segment) == set(range(5))
    centroids = np.array(
        [features[members.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.95
    assert distances[members.index, members.segment].sum() <= 0.35 * (features**2).sum()
    assert_same_rows(
        assign_segments(sample, load_model(store), REPORT_WEEK.end), result
    )


def test_lapse_predictions_meet_baseline_thresholds_without_leakage(
    sample, sample_folder, store
):
    result = to_pandas_by_member(member_lapse_prediction(sample, store, HOLDOUT))
    ids, recency_days, _, holdout_amounts = zip(
        *fetch_sql_rows(sample_folder, OUTCOMES_SQL)
    )
    assert (tuple(result.member_id), list(result.lapsed)) == (
        ids,
        [amount == 0 for amount in holdout_amounts],
    )
    assert result.lapse_probability.between(0, 1).all()
    recency_auc = area_under_curve(recency_days, result.lapsed)
    assert (
        area_under_curve(result.lapse_probability, result.lapsed) >= recency_auc - 0.03
    )
    assert (
        (result.lapse_probability - result.lapsed) ** 2
    ).mean() <= 0.85 * result.lapsed.var(ddof=0)

    reloaded_df = predict_lapses(sample, load_model(store), HOLDOUT)
    perturbed_df = member_lapse_prediction(
        perturb_future_sales(sample, HOLDOUT.start), store, HOLDOUT
    )
    for df in (reloaded_df, perturbed_df):
        np.testing.assert_allclose(
            to_pandas_by_member(df).lapse_probability,
            result.lapse_probability,
            atol=1e-9,
        )


def test_value_predictions_estimate_total_and_top_spenders_without_leakage(
    sample, sample_folder, store
):
    predictions = member_value_prediction(sample, store, HOLDOUT)
    expected = [
        (member, past, actual)
        for member, _, past, actual in fetch_sql_rows(sample_folder, OUTCOMES_SQL)
    ]
    assert_same_rows(predictions.drop("predicted_amount"), expected)
    result = to_pandas_by_member(predictions).astype(float)
    assert (result.predicted_amount >= 0).all()
    assert result.predicted_amount.sum() == pytest.approx(
        result.actual_amount.sum(), rel=0.35
    )
    top_predicted, top_past = (
        result.nlargest(len(result) // 5, name)
        for name in ("predicted_amount", "past_amount")
    )
    assert top_predicted.actual_amount.sum() >= 0.95 * top_past.actual_amount.sum()

    reloaded_df = predict_values(sample, load_model(store), HOLDOUT)
    perturbed_df = member_value_prediction(
        perturb_future_sales(sample, HOLDOUT.start), store, HOLDOUT
    )
    for df in (reloaded_df, perturbed_df):
        np.testing.assert_allclose(
            to_pandas_by_member(df).predicted_amount, result.predicted_amount, atol=1e-6
        )


def test_freeze_risk_detects_frozen_members_without_label_leakage(
    sample, sample_folder
):
    result = to_pandas_by_member(freeze_risk_scores(sample))
    assert_same_rows(
        zip(result.member_id, result.frozen), fetch_sql_rows(sample_folder, LABELS_SQL)
    )
    assert result.risk.between(0, 1).all()
    assert area_under_curve(result.risk, result.frozen) >= 0.65

    riskiest_idx = result[~result.frozen].risk.idxmax()
    status = when(col("member_id") == int(result.member_id[riskiest_idx]), 1).otherwise(
        col("status")
    )
    relabelled = to_pandas_by_member(
        freeze_risk_scores(
            sample.replacing(members=sample["members"].withColumn("status", status))
        )
    )
    assert relabelled.frozen[riskiest_idx]
    assert relabelled.risk[riskiest_idx] == pytest.approx(
        result.risk[riskiest_idx], abs=1e-9
    )
    assert not np.allclose(relabelled.risk, result.risk)


def test_models_score_expected_members_on_edge_case_data(
    awkward, awkward_folder, store
):
    outcomes = fetch_sql_rows(awkward_folder, OUTCOMES_SQL)
    lapses = member_lapse_prediction(awkward, store, HOLDOUT).where(
        "lapse_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        lapses.drop("lapse_probability"),
        [(member, actual == 0) for member, _, _, actual in outcomes],
    )
    values = member_value_prediction(awkward, store, HOLDOUT).where(
        "predicted_amount BETWEEN 0 AND 1e12"
    )
    assert_same_rows(
        values.drop("predicted_amount"),
        [(member, past, actual) for member, _, past, actual in outcomes],
    )
    segments = member_segments(awkward, store, REPORT_WEEK.end).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_same_rows(
        segments.drop("segment"), fetch_sql_rows(awkward_folder, PROFILES_SQL)
    )
    risks = freeze_risk_scores(awkward).where("risk BETWEEN 0 AND 1")
    assert_same_rows(risks.drop("risk"), fetch_sql_rows(awkward_folder, LABELS_SQL))


@pytest.fixture
def after_an_observation(spark, make_tables):
    """Return tables with three buyers after collecting an Observation, as publishing a mall report does."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return make_tables(
        shop_sales=[(member, 10, member, "2016-01-05", 5, 5) for member in (1, 2, 7)]
    )


def test_lapse_prediction_works_in_session_with_observed_metrics(
    after_an_observation, store
):
    result = member_lapse_prediction(after_an_observation, store, HOLDOUT)
    assert collect_rows(result.orderBy("member_id")) == [
        (member, pytest.approx(0.5), True) for member in (1, 2, 7)
    ]
    assert_same_rows(
        predict_lapses(after_an_observation, load_model(store), HOLDOUT), result
    )


def test_freeze_risk_works_in_session_with_observed_metrics(after_an_observation):
    risks = freeze_risk_scores(after_an_observation).where("risk BETWEEN 0 AND 1")
    assert_same_rows(risks.drop("risk"), [(member, False) for member in (1, 2, 7)])


@pytest.mark.parametrize("n_sales", [1, 3])
def test_models_handle_minimal_history(make_tables, store, n_sales):
    tables = make_tables(
        shop_sales=[
            (member, 10, member, "2016-01-05", 5, 5) for member in [1, 2, 7][:n_sales]
        ]
    )
    assert {
        row.segment for row in member_segments(tables, store, REPORT_WEEK.end).collect()
    } == {0}
    for result, column in [
        (member_lapse_prediction(tables, store, HOLDOUT), "lapse_probability"),
        (member_value_prediction(tables, store, HOLDOUT), "predicted_amount"),
        (freeze_risk_scores(tables), "risk"),
    ]:
        assert (
            to_pandas_by_member(result)[column].between(0, 1).tolist()
            == [True] * n_sales
        )


def shops_by_member(folder, condition):
    query = f"""
        SELECT member_id, list(DISTINCT shop_id) FROM {MEMBER_PURCHASES_SQL} SEMI JOIN shops USING (shop_id)
        WHERE shop_id NOT IN (49, 58, 160, 161) AND {condition} GROUP BY member_id"""
    return defaultdict(
        set, {member: set(shops) for member, shops in fetch_sql_rows(folder, query)}
    )


@pytest.mark.parametrize("tables", ["awkward_folder", "sample_folder"])
def test_recommendations_are_top_scoring_unvisited_shops(spark, request, tables):
    folder = request.getfixturevalue(tables)
    past_shops = shops_by_member(folder, "sold < '2016-01-09'")
    mall_by_shop = dict(fetch_sql_rows(folder, "SELECT shop_id, mall_id FROM shops"))
    shop_buyers = Counter(shop for shops in past_shops.values() for shop in shops)
    mall_buyers = Counter(mall_by_shop[shop] for shop in shop_buyers.elements())
    total_buyers = shop_buyers.total()
    actual = defaultdict(list)
    for member, *row in sorted(
        collect_rows(
            shop_recommendations(Tables.from_folder(spark, folder), HOLDOUT.start)
        )
    ):
        actual[member].append(row)

    assert actual.keys() <= past_shops.keys()
    for member, shops in past_shops.items():
        shops_per_mall = Counter(mall_by_shop[shop] for shop in shops)
        scores = {
            shop: shops_per_mall[mall_by_shop[shop]]
            * (count / mall_buyers[mall_by_shop[shop]])
            + count / total_buyers
            for shop, count in shop_buyers.items()
            if shop not in shops
        }
        top_k = sorted((-score, shop) for shop, score in scores.items())[:5]
        assert_same_rows(
            actual[member],
            [(rank, shop, -score) for rank, (score, shop) in enumerate(top_k, start=1)],
        )


def test_recommendations_beat_popularity_baseline(sample, sample_folder):
    past_shops, future_shops = (
        shops_by_member(sample_folder, f"sold {op} '2016-01-09'") for op in ("<", ">=")
    )
    shop_buyers = Counter(shop for shops in past_shops.values() for shop in shops)
    popular_shops = sorted(shop_buyers, key=lambda shop: (-shop_buyers[shop], shop))
    baseline_hits = sum(
        len(
            future_shops[member].intersection(
                [shop for shop in popular_shops if shop not in shops][:5]
            )
        )
        for member, shops in past_shops.items()
    )
    hits = sum(
        shop in future_shops[member]
        for member, _, shop, _ in collect_rows(
            shop_recommendations(sample, HOLDOUT.start)
        )
    )
    assert hits >= 1.3 * baseline_hits > 0


@pytest.mark.parametrize(
    ("tables", "error_allowed"), [("sample_folder", 1.25), ("large_folder", 0.85)]
)
def test_traffic_forecast_is_accurate_without_leakage(
    spark, request, tables, error_allowed
):
    tables = Tables.from_folder(spark, request.getfixturevalue(tables))
    forecast = mall_traffic_forecast(tables, FORTNIGHT)
    pdf = forecast.toArrow().to_pandas()
    assert (pdf.forecast - pdf.actual).abs().sum() <= error_allowed * (
        pdf.baseline - pdf.actual
    ).abs().sum()
    perturbed_df = mall_traffic_forecast(
        perturb_future_sales(tables, FORTNIGHT.start), FORTNIGHT
    )
    assert_same_rows(perturbed_df.drop("actual"), forecast.drop("actual"))


def test_traffic_forecast_covers_every_mall_with_history(awkward, awkward_folder):
    expected_sql = f"""
        SELECT mall_id, mydate, count(*) FILTER (day >= '2016-01-23' AND day < '2016-02-20') / 28,
               count(*) FILTER (day = mydate)
        FROM (SELECT mall_id, CAST(transaction_datetime AS DATE) AS day,
                     DATE '2016-02-20' + CAST(unnest(range(14)) AS INT) AS mydate
              FROM ({build_sql("mall_purchases")}))
        GROUP BY mall_id, mydate HAVING min(day) < '2016-02-20'"""
    forecast = mall_traffic_forecast(awkward, FORTNIGHT)
    assert_same_rows(
        forecast.drop("forecast"), fetch_sql_rows(awkward_folder, expected_sql)
    )
    assert all(0 <= row.forecast < 1000 for row in forecast.collect())
