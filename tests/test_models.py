import math
import random

import numpy as np
import pytest

from hearthline.models import evaluation, predictions, queries
from hearthline.models.clusters import cluster_markets
from hearthline.sources.tables import MarketTables
from tests.support import assert_same_rows, make_df, rows, sales

PREDICTION_QUERIES = (
    predictions.predict_close_price,
    predictions.predict_days_on_market,
    predictions.predict_above_list,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def earlier_and_later(spark, folder):
    return predictions.split_by_close_date(
        MarketTables(spark, folder).sales, queries.HOLDOUT_FROM
    )


def brute_force_auc(labels, scores):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    )


def test_close_price_model_beats_median_baseline(spark, folder, earlier_and_later):
    train_df, holdout_df = earlier_and_later
    predictions_df = queries.close_price_model(spark, folder)
    assert sorted(rows(predictions_df, "row_id")) == sorted(rows(holdout_df, "row_id"))
    _, actual, predicted = np.array(rows(predictions_df)).T
    estimates = (predicted, np.median(rows(train_df, "close_price")))
    model_error, baseline_error = (
        np.median(np.abs(estimate - actual) / actual) for estimate in estimates
    )
    assert model_error <= 0.45 * baseline_error
    assert rows(evaluation.price_errors(predictions_df, train_df)) == [
        pytest.approx((model_error, baseline_error))
    ]


def test_days_on_market_model_beats_median_baseline(spark, folder, earlier_and_later):
    train_df, _ = earlier_and_later
    predictions_df = queries.days_on_market_model(spark, folder)
    _, actual, predicted = np.array(rows(predictions_df)).T
    estimates = (predicted, np.median(rows(train_df, "days_on_market")))
    model_mae, baseline_mae = (
        np.mean(np.abs(np.log1p(estimate) - np.log1p(actual))) for estimate in estimates
    )
    assert model_mae <= 0.9 * baseline_mae
    assert rows(evaluation.market_time_errors(predictions_df, train_df)) == [
        pytest.approx((model_mae, baseline_mae))
    ]


def test_above_list_classifier_meets_minimum_auc(spark, folder):
    labels, scores = np.array(
        rows(queries.above_list_classifier(spark, folder), "sold_above", "probability")
    ).T
    assert brute_force_auc(labels == 1, scores) >= 0.68


def test_area_under_roc_is_exact_with_ties_and_close_scores(spark):
    rng = random.Random(12)
    scored_rows = [
        (
            rng.random() < 0.4,
            rng.choice([0.0, 0.5, 1.0, 0.5 + rng.random() * 1e-7, rng.random()]),
        )
        for _ in range(400)
    ]
    auc_df = evaluation.area_under_roc(
        make_df(spark, "hit boolean, probability double", scored_rows), "hit"
    )
    labels, scores = np.array(scored_rows).T
    assert rows(auc_df) == [pytest.approx((brute_force_auc(labels == 1, scores),))]


@pytest.mark.parametrize("predict", PREDICTION_QUERIES)
def test_holdout_labels_do_not_leak_and_edge_cases_get_valid_predictions(
    spark, predict
):
    rng = random.Random(13)
    train_sales = [
        {
            "city": rng.choice(["Ashby", "Brook"]),
            "living_area": rng.randrange(800, 3000),
            "close_price": rng.randrange(400_000, 700_000),
            "days_on_market": rng.randrange(60),
        }
        for _ in range(40)
    ]
    nulls = dict.fromkeys(
        [
            "living_area",
            "city",
            "property_sub_type",
            "bedrooms_total",
            "listing_contract_date",
        ]
    )
    holdout = [
        {},
        nulls,
        {
            "city": "Unseen",
            "year_built": 9999,
            "lot_size_acres": 1e300,
            "close_date": "2042-01-01",
        },
    ]

    def predict_with(labels):
        homes = [{"close_date": "2026-01-01", **home, **labels} for home in holdout]
        return [
            (row[0], row[2])
            for row in rows(predict(sales(spark, train_sales + homes), "2026-01-01"))
        ]

    base = predict_with({"close_price": 1, "list_price": 1, "days_on_market": 0})
    assert len(base) == 3 and all(
        math.isfinite(value) and value > 0 for _, value in base
    )
    assert_same_rows(
        predict_with({"close_price": 9e9, "list_price": 9e9, "days_on_market": 900}),
        base,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("predict", PREDICTION_QUERIES)
def test_predicts_from_one_training_row_and_returns_empty_without_any(spark, predict):
    holdout_sale = {"close_date": "2026-02-01"}
    ((_, _, prediction),) = rows(
        predict(sales(spark, [{}, holdout_sale]), "2026-01-01")
    )
    assert math.isfinite(prediction)
    assert (
        rows(predict(sales(spark, [holdout_sale, {"close_date": None}]), "2026-01-01"))
        == []
    )


def test_market_clusters_have_low_within_cluster_variance(spark, folder):
    result = np.array(
        rows(
            queries.zip_market_clusters(spark, folder).drop(
                "postal_code", "sales_count"
            )
        )
    )
    log_features = np.log1p(result[:, :3])
    labels = result[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.4 * (points**2).sum()
    )


def test_clustering_groups_identical_markets_and_excludes_single_sale_markets(spark):
    sales_df = sales(
        spark, [{"postal_code": code} for code in ("1", "1", "2", "2", "3", None, None)]
    )
    assert sorted(rows(cluster_markets(sales_df))) == [
        (code, 2, 510_000.0, 300.0, 20.0, 0) for code in "12"
    ]


def test_price_outliers_are_included_in_training(spark):
    typical = [{"close_price": 500_000 + 1000 * i} for i in range(30)]
    outliers = [
        {"close_price": 50_000_000, "city": "Crest", "postal_code": "99999"}
    ] * 3
    holdout = [
        {"close_date": "2026-02-01"},
        {"close_date": "2026-02-01", **outliers[0]},
    ]
    predictions_df = predictions.predict_close_price(
        sales(spark, typical + outliers + holdout), "2026-01-01"
    )
    (typical_price,), (outlier_price,) = rows(
        predictions_df.orderBy("row_id"), "predicted_price"
    )
    assert (
        typical_price == pytest.approx(515_000, rel=0.1)
        and outlier_price > 20 * typical_price
    )
