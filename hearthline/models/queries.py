"""Queries that run the models on a directory of loaded tables. Predictive models log their holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthline.models import clusters, evaluation, predictions
from hearthline.scratch import materialize
from hearthline.sources.tables import MarketTables

log = logging.getLogger(__name__)

# Sales that closed before this date form the training set; later sales form the holdout set.
HOLDOUT_FROM = "2026-01-01"


def close_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the close price of each holdout sale from its size, type, age and location."""
    sales = MarketTables(spark, data_dir).sales
    predictions_df = materialize(predictions.predict_close_price(sales, HOLDOUT_FROM))
    train_df, _ = predictions.split_by_close_date(sales, HOLDOUT_FROM)
    log.info(
        "close price: %s",
        evaluation.price_errors(predictions_df, train_df).first().asDict(),
    )
    return predictions_df


def days_on_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days on market for each holdout sale from features known at listing time."""
    sales = MarketTables(spark, data_dir).sales
    predictions_df = materialize(
        predictions.predict_days_on_market(sales, HOLDOUT_FROM)
    )
    train_df, _ = predictions.split_by_close_date(sales, HOLDOUT_FROM)
    log.info(
        "days on market: %s",
        evaluation.market_time_errors(predictions_df, train_df).first().asDict(),
    )
    return predictions_df


def above_list_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout sale's predicted probability of closing above its original list price, and the outcome."""
    predictions_df = materialize(
        predictions.predict_above_list(
            MarketTables(spark, data_dir).sales, HOLDOUT_FROM
        )
    )
    log.info(
        "above list: %s",
        evaluation.area_under_roc(predictions_df, "sold_above").first().asDict(),
    )
    return predictions_df


def zip_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into six market segments by price level and days on market."""
    return clusters.cluster_markets(MarketTables(spark, data_dir).sales)
