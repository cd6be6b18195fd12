"""Evaluation metrics for holdout predictions. The baseline always predicts the training set's median."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns
from hearthline.functions.arithmetic import safe_divide
from hearthline.functions.literals import literal
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize

_PROBABILITY_BINS = 65_536


def _median_baseline_sql(train_df: DataFrame, column: str) -> str:
    return literal(summarize(train_df, [], {"middle": median(column)}).first().middle)


def price_errors(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the median relative price error of the model and the baseline."""
    prediction_exprs = {
        "model_error": "predicted_price",
        "baseline_error": _median_baseline_sql(train_df, "close_price"),
    }
    error_exprs = {
        name: median(f"abs({prediction} - close_price) / close_price")
        for name, prediction in prediction_exprs.items()
    }
    return summarize(predictions_df, [], error_exprs)


def market_time_errors(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log days on market of the model and the baseline."""
    prediction_exprs = {
        "model_error": "predicted_days",
        "baseline_error": _median_baseline_sql(train_df, "days_on_market"),
    }
    error_exprs = {
        name: f"avg(abs(log1p({prediction}) - log1p(days_on_market)))"
        for name, prediction in prediction_exprs.items()
    }
    return aggregate(predictions_df, [], **error_exprs)


def area_under_roc(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC of ``probability``.

    This is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    Pairs within a narrow probability bin are counted per bin. Pairs across bins need only the bin
    totals, so the single unpartitioned window processes a bounded number of rows.
    """
    class_counts = {
        "hits": f"double(count_if({label_col}))",
        "misses": f"double(count_if(NOT {label_col}))",
    }
    scores_df = aggregate(predictions_df, ["probability"], **class_counts)
    scores_df = with_columns(scores_df, bin=f"floor(probability * {_PROBABILITY_BINS})")
    scores_df = with_columns(
        scores_df,
        beaten="sum(misses) OVER (PARTITION BY bin ORDER BY probability) - misses / 2",
    )
    bins_df = aggregate(
        scores_df,
        ["bin"],
        hits="sum(hits)",
        misses="sum(misses)",
        within="sum(hits * beaten)",
    )
    bins_df = with_columns(bins_df, beaten="sum(misses) OVER (ORDER BY bin) - misses")
    return aggregate(
        bins_df,
        [],
        area_under_roc=safe_divide(
            "sum(within + hits * beaten)", "sum(hits) * sum(misses)"
        ),
    )
