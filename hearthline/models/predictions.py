"""Predict close price, days on market and above-list outcomes using a time-based train/test split."""

from pyspark.sql import DataFrame

from hearthline.frames import filter_not_null, with_columns
from hearthline.functions.literals import literal
from hearthline.models.hedonic import HedonicModel, fit_hedonic

# Ordered from coarse to fine; the finer features dominate as their sample sizes grow.
CATEGORICAL_FEATURES = ("property_sub_type", "county_or_parish", "city", "postal_code")

# The price trend saturates over about this many years, so that a mistyped year has little leverage.
TREND_YEARS = 5

# Scores are clamped to this magnitude so that their exponential stays a positive, finite double.
_MAX_EXPONENT = 700


def _null_if_out_of_range(column: str, min_value: float, max_value: float) -> str:
    """Return SQL that replaces out-of-range values, such as the placeholders 0 or 9999, with null."""
    return f"if({column} >= {min_value} AND {column} <= {max_value}, {column}, NULL)"


_BUILDING_FEATURES = {
    "log_area": f"ln({_null_if_out_of_range('living_area', 100, 19_999)})",
    "log_lot": f"ln({_null_if_out_of_range('lot_size_acres', 0.01, 1000)})",
    "bedrooms": _null_if_out_of_range("bedrooms_total", 0, 20),
    "bathrooms": _null_if_out_of_range("bathrooms_total_integer", 0, 20),
    "built": _null_if_out_of_range("year_built", 1700, 2100),
}
_SEASON_ANGLE_SQL = "2 * pi() * dayofyear(listing_contract_date) / 365.25"
_LISTING_TIME_FEATURES = {
    **_BUILDING_FEATURES,
    "log_asking": f"ln({_null_if_out_of_range('original_list_price', 20_000, 50_000_000)})",
    "season_sine": f"sin({_SEASON_ANGLE_SQL})",
    "season_cosine": f"cos({_SEASON_ANGLE_SQL})",
}


def split_by_close_date(
    sales: DataFrame, first_day: str
) -> tuple[DataFrame, DataFrame]:
    """Split sales into those closed before ``first_day`` and those closed on or after it, dropping null dates."""
    cutoff = f"date({literal(first_day)})"
    return sales.filter(f"date(close_date) < {cutoff}"), sales.filter(
        f"date(close_date) >= {cutoff}"
    )


def _score_or_empty(model: HedonicModel | None, df: DataFrame) -> DataFrame:
    return model.score(df) if model else with_columns(df.filter("false"), score="0D")


def predict_close_price(
    sales: DataFrame, first_day: str, robust_reach: float = 2.0
) -> DataFrame:
    """Predict close prices from ``first_day`` on using building, location and date features, never list prices.

    The model is trained on all earlier sales. Outliers such as mistyped prices are down-weighted; see ``fit_hedonic``.
    """
    train_df, test_df = split_by_close_date(sales, first_day)
    years_from_cutoff = (
        f"datediff(date(close_date), date({literal(first_day)})) / 365.25D"
    )
    predictors = {
        **_BUILDING_FEATURES,
        "trend": f"tanh({years_from_cutoff} / {TREND_YEARS})",
    }
    model = fit_hedonic(
        train_df,
        "ln(close_price)",
        predictors,
        CATEGORICAL_FEATURES,
        prior_sales=2,
        robust_reach=robust_reach,
    )
    price_expr = f"exp(least(greatest(score, -{_MAX_EXPONENT}), {_MAX_EXPONENT}))"
    return _score_or_empty(model, test_df).selectExpr(
        "row_id", "close_price", f"{price_expr} AS predicted_price"
    )


def predict_days_on_market(sales: DataFrame, first_day: str) -> DataFrame:
    """Predict days on market for sales from ``first_day`` on, using only features known at listing time."""
    train_df, test_df = split_by_close_date(sales, first_day)
    model = fit_hedonic(
        train_df,
        "log1p(days_on_market)",
        _LISTING_TIME_FEATURES,
        CATEGORICAL_FEATURES,
        prior_sales=15,
    )
    days_expr = f"expm1(least(greatest(score, 0), {_MAX_EXPONENT}))"
    return _score_or_empty(model, test_df).selectExpr(
        "row_id", "days_on_market", f"{days_expr} AS predicted_days"
    )


def predict_above_list(sales: DataFrame, first_day: str) -> DataFrame:
    """Predict the probability, at listing time, that each sale from ``first_day`` on closes above its original list price."""
    labeled_df = with_columns(
        filter_not_null(sales, "original_list_price"),
        sold_above="close_price > original_list_price",
    )
    train_df, test_df = split_by_close_date(labeled_df, first_day)
    model = fit_hedonic(
        train_df,
        "sold_above",
        _LISTING_TIME_FEATURES,
        CATEGORICAL_FEATURES,
        prior_sales=15,
        family="binomial",
    )
    return _score_or_empty(model, test_df).selectExpr(
        "row_id", "sold_above", "1 / (1 + exp(-score)) AS probability"
    )
