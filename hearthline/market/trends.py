"""Sale price trends over time and in relation to list prices and mortgage rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.functions.arithmetic import safe_divide
from hearthline.functions.dates import (
    month_index_to_key,
    month_index,
    month_index_from_date,
)
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.rates import add_monthly_rate
from hearthline.operators.summaries import summarize

# Standard mortgage assumptions: 20% down payment and a 30-year term.
LOAN_TO_VALUE = 0.8
LOAN_TERM_MONTHS = 360


def _add_month_number(sales: DataFrame, area_col: str) -> DataFrame:
    sales_with_month = sales.selectExpr(
        area_col,
        f"{month_index_from_date('close_date')} AS month",
        "close_price",
        "days_on_market",
    )
    return filter_not_null(sales_with_month, area_col, "month")


def _relative_change_sql(value_col: str, area_col: str, lag_months: int) -> str:
    """Build SQL for an area's relative change from exactly ``lag_months`` earlier; null if that month is missing."""
    window_spec = f"PARTITION BY {area_col} ORDER BY month RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
    return f"{value_col} / max({value_col}) OVER ({window_spec}) - 1"


def price_changes(sales: DataFrame, area_col: str = "county_or_parish") -> DataFrame:
    """Compute each area's monthly median price, its monthly and yearly change, and a three-month rolling median.

    Changes compare exact calendar months and are null if the earlier month is missing. Each sale is also
    replicated into the next two months, so the rolling median is taken over sales rather than monthly medians.
    """
    replicated_sales = _add_month_number(sales, area_col).selectExpr(
        "*", "explode(array(0, 1, 2)) AS age"
    )
    measures = {
        "sales_count": "count_if(age = 0)",
        "median_close_price": median("if(age = 0, close_price, NULL)"),
        "rolling_median_3m": median("close_price"),
    }
    monthly_stats = summarize(
        replicated_sales.withColumn("month", expr("month + age")),
        [area_col, "month"],
        measures,
    )
    return monthly_stats.filter("sales_count > 0").selectExpr(
        area_col,
        f"{month_index_to_key('month')} AS year_month",
        "sales_count",
        "median_close_price",
        f"{_relative_change_sql('median_close_price', area_col, 1)} AS month_change",
        f"{_relative_change_sql('median_close_price', area_col, 12)} AS year_change",
        "rolling_median_3m",
    )


def compare_to_original_list_price(sales: DataFrame) -> DataFrame:
    """Count sales above, at and below the original list price, per month and subtype."""
    above_count = "count_if(close_price > original_list_price)"
    measures = {
        "sales_count": "count(*)",
        "above_count": above_count,
        "at_count": "count_if(close_price = original_list_price)",
        "below_count": "count_if(close_price < original_list_price)",
        "reduced_count": "count_if(list_price < original_list_price)",
        "above_share": f"{above_count} / count(*)",
        "median_gap": median("close_price - original_list_price"),
    }
    valid_sales = filter_not_null(sales, "original_list_price", "property_sub_type")
    return summarize(valid_sales, ["year_month", "property_sub_type"], measures)


def rate_correlations(
    sales: DataFrame,
    monthly_rates: DataFrame,
    area_col: str = "county_or_parish",
    lags: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Correlate monthly price, days on market and sales count with the lagged mortgage rate, per area and lag.

    A correlation is null unless there are at least three months and neither series is constant.
    """
    measures = {
        "price": median("close_price"),
        "dom": median("days_on_market"),
        "sales": "count(*)",
    }
    monthly_stats = summarize(
        _add_month_number(sales, area_col), [area_col, "month"], measures
    ).selectExpr("*", f"explode(array({', '.join(map(str, lags))})) AS lag_months")
    rates = monthly_rates.selectExpr(
        f"{month_index('year_month')} AS rate_month", "rate_30yr_fixed AS rate"
    )
    stats_with_rates = monthly_stats.join(
        broadcast_if_small(rates), expr("rate_month = month - lag_months"), "left"
    )

    def correlation_sql(name: str) -> str:
        paired_value = f"if(rate IS NULL, NULL, {name})"
        is_defined = f"count(rate) >= 3 AND min(rate) < max(rate) AND min({paired_value}) < max({paired_value})"
        pearson = safe_divide(
            f"covar_pop(rate, {paired_value})",
            f"stddev_pop(rate) * stddev_pop({paired_value})",
        )
        return f"if({is_defined}, {pearson}, NULL)"

    correlations = {f"{name}_corr": correlation_sql(name) for name in measures}
    return aggregate(
        stats_with_rates,
        [area_col, "lag_months"],
        month_count="count(rate)",
        **correlations,
    )


def payment_trends(
    sales: DataFrame, monthly_rates: DataFrame, area_col: str = "county_or_parish"
) -> DataFrame:
    """Compute the monthly mortgage payment at each area's median price and decompose its year-over-year change.

    The payment is the price times a factor that depends only on the rate, so the price and rate effects
    compound to the total change.
    """
    valid_sales = filter_not_null(sales, area_col, "year_month")
    monthly_prices = summarize(
        valid_sales,
        [area_col, "year_month"],
        {"median_close_price": median("close_price")},
    )
    interest = "rate_30yr_fixed / 1200"
    annuity_factor = f"if({interest} = 0, 1 / {LOAN_TERM_MONTHS}, {interest} / (1 - pow(1 + {interest}, -{LOAN_TERM_MONTHS})))"
    prices_with_rates = with_columns(
        add_monthly_rate(monthly_prices, monthly_rates),
        month=month_index("year_month"),
        factor=f"{LOAN_TO_VALUE} * {annuity_factor}",
    )
    return with_columns(
        prices_with_rates, monthly_payment="median_close_price * factor"
    ).selectExpr(
        area_col,
        "year_month",
        "median_close_price",
        "rate_30yr_fixed",
        "monthly_payment",
        f"{_relative_change_sql('monthly_payment', area_col, 12)} AS payment_year_change",
        f"{_relative_change_sql('median_close_price', area_col, 12)} AS price_effect",
        f"{_relative_change_sql('factor', area_col, 12)} AS rate_effect",
    )


def price_cut_outcomes(sales: DataFrame) -> DataFrame:
    """Compute median days on market and sale price ratios per subtype and price-cut bucket."""
    price_cut_bucket = """CASE WHEN price_reduction < 0 THEN 'raised' WHEN price_reduction = 0 THEN 'unchanged'
        WHEN price_reduction_pct <= 3 THEN 'up to 3%' WHEN price_reduction_pct <= 7 THEN 'up to 7%'
        ELSE 'over 7%' END"""
    measures = {
        "sales_count": "count(*)",
        "median_dom": median("days_on_market"),
        "median_list_to_close": median("list_to_close_ratio"),
        "median_close_to_orig": median("close_to_original_list_ratio"),
    }
    bucketed_sales = with_columns(
        filter_not_null(sales, "original_list_price", "property_sub_type"),
        price_cut=price_cut_bucket,
    )
    outcomes = summarize(bucketed_sales, ["property_sub_type", "price_cut"], measures)
    return with_columns(
        outcomes,
        sales_share="sales_count / sum(sales_count) OVER (PARTITION BY property_sub_type)",
    )
