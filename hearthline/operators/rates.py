"""Clean the weekly mortgage rate series, aggregate it by month and join it to records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, filter_not_null
from hearthline.functions.arithmetic import exact_mean
from hearthline.functions.dates import year_month
from hearthline.functions.literals import literal
from hearthline.functions.parsing import parse_number
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize_with_metric


def clean_weekly_rates(raw_rates: DataFrame) -> DataFrame:
    """Parse a weekly rate series whose two columns are, by position, the date and the rate in percent.

    An unparseable rate is treated as a missing observation and dropped. An unparseable date raises an error.
    """
    date_sql = "coalesce(try_cast(day AS date), raise_error(concat_ws(' ', 'unreadable rate date', string(day))))"
    parsed = raw_rates.toDF("day", "rate").selectExpr(
        f"{date_sql} AS observation_date",
        f"{parse_number('string(rate)')} AS rate_30yr_fixed",
    )
    return filter_not_null(parsed, "rate_30yr_fixed")


def monthly_rates(weekly: DataFrame) -> DataFrame:
    """Return the unweighted mean rate for each calendar month with at least one valid observation."""
    with_month = weekly.selectExpr(
        f"{year_month('observation_date')} AS year_month", "rate_30yr_fixed"
    )
    return aggregate(
        with_month,
        ["year_month"],
        week_count="count(*)",
        rate_30yr_fixed=exact_mean("rate_30yr_fixed", 4),
    )


def add_monthly_rate(records: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left join the monthly rate to each record. Months without a rate are not forward-filled."""
    return records.join(
        broadcast_if_small(monthly.select("year_month", "rate_30yr_fixed")),
        "year_month",
        "left",
    )


def join_rates_as_of(
    records: DataFrame, weekly: DataFrame, /, **date_columns: str
) -> DataFrame:
    """For each ``name=column``, as-of join the latest observation on or before that column's date.

    Adds ``<name>_week`` and ``<name>_rate``. The series is forward-filled to one row per day, which turns
    the as-of join into an equi-join on day; dates past the end of the series use the last observation. The
    unpartitioned window sorts only the series, which has at most one row per day.
    """
    intervals = weekly.selectExpr(
        "observation_date",
        "rate_30yr_fixed",
        "unix_date(observation_date) AS first_day",
        "unix_date(lead(observation_date) OVER (ORDER BY observation_date)) - 1 AS last_day",
    )
    exploded = intervals.selectExpr(
        "explode(sequence(first_day, greatest(first_day, last_day))) AS _day",
        "observation_date",
        "rate_30yr_fixed",
    )
    daily_rates, max_day = materialize_with_metric(exploded, "max(_day)")
    for name, column in date_columns.items():
        rate_lookup = broadcast_if_small(daily_rates).selectExpr(
            "_day",
            f"observation_date AS {name}_week",
            f"rate_30yr_fixed AS {name}_rate",
        )
        day = f"unix_date(date({column}))"
        join_condition = expr(
            f"_day = if({day} > {literal(max_day)}, {literal(max_day)}, {day})"
        )
        records = records.join(rate_lookup, join_condition, "left").drop("_day")
    return records
