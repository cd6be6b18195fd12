from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from hearthline.operators import rates
from tests.support import column, make_df, report, rows, sales, make_column_overrides

PUBLISHED_RATES = {
    "2024-01-04": "6.5",
    "2024-01-11": ".",
    "2024-01-18": " 7.0",
    "2024-02-01": ".",
    "2024-04-04": "8",
}


@pytest.fixture
def weekly(spark):
    return rates.clean_weekly_rates(
        make_df(spark, "any string, name string", PUBLISHED_RATES.items())
    )


def test_monthly_rate_is_null_without_observations(spark, weekly):
    df = sales(
        spark, make_column_overrides("close_date", ["2024-01-31", "2024-02-15", "TBD"])
    )
    assert column(
        rates.add_monthly_rate(df, rates.monthly_rates(weekly)), "rate_30yr_fixed"
    ) == [6.75, None, None]


def test_unparseable_rate_date_raises(spark):
    with pytest.raises(SparkRuntimeException, match="unreadable rate date soon"):
        rates.clean_weekly_rates(
            make_df(spark, "day string, rate string", [("soon", "6.5")])
        ).collect()


def test_as_of_join_uses_latest_valid_rate_regardless_of_age(
    spark, weekly, either_plan
):
    dates = [
        "2024-01-03",
        "2024-01-04",
        "2024-01-17 23:59:59",
        "2024-04-03",
        "2042-01-01",
        None,
    ]
    df = rates.join_rates_as_of(
        sales(spark, make_column_overrides("close_date", dates)),
        weekly,
        close="close_date",
    )
    assert column(df, "close_rate") == [None, 6.5, 6.5, 7.0, 8.0, None]
    assert column(df, "close_week")[3] == date(2024, 1, 18)
