"""Supply metrics: active inventory and sell-through rates.

Unlike the monthly tables, these deduplicate by listing key, so a record delivered several times counts once.
"""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.functions.arithmetic import safe_divide
from hearthline.functions.dates import (
    month_index_to_key,
    month_index_from_date,
    year_month,
)
from hearthline.operators.cleaning import IS_RESIDENTIAL, filter_residential
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.operators.versions import get_first_versions, get_latest_versions
from hearthline.scratch import materialize

# Days-on-market values above this are treated as data entry errors.
MAX_DAYS_ACTIVE = 3650
SELL_THROUGH_HORIZONS = (60, 90, 180)


def _get_latest_residential(records: DataFrame, /, **columns: str) -> DataFrame:
    """Return the latest version of each listing key, if that version is residential and has a county."""
    enriched = with_columns(
        records,
        county_or_parish=f"if({IS_RESIDENTIAL}, county_or_parish, NULL)",
        **columns,
    )
    return filter_not_null(
        get_latest_versions(enriched, ["county_or_parish", *columns]),
        "county_or_parish",
        *columns,
    )


def active_inventory(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute active listings, sales, absorption rate and months of supply per county and month.

    A listing is active from its listing date for its days on market. It counts towards month-end
    inventory in each of those months except possibly the last.
    """
    active_periods = (
        _get_latest_residential(
            listings, first_day="date(listing_contract_date)", days="days_on_market"
        )
        .filter(f"days BETWEEN 0 AND {MAX_DAYS_ACTIVE}")
        .selectExpr(
            "county_or_parish",
            f"{month_index_from_date('first_day')} AS first_month",
            f"{month_index_from_date('date_add(first_day, int(days))')} AS last_month",
            f"{month_index_from_date('date_add(first_day, int(days) + 1)')} AS gone_month",
        )
    )
    keys = ["county_or_parish", "month"]
    inventory_counts = aggregate(
        active_periods.selectExpr(
            "*", "explode(sequence(first_month, last_month)) AS month"
        ),
        keys,
        active_listings="count(*)",
        month_end_listings="count_if(month < gone_month)",
    )
    sales_counts = aggregate(
        _get_latest_residential(sales, month=month_index_from_date("close_date")),
        keys,
        sales="count(*)",
    )
    return inventory_counts.join(sales_counts, keys, "left").selectExpr(
        "county_or_parish",
        f"{month_index_to_key('month')} AS year_month",
        "active_listings",
        "month_end_listings",
        "coalesce(sales, 0) AS sales_count",
        "coalesce(sales, 0) / active_listings AS absorption_rate",
        f"{safe_divide('month_end_listings', 'sales')} AS months_of_supply",
    )


def sell_through(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute sell-through and days to close by month of first listing, using each home's latest sale record."""
    listed = with_columns(
        filter_residential(listings), listed_on="date(listing_contract_date)"
    )
    closed = with_columns(filter_residential(sales), closed_on="date(close_date)")
    listing_outcomes = (
        filter_not_null(get_first_versions(listed, ["listed_on"]), "listed_on")
        .join(get_latest_versions(closed, ["closed_on"]), "listing_key", "left")
        .selectExpr(
            f"{year_month('listed_on')} AS listing_month",
            "if(closed_on >= listed_on, datediff(closed_on, listed_on), NULL) AS wait",
        )
    )
    # Pre-aggregate to one row per month and days-to-close value, regardless of how many homes were listed.
    wait_histogram = materialize(
        aggregate(listing_outcomes, ["listing_month", "wait"], homes="count(*)")
    )

    def count_homes_sql(condition: str) -> str:
        return f"sum(if({condition}, homes, 0))"

    measures = {
        "listed": "sum(homes)",
        "closed": count_homes_sql("wait IS NOT NULL"),
        **{
            f"closed_{days}d": count_homes_sql(f"wait <= {days}")
            for days in SELL_THROUGH_HORIZONS
        },
        "sell_through": f"{count_homes_sql('wait IS NOT NULL')} / sum(homes)",
        "median_wait_days": median("wait"),
    }
    return summarize(wait_histogram, ["listing_month"], measures, weight="homes")
