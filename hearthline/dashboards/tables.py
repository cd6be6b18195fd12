"""Standard dashboard source tables: monthly trends, postal code maps and row-level detail."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, select_existing
from hearthline.functions.arithmetic import exact_mean
from hearthline.market.tables import (
    TYPICAL_SALE_MEASURES,
    add_absorption_rate,
    aggregate_by_month,
)
from hearthline.operators.features import truncate_to_dates
from hearthline.operators.joins import outer_join_aggregates
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import by_month
from hearthline.operators.summaries import summarize

ZIP_KEYS = ("postal_code", "year_month", "county_or_parish", "city")

# Column order in the detail tables: deal, listing agent and office, then property.
DEAL_COLUMNS = (
    "year_month",
    "close_date",
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "days_on_market",
    "price_per_sqft",
    "close_to_original_list_ratio",
)
LISTING_AGENT_COLUMNS = ("list_agent_full_name", "list_agent_email", "list_office_name")
PROPERTY_COLUMNS = (
    "city",
    "county_or_parish",
    "postal_code",
    "property_sub_type",
    "bedrooms_total",
    "bathrooms_total_integer",
)
DETAIL_COLUMNS = (*DEAL_COLUMNS, *LISTING_AGENT_COLUMNS, *PROPERTY_COLUMNS)


def build_monthly_trends(sales: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Aggregate prices, days on market, close-to-list ratio, mortgage rate and sales count by month."""
    measures = {
        "median_close_price": median("close_price", 4),
        "mean_close_price": exact_mean("close_price", 4),
        "median_list_price": median("list_price", 4),
        "median_original_list_price": median("original_list_price", 4),
        "median_dom": median("days_on_market", 4),
        "mean_dom": exact_mean("days_on_market", 4),
        "median_price_per_sqft": median("price_per_sqft", 4),
        "mean_close_to_orig_list_ratio": exact_mean("close_to_original_list_ratio", 4),
        "median_close_to_orig_list_ratio": median("close_to_original_list_ratio", 4),
        "avg_rate_30yr_fixed": exact_mean("rate_30yr_fixed", 4),
        "closed_sales_count": "count(*)",
    }
    return aggregate_by_month(sales, measures, rates)


def monthly_new_listings(listings: DataFrame) -> DataFrame:
    """Compute the monthly count of listings with a non-null key and the median list price of all listings."""
    return aggregate_by_month(
        listings,
        {
            "new_listings_count": "count(listing_key)",
            "median_list_price": median("list_price", 2),
        },
    )


def combined_trends(trends: DataFrame, listings: DataFrame) -> DataFrame:
    """Full outer join ``build_monthly_trends`` output with monthly listing counts and add the absorption rate."""
    listing_counts = aggregate(
        listings, ["year_month"], new_listings_count="count(listing_key)"
    )
    count_columns = ["closed_sales_count", "new_listings_count"]
    return by_month(
        add_absorption_rate(
            outer_join_aggregates(
                ["year_month"], trends, listing_counts, zero_filled=count_columns
            ),
            *count_columns
        )
    )


def zip_month_summary(sales: DataFrame) -> DataFrame:
    """Aggregate homes sold and ``TYPICAL_SALE_MEASURES`` by postal code, month, county and city."""
    sales_with_location = filter_not_null(
        sales, "postal_code", "county_or_parish", "city"
    )
    return summarize(
        sales_with_location,
        ZIP_KEYS,
        {"homes_sold": "count(*)", **TYPICAL_SALE_MEASURES},
    )


def select_zip_prices(summary: DataFrame) -> DataFrame:
    """Select the price map columns from ``zip_month_summary`` output, sorted by postal code and month."""
    zip_prices = summary.select(
        *ZIP_KEYS, "median_close_price", "median_price_per_sqft", "homes_sold"
    )
    return by_month(zip_prices, "postal_code")


def select_zip_sales(summary: DataFrame) -> DataFrame:
    """Select the sales map columns from ``zip_month_summary`` output, sorted by postal code and month."""
    zip_sales = summary.select(
        *ZIP_KEYS, "homes_sold", "median_close_price", "median_dom"
    )
    return by_month(zip_sales, "postal_code")


def build_sale_detail(sales_with_district: DataFrame) -> DataFrame:
    """Return one row per sale and district, including both IDs."""
    return select_existing(
        truncate_to_dates(sales_with_district),
        ("row_id", *DETAIL_COLUMNS, "district_id", "district_name"),
    )


def build_agent_detail(sales_with_district: DataFrame) -> DataFrame:
    """Return the detail rows for the filterable agent view, skipping missing optional columns."""
    return select_existing(
        truncate_to_dates(sales_with_district), (*DETAIL_COLUMNS, "district_name")
    )


def office_detail(sales_with_district: DataFrame) -> DataFrame:
    """Return the detail rows for the filterable office view, with office before agent and no email column."""
    office_columns = ("list_office_name", "list_agent_full_name")
    return select_existing(
        truncate_to_dates(sales_with_district),
        (*DEAL_COLUMNS, *office_columns, *PROPERTY_COLUMNS, "district_name"),
    )
