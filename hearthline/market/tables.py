"""The standard market tables, aggregated by month and by area.

Sales without a parseable close date are grouped into a separate month. Sales with a null area
are excluded from the table for that area column.
"""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.functions.arithmetic import exact_mean, safe_divide
from hearthline.functions.dates import year_month
from hearthline.operators.joins import outer_join_aggregates
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import by_month, sort_descending
from hearthline.operators.summaries import (
    Measures,
    summarize,
    summarize_top_n,
    summarize_tables,
)

TYPICAL_SALE_MEASURES = {
    "median_close_price": median("close_price", 2),
    "median_price_per_sqft": median("price_per_sqft", 2),
    "median_dom": median("days_on_market", 2),
}

# Measures for each monthly sales table, keyed by table name. Each ``count`` excludes sales where the measure is null.
MONTHLY_TABLES = {
    "monthly_price_vs_rate": {
        "median_close_price": median("close_price", 2),
        "median_list_price": median("list_price", 2),
        "median_price_per_sqft": median("price_per_sqft", 2),
        "avg_rate_30yr": exact_mean("rate_30yr_fixed", 2),
        "sales_count": "count(*)",
    },
    "monthly_dom": {
        "median_dom": median("days_on_market", 2),
        "mean_dom": exact_mean("days_on_market", 2),
        "count": "count(days_on_market)",
    },
    "monthly_price_per_sqft": {
        "median_price_per_sqft": median("price_per_sqft", 2),
        "mean_price_per_sqft": exact_mean("price_per_sqft", 2),
        "count": "count(price_per_sqft)",
    },
    "monthly_list_to_close": {
        "mean_list_to_close": exact_mean("list_to_close_ratio", 4),
        "median_list_to_close": median("list_to_close_ratio", 4),
        "count": "count(list_to_close_ratio)",
    },
}


def aggregate_by_month(
    records: DataFrame, measures: Measures, rates: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``measures`` by month, in chronological order.

    If monthly ``rates`` are given, mortgage rate measures are computed from them, so ``records`` needs no rate column.
    """
    rate_measures = {
        name: sql
        for name, sql in measures.items()
        if rates is not None and "rate_30yr_fixed" in str(sql)
    }
    table = summarize(
        records,
        ["year_month"],
        {name: sql for name, sql in measures.items() if name not in rate_measures},
    )
    if rate_measures:
        table = table.join(
            aggregate(rates, ["year_month"], **rate_measures), "year_month", "left"
        )
    return by_month(table.select("year_month", *measures))


def build_monthly_table(
    sales: DataFrame, name: str, rates: DataFrame | None = None
) -> DataFrame:
    """Build the named table from ``MONTHLY_TABLES``."""
    return aggregate_by_month(sales, MONTHLY_TABLES[name], rates)


def build_all_monthly_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """Build all ``MONTHLY_TABLES`` from one shared aggregation."""
    tables = summarize_tables(sales, ["year_month"], MONTHLY_TABLES)
    return {name: by_month(table) for name, table in tables.items()}


def monthly_inventory(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Count new listings and closed sales per month, filling with 0 where one side has no rows."""
    listing_counts = aggregate(listings, ["year_month"], new_listings="count(*)")
    sales_counts = aggregate(sales, ["year_month"], sales_count="count(*)")
    return by_month(
        outer_join_aggregates(
            ["year_month"],
            listing_counts,
            sales_counts,
            zero_filled=["new_listings", "sales_count"],
        )
    )


def add_absorption_rate(
    counts: DataFrame,
    sales_col: str = "sales_count",
    listings_col: str = "new_listings",
) -> DataFrame:
    """Add sales per new listing: null when there are no listings, and above 1 when inventory is shrinking."""
    return with_columns(counts, absorption_rate=safe_divide(sales_col, listings_col, 4))


def monthly_absorption(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``monthly_inventory`` with the absorption rate."""
    return add_absorption_rate(monthly_inventory(listings, sales))


def price_by_area(sales: DataFrame, area_col: str) -> DataFrame:
    """Compute median sale measures grouped by ``area_col``, sorted by descending sales count."""
    table = summarize(
        filter_not_null(sales, area_col),
        [area_col],
        {**TYPICAL_SALE_MEASURES, "sales_count": "count(*)"},
    )
    return sort_descending(table, "sales_count", [area_col])


def dom_by_county(sales: DataFrame) -> DataFrame:
    """Count sales per county and days-on-market bucket, sorted lexicographically by both."""
    keys = ["county_or_parish", "dom_bucket"]
    return aggregate(filter_not_null(sales, *keys), keys, count="count(*)").orderBy(
        *keys
    )


def top_cities(sales: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top cities by sales count, with median sale measures and the mean list-to-close ratio."""
    measures = {
        "sales_count": "count(*)",
        **TYPICAL_SALE_MEASURES,
        "avg_list_to_close": exact_mean("list_to_close_ratio", 2),
    }
    return summarize_top_n(sales, ["city"], measures, "sales_count", limit)


def market_summary(sales: DataFrame) -> DataFrame:
    """Return a single-row summary: months covered, overall medians and the mean rate at closing."""
    measures = {
        "sales_count": "count(*)",
        "first_month": year_month("min(close_date)"),
        "last_month": year_month("max(close_date)"),
        "median_close_price": median("close_price"),
        "median_dom": median("days_on_market"),
        "median_price_per_sqft": median("price_per_sqft"),
        "avg_rate_30yr": "avg(rate_30yr_fixed)",
    }
    return summarize(sales, [], measures)
