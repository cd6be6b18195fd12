"""Metrics for the one-page market report, computed for all counties, cities and postal codes at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, explode_variants
from hearthline.functions.literals import literal
from hearthline.operators.joins import outer_join_aggregates
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize

AREA_LEVELS = ("county_or_parish", "city", "postal_code")
AREA_KEYS = ["area_level", "area"]


def explode_by_area(df: DataFrame, levels: Sequence[str] = AREA_LEVELS) -> DataFrame:
    """Explode each record into one row per non-null area level, adding ``area_level`` and ``area``."""
    variants = [{"area_level": literal(level), "area": level} for level in levels]
    return filter_not_null(explode_variants(df, ["*"], variants), "area")


def build_market_brief(
    sales: DataFrame, listings: DataFrame, levels: Sequence[str] = AREA_LEVELS
) -> DataFrame:
    """Aggregate counts, dollar volume, prices, days on market and close-to-list ratio per area and month."""
    brief = aggregate_brief_measures(
        explode_by_area(sales, levels),
        explode_by_area(listings, levels),
        [*AREA_KEYS, "year_month"],
    )
    return filter_not_null(brief, "year_month")


def aggregate_brief_measures(
    sales: DataFrame, listings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the report's measures for each combination of ``keys`` that has a sale or a listing."""
    measures = {
        "closed_sales": "count(*)",
        "sales_volume": "sum(close_price)",
        "median_close_price": median("close_price"),
        "median_dom": median("days_on_market"),
        "median_price_per_sqft": median("price_per_sqft"),
        "mean_close_to_orig": "avg(close_to_original_list_ratio)",
    }
    listing_counts = aggregate(listings, keys, new_listings="count(listing_key)")
    sales_summary = summarize(sales, keys, measures)
    return outer_join_aggregates(
        keys,
        listing_counts,
        sales_summary,
        zero_filled=["new_listings", "closed_sales", "sales_volume"],
    )
