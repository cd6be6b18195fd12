"""Query entry points for the dashboard and report sources over a directory of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.dashboards import areas, slices, takeaways
from hearthline.dashboards import tables as dashboards
from hearthline.operators.districts import add_district
from hearthline.operators.filters import match_filters
from hearthline.sources.tables import MarketTables


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price, days-on-market, close-to-list and mortgage rate measures for outlier-trimmed sales."""
    tables = MarketTables(spark, data_dir)
    return dashboards.build_monthly_trends(
        tables.stored_trimmed_sales(*dashboards.DEAL_COLUMNS), tables.monthly_rates
    )


def monthly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new listing count and median list price per month."""
    return dashboards.monthly_new_listings(MarketTables(spark, data_dir).listings)


def combined_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales measures with new listings and absorption rate, for combination charts."""
    tables = MarketTables(spark, data_dir)
    trends = dashboards.build_monthly_trends(
        tables.stored_trimmed_sales(*dashboards.DEAL_COLUMNS), tables.monthly_rates
    )
    return dashboards.combined_trends(trends, tables.listings)


def zip_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes sold, median prices and days on market per postal code and month, for both heat maps."""
    return dashboards.zip_month_summary(
        MarketTables(spark, data_dir).stored_trimmed_sales(*dashboards.ZIP_KEYS)
    )


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed sale with its agent, office, location and school district, for the filterable views."""
    tables = MarketTables(spark, data_dir)
    return dashboards.build_sale_detail(
        add_district(tables.trimmed_sales, tables.district_index)
    )


def filtered_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market dashboard's monthly series for each saved filter."""
    tables = MarketTables(spark, data_dir)
    return slices.compute_filtered_trends(
        tables.trimmed_sales, tables.listings, tables.filter_index
    )


def zip_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes sold and median price per postal code for each saved filter."""
    tables = MarketTables(spark, data_dir)
    return slices.heat_map(
        match_filters(tables.trimmed_sales, tables.filter_index), "filter_id"
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute monthly sales measures for every combination of four filters, since medians are not additive."""
    return slices.cube(MarketTables(spark, data_dir).trimmed_sales)


def area_market_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly market report metrics for each county, city and postal code."""
    tables = MarketTables(spark, data_dir)
    return areas.build_market_brief(tables.trimmed_sales, tables.listings)


def market_takeaways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three to five most notable market report findings for each county, city and postal code."""
    tables = MarketTables(spark, data_dir)
    return takeaways.build_takeaways(tables.sales, tables.listings)
