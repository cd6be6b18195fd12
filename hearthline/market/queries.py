"""Market analysis queries over a directory of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.market import comparables, inventory, price_index, segments, trends
from hearthline.market import tables as market
from hearthline.operators.cleaning import parse_columns
from hearthline.operators.districts import (
    add_district,
    count_district_changes,
    index_districts,
    select_districts,
)
from hearthline.operators.rates import join_rates_as_of
from hearthline.schema import LISTINGS, SOLD
from hearthline.scratch import materialize
from hearthline.sources.boundaries import parse_documents, to_districts
from hearthline.sources.tables import MarketTables


def monthly_price_vs_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly median sale prices with the mortgage rate."""
    tables = MarketTables(spark, data_dir)
    return market.build_monthly_table(
        tables.sales, "monthly_price_vs_rate", tables.monthly_rates
    )


def monthly_dom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly days-on-market statistics for sold homes."""
    return market.build_monthly_table(
        MarketTables(spark, data_dir).sales, "monthly_dom"
    )


def monthly_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new listings and closed sales."""
    tables = MarketTables(spark, data_dir)
    return market.monthly_inventory(tables.listings, tables.sales)


def monthly_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly absorption rate (closed sales per new listing)."""
    tables = MarketTables(spark, data_dir)
    return market.monthly_absorption(tables.listings, tables.sales)


def price_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's sales count and median price, price per square foot and days on market."""
    return market.price_by_area(MarketTables(spark, data_dir).sales, "county_or_parish")


def price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``price_by_county`` measures per unified school district; a sale counts in every district it is in."""
    tables = MarketTables(spark, data_dir)
    sales_with_district = add_district(tables.sales, tables.district_index)
    projected = sales_with_district.select(
        "district_name", "close_price", "price_per_sqft", "days_on_market"
    )
    return market.price_by_area(materialize(projected), "district_name")


def dom_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales counts by county and days-on-market bucket."""
    return market.dom_by_county(MarketTables(spark, data_dir).sales)


def monthly_price_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median and mean price per square foot of sold homes."""
    return market.build_monthly_table(
        MarketTables(spark, data_dir).sales, "monthly_price_per_sqft"
    )


def monthly_list_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics comparing close prices with final list prices."""
    return market.build_monthly_table(
        MarketTables(spark, data_dir).sales, "monthly_list_to_close"
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cities by sales count, with price and days-on-market measures."""
    return market.top_cities(MarketTables(spark, data_dir).sales)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row market summary: months covered, overall medians and the mean rate at closing."""
    tables = MarketTables(spark, data_dir)
    return market.market_summary(tables.with_rate(tables.sales))


def segment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by county, subtype and the top 50 listing offices, market areas and buyer offices."""
    return segments.segment_summaries(MarketTables(spark, data_dir).sales)


def price_change_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's median price with its monthly and yearly change and a three-month rolling median."""
    return trends.price_changes(MarketTables(spark, data_dir).sales)


def above_below_original_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales above, at and below the original list price, by month and subtype."""
    return trends.compare_to_original_list_price(MarketTables(spark, data_dir).sales)


def price_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on market and sale price ratios by subtype and price-cut bucket."""
    return trends.price_cut_outcomes(MarketTables(spark, data_dir).sales)


def rate_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each county's prices, days on market and sales with the mortgage rate, lagged 0 to 3 months."""
    tables = MarketTables(spark, data_dir)
    return trends.rate_correlations(tables.sales, tables.monthly_rates)


def mortgage_payment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment at each county's median price, with its yearly change split by price and rate."""
    tables = MarketTables(spark, data_dir)
    return trends.payment_trends(tables.sales, tables.monthly_rates)


def rate_at_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rate as of each residential sale's contract date and close date."""
    tables = MarketTables(spark, data_dir)
    sales_with_rates = join_rates_as_of(
        tables.typed(SOLD),
        tables.weekly_rates,
        contract="purchase_contract_date",
        close="close_date",
    )
    return sales_with_rates.select(
        "row_id", "contract_week", "contract_rate", "close_week", "close_rate"
    )


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly index of outlier-trimmed prices per square foot, holding the postal code mix fixed."""
    return price_index.price_index(MarketTables(spark, data_dir).trimmed_sales)


def _read_all_versions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = MarketTables(spark, data_dir)
    return [parse_columns(tables.read(dataset.name)) for dataset in (LISTINGS, SOLD)]


def active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active listings per county and month, with absorption rate and months of supply."""
    return inventory.active_inventory(*_read_all_versions(spark, data_dir))


def listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell-through rate and days to close for each monthly cohort of new listings."""
    return inventory.sell_through(*_read_all_versions(spark, data_dir))


def nearby_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's asking price with up to five recent sales of the same subtype within a kilometre."""
    tables = MarketTables(spark, data_dir)
    return comparables.price_against_comparables(tables.listings, tables.sales)


def district_boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential sales by current and redrawn school district to show how many would be reassigned."""
    tables = MarketTables(spark, data_dir)
    redrawn_index = index_districts(
        select_districts(to_districts(parse_documents(tables.read("boundary_files"))))
    )
    return count_district_changes(
        tables.typed(SOLD), tables.district_index, redrawn_index
    )
