"""Approximate queries over a directory of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits.profiles import get_pricing_columns
from hearthline.audits.steps import summarize_outlier_bounds
from hearthline.plans.workspace import Workspace
from hearthline.schema import LISTINGS
from hearthline.sketches import counts, quantiles
from hearthline.sources.tables import MarketTables


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile prices, areas and days on market in a single pass, including tail percentiles."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: quantiles.approximate_profile(
            tables.typed(dataset), get_pricing_columns(dataset)
        )
    )


def approx_area_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median prices by county, by month, by both and overall from sketches stored per county and month."""
    keys = ["county_or_parish", "year_month"]
    sketches = quantiles.build_price_sketches(MarketTables(spark, data_dir).sales, keys)
    stored_sketches = (
        Workspace.fresh(spark, "price-sketches").stage("price_sketches").write(sketches)
    )
    return quantiles.medians_from_sketches(stored_sketches, keys)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier fences for five metrics from approximate quartiles, with exact counts of flagged rows."""
    sales = MarketTables(spark, data_dir).sales
    return summarize_outlier_bounds(sales, quantiles.approximate_fences(sales)).drop(
        "iqr", "flagged_percent"
    )


def approx_distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct agents, offices and listings per county and overall."""
    columns = {
        "agent_count": "list_agent_full_name",
        "office_count": "list_office_name",
        "listing_count": "listing_key",
    }
    return counts.approximate_distinct_counts(
        MarketTables(spark, data_dir).residential(LISTINGS), "county_or_parish", columns
    )


def approx_busiest_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offices and cities that account for at least 0.5% of residential listings."""
    return counts.find_heavy_hitters(
        MarketTables(spark, data_dir).residential(LISTINGS),
        ["list_office_name", "city"],
    )
