"""Query entry points for the agent and office analyses over a directory of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.competition import identities, network, rankings
from hearthline.dashboards.areas import AREA_KEYS, explode_by_area
from hearthline.frames import filter_not_null, stack
from hearthline.operators.filters import match_filters
from hearthline.schema import DATASETS, SOLD
from hearthline.sources.tables import MarketTables


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 listing agents by dollar volume of trimmed sales, with their office and territory."""
    agent_columns = [
        *rankings.AGENT_KEYS,
        "county_or_parish",
        "city",
        "latitude",
        "longitude",
        "row_id",
    ]
    sales = MarketTables(spark, data_dir).stored_trimmed_sales(
        *agent_columns, *rankings.PERFORMANCE_INPUT_COLUMNS
    )
    return rankings.get_top_agents(sales)


def top_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 listing offices by dollar volume of trimmed sales, with their agent counts."""
    sales = MarketTables(spark, data_dir).stored_trimmed_sales(
        "list_agent_full_name", *rankings.PERFORMANCE_INPUT_COLUMNS
    )
    return rankings.top_offices(sales)


def leaders_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 agents and the top 100 offices by units sold."""
    sales = MarketTables(spark, data_dir).trimmed_sales
    return rankings.get_top_parties(sales, group=[], limit=100, by=["units"]).drop(
        "rank_by"
    )


def _rank_top_per_filter(tables: MarketTables, party: list[str]) -> DataFrame:
    sales = match_filters(
        filter_not_null(tables.trimmed_sales, *party), tables.filter_index
    )
    return rankings.get_top_n_per_group(sales, ["filter_id"], party, limit=100)


def filtered_office_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 listing offices by volume and by units for each saved dashboard filter."""
    return _rank_top_per_filter(MarketTables(spark, data_dir), rankings.OFFICE_KEYS)


def filtered_agent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 listing agents by volume and by units for each saved dashboard filter."""
    return _rank_top_per_filter(MarketTables(spark, data_dir), rankings.AGENT_KEYS)


def area_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five agents and offices by volume and by units for each county, city and postal code."""
    return rankings.get_top_parties(
        explode_by_area(MarketTables(spark, data_dir).trimmed_sales), AREA_KEYS, limit=5
    )


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's market share, rank and in-house deals per county and year, with market concentration."""
    return rankings.compute_market_shares(MarketTables(spark, data_dir).sales)


def office_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by PageRank in the graph of residential deals between buyer and listing offices."""
    return network.compute_office_pagerank(
        MarketTables(spark, data_dir).residential(SOLD)
    )


def agent_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the name and email pairs that belong to one agent or team. The agent ranking treats them separately."""
    tables = MarketTables(spark, data_dir)
    return identities.resolve_agent_identities(
        stack(tables.read(dataset.name) for dataset in DATASETS)
    )


def office_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each office name variant to its brokerage, with the brokerage's combined sales and rank."""
    tables = MarketTables(spark, data_dir)
    name_matches = identities.match_office_names(
        stack(tables.read(dataset.name) for dataset in DATASETS)
    )
    return identities.rank_brokerages(name_matches, tables.sales)
