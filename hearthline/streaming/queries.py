"""Backfill queries that run the streaming jobs over a directory of loaded tables.

Each query replays its input tables in three batches, restarts the stream from its checkpoint
after every batch, and returns the final output table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.concurrency import run_concurrently
from hearthline.frames import aggregate, with_columns
from hearthline.operators.cleaning import VALIDITY_RULES
from hearthline.plans.workspace import Workspace
from hearthline.schema import DATASETS, LISTINGS, SOLD, Dataset
from hearthline.sources.archive import unpack_lines
from hearthline.sources.replay import BATCH_NUMBERS, BatchReplay, split_into_batches
from hearthline.sources.tables import MarketTables
from hearthline.streaming import intake, matching, totals

# Columns read by the totals and matching streams. Their backfills copy only these columns.
_MEASURED_COLUMNS = (
    "row_id",
    "source_file",
    "listing_key",
    "property_type",
    *(rule.column for rule in VALIDITY_RULES),
    *(dataset.event_date for dataset in DATASETS),
    "latitude",
    "longitude",
    "county_or_parish",
    "list_office_name",
)


def _run_backfill(
    tables: MarketTables,
    job: Callable[..., object],
    *datasets: Dataset,
    columns: Sequence[str] = _MEASURED_COLUMNS,
) -> Workspace:
    """Replay the datasets into their inboxes, calling ``job(workspace, *inboxes)`` after each batch."""
    workspace = Workspace.fresh(tables.spark, "stream")
    replay_factories = [
        partial(
            BatchReplay,
            tables.read(dataset.name).select(*columns),
            "row_id",
            f"{workspace.folder}/{dataset.name}",
        )
        for dataset in datasets
    ]
    replays = run_concurrently(tables.spark, replay_factories)
    for batch_id in BATCH_NUMBERS:
        for replay in replays:
            replay.deliver(batch_id)
        job(workspace, *(replay.inbox for replay in replays))
    return workspace


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly CSV files as they arrive and count the records, distinct keys and distinct cities per file."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "stream")
    inbox = f"{workspace.folder}/inbox"
    for batch_df in split_into_batches(tables.read("extract_lines"), "file_name"):
        unpack_lines(batch_df, inbox)
        intake.ingest_extracts(workspace, inbox)
    return aggregate(
        tables.per_dataset(
            lambda dataset: intake.get_ingested_table(workspace, dataset).read()
        ),
        ["dataset", "source_file"],
        record_count="count(*)",
        key_count="count(DISTINCT listing_key)",
        city_count="count(DISTINCT city)",
    )


def stream_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales as they arrive and enrich them with month, mortgage rate and school district."""
    tables = MarketTables(spark, data_dir)
    job = partial(
        intake.enrich_sales,
        rates=tables.monthly_rates,
        district_index=tables.district_index,
    )
    enriched_df = spark.read.parquet(
        _run_backfill(tables, job, SOLD, columns=["*"]).stage_path(
            intake.ENRICHED_SALES
        )
    )
    return enriched_df.select(
        "row_id",
        "district_id",
        "district_name",
        "year_month",
        "rate_30yr_fixed",
        "close_price",
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming listing file for invalid values, bad coordinates, unparseable dates and late records."""
    workspace = _run_backfill(
        MarketTables(spark, data_dir), intake.monitor_quality, LISTINGS
    )
    return intake.get_delivery_quality_table(workspace).read()


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales, volume, median price and days on market per county, including late-arriving sales."""
    workspace = _run_backfill(
        MarketTables(spark, data_dir), totals.track_county_trends, SOLD
    )
    return totals.get_monthly_table(workspace, totals.COUNTY_TRENDS).read()


def stream_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly absorption rate from independent listing and sales streams."""
    workspace = _run_backfill(
        MarketTables(spark, data_dir), totals.track_absorption, LISTINGS, SOLD
    )
    return totals.get_monthly_table(workspace, totals.ABSORPTION).read()


def stream_corrected_office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain office totals in which a re-sent sale replaces its previous version, even if the office changed."""
    workspace = _run_backfill(
        MarketTables(spark, data_dir), totals.track_office_totals, SOLD
    )
    return with_columns(
        workspace.stage(totals.OFFICE_TOTALS).read(),
        sales_volume="double(sales_volume)",
    )


def stream_listing_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to listings as either side arrives, adding the time to close and the change from list price."""
    workspace = _run_backfill(
        MarketTables(spark, data_dir), matching.match_listings_to_sales, LISTINGS, SOLD
    )
    return matching.get_matches_table(workspace).read().drop("batch_no")
