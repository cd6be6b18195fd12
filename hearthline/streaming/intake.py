"""Streaming ingestion jobs: extract loading, sales enrichment and delivery quality monitoring."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.concurrency import for_each_dataset
from hearthline.frames import aggregate
from hearthline.functions.dates import extract_delivery_month, month_index
from hearthline.operators.cleaning import IS_RESIDENTIAL, is_valid, parse_columns
from hearthline.operators.districts import add_district
from hearthline.operators.features import add_year_month
from hearthline.operators.quality import STATE_BOUNDS
from hearthline.operators.rates import add_monthly_rate
from hearthline.plans.loading import residential_records
from hearthline.plans.workspace import Workspace
from hearthline.schema import RAW_SCHEMA, LISTINGS, SOLD, Dataset
from hearthline.sources.delivery import (
    MONTHLY_FEED,
    FeedConfig,
    assemble_records,
    stream_text_lines,
)
from hearthline.sources.extracts import KNOWN_COLUMNS, ExtractFiles
from hearthline.sources.stored import BatchTable, PartitionedTable
from hearthline.sources.tables import clean_records
from hearthline.streaming.runner import (
    run_available_now,
    run_foreach_batch,
    upsert_streaming_counts,
    stream_records,
)

log = logging.getLogger(__name__)

ENRICHED_SALES = "enriched_sales"
DELIVERY_QUALITY = "delivery_quality"


def get_ingested_table(workspace: Workspace, dataset: Dataset) -> BatchTable:
    """Return the output table of ``ingest_extracts``: source file and position, then all known fields as strings."""
    return workspace.batches("ingested", RAW_SCHEMA, dataset)


def ingest_extracts(
    workspace: Workspace, delivery_dir: str, feed: FeedConfig = MONTHLY_FEED
) -> None:
    """Append the residential records of each new CSV file to the ingested tables, exactly once.

    Files must be complete on arrival. All parts of a multi-part file must be present before this is called.
    """

    def process_batch(text_lines: DataFrame, batch_no: int) -> None:
        extracts = ExtractFiles(assemble_records(text_lines))

        def write_dataset(dataset: Dataset) -> None:
            records = feed.selected(extracts.records(KNOWN_COLUMNS), dataset)
            get_ingested_table(workspace, dataset).write(
                residential_records(records), batch_no
            )

        for_each_dataset(text_lines.sparkSession, write_dataset)

    run_foreach_batch(
        workspace,
        "ingested",
        stream_text_lines(workspace.spark, delivery_dir, feed),
        process_batch,
    )


def enrich_sales(
    workspace: Workspace, inbox: str, rates: DataFrame, district_index: DataFrame
) -> Counter:
    """Clean incoming sales, add mortgage rates and districts, and append them to the ``ENRICHED_SALES`` stage.

    Logs and returns the number of rows received and filtered out in this run.
    """
    incoming_df = stream_records(workspace.spark, inbox).observe(
        "rows",
        expr("count(*) AS arrived"),
        expr(f"count_if(({IS_RESIDENTIAL}) IS NOT TRUE) AS not_residential"),
        expr(
            f"count_if({IS_RESIDENTIAL} AND ({is_valid(SOLD)}) IS NOT TRUE) AS invalid"
        ),
    )
    enriched_df = add_district(
        add_monthly_rate(clean_records(incoming_df, SOLD), rates), district_index
    )
    writer = enriched_df.writeStream.format("parquet").option(
        "path", workspace.stage_path(ENRICHED_SALES)
    )
    row_counts = Counter()
    for progress in run_available_now(workspace, ENRICHED_SALES, writer).recentProgress:
        if "rows" in progress.observedMetrics:
            row_counts.update(progress.observedMetrics["rows"].asDict())
    log.info("sales taken in: %s", dict(row_counts))
    return row_counts


def get_delivery_quality_table(workspace: Workspace) -> PartitionedTable:
    """Return the output table of ``monitor_quality``, partitioned by delivery month."""
    return workspace.partitioned(
        DELIVERY_QUALITY,
        f"coalesce({month_index(extract_delivery_month('source_file'))}, -1)",
    )


def monitor_quality(workspace: Workspace, inbox: str) -> None:
    """Upsert into the delivery quality table each listing file's count of residential rows failing each check."""
    failure_conditions = {
        "invalid_rows": f"({is_valid(LISTINGS)}) IS NOT TRUE",
        "bad_coordinate_rows": f"{STATE_BOUNDS.test} IS NOT TRUE",
        "undated_rows": "year_month IS NULL",
        "late_rows": f"year_month < {extract_delivery_month('source_file')}",
    }
    counts = aggregate(
        add_year_month(parse_columns(stream_records(workspace.spark, inbox)), LISTINGS),
        ["source_file"],
        row_count="count(*)",
        residential_rows=f"count_if({IS_RESIDENTIAL})",
        **{
            name: f"count_if({IS_RESIDENTIAL} AND {condition})"
            for name, condition in failure_conditions.items()
        },
    )
    upsert_streaming_counts(
        workspace,
        DELIVERY_QUALITY,
        counts,
        "source_file",
        get_delivery_quality_table(workspace),
    )
