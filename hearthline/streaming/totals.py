"""Streaming jobs that incrementally maintain market totals from late-arriving and re-sent records."""

from pyspark.sql import DataFrame

from hearthline.frames import (
    aggregate,
    filter_not_null,
    stack,
    union_with_label,
    explode_variants,
    with_columns,
)
from hearthline.market.tables import add_absorption_rate
from hearthline.operators.cleaning import IS_RESIDENTIAL, replace_nan_with_null
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.operators.versions import get_latest_versions
from hearthline.plans.incremental import KEY_RANGE_PARTITION_SQL, MONTH_PARTITION_SQL
from hearthline.plans.workspace import Workspace
from hearthline.schema import LISTINGS, SOLD
from hearthline.scratch import materialize
from hearthline.sources.stored import PartitionedTable
from hearthline.sources.tables import clean_records
from hearthline.streaming.runner import (
    run_foreach_batch,
    upsert_streaming_counts,
    clone_session,
    stream_records,
)

ABSORPTION = "absorption"
COUNTY_TRENDS = "county_trends"
OFFICE_TOTALS = "office_totals"

# Keep this low: there are few months, and each state store partition writes a file per batch.
MONTH_STATE_PARTITIONS = 4


def get_monthly_table(workspace: Workspace, name: str) -> PartitionedTable:
    """Return the ``ABSORPTION`` or ``COUNTY_TRENDS`` table, partitioned by month."""
    return workspace.partitioned(name, MONTH_PARTITION_SQL)


def track_absorption(
    workspace: Workspace, listings_inbox: str, sales_inbox: str
) -> None:
    """Update the ``ABSORPTION`` table. The streams are unioned before aggregation, so either may lag the other."""
    inboxes = {LISTINGS: listings_inbox, SOLD: sales_inbox}
    session = clone_session(workspace.spark, MONTH_STATE_PARTITIONS)
    month_streams = {
        dataset.name: clean_records(stream_records(session, inbox), dataset).select(
            "year_month"
        )
        for dataset, inbox in inboxes.items()
    }
    counts_df = aggregate(
        union_with_label("dataset", month_streams),
        ["year_month"],
        new_listings=f"count_if(dataset = '{LISTINGS.name}')",
        sales_count=f"count_if(dataset = '{SOLD.name}')",
    )
    upsert_streaming_counts(
        workspace,
        ABSORPTION,
        add_absorption_rate(counts_df),
        "year_month",
        get_monthly_table(workspace, ABSORPTION),
    )


def track_county_trends(workspace: Workspace, inbox: str) -> None:
    """Update the ``COUNTY_TRENDS`` table with monthly sales, volume, exact median price and mean days on market.

    A median cannot be updated from a running total, so counts per price are stored for every month. Each batch
    is merged into the counts of the affected months, and only those partitions are recomputed.
    """
    group_keys = ["county_or_parish", "year_month"]
    measures = {
        "sales_count": "sum(sales)",
        "sales_volume": "sum(sales * close_price)",
        "median_close_price": median("close_price"),
        "mean_dom": "sum(days) / sum(sales)",
    }
    price_counts_table = workspace.partitioned("price_counts", MONTH_PARTITION_SQL)

    def upsert_batch(sales_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(
            aggregate(
                sales_df,
                [*group_keys, "close_price"],
                sales="count(*)",
                days="sum(days_on_market)",
            )
        )
        affected_partitions = price_counts_table.parts_of(batch_counts_df)
        if price_counts_table.version() <= batch_id:
            combined_df = price_counts_table.with_stored(
                batch_counts_df, affected_partitions
            )
            price_counts_table.write(
                aggregate(
                    combined_df,
                    [*group_keys, "close_price"],
                    sales="sum(sales)",
                    days="sum(days)",
                )
            )
        get_monthly_table(workspace, COUNTY_TRENDS).write(
            summarize(
                price_counts_table.read(affected_partitions),
                group_keys,
                measures,
                weight="sales",
            )
        )

    valid_df = filter_not_null(
        clean_records(stream_records(workspace.spark, inbox), SOLD), "county_or_parish"
    )
    run_foreach_batch(
        workspace,
        COUNTY_TRENDS,
        valid_df.select(*group_keys, "close_price", "days_on_market"),
        upsert_batch,
    )


def track_office_totals(workspace: Workspace, inbox: str) -> None:
    """Update the ``OFFICE_TOTALS`` stage, counting only the most recently loaded version of each sale.

    For each key in a batch, the previously counted version is retracted and the latest version is
    added. Volumes are stored as decimals so that retractions introduce no floating-point error.
    """
    totals_table = workspace.stage(OFFICE_TOTALS)
    versions_table = workspace.partitioned("sale_versions", KEY_RANGE_PARTITION_SQL)
    version_columns = ["row_id", "office", "price"]

    def apply_changes(sales_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(get_latest_versions(sales_df, version_columns))
        combined_df = versions_table.with_stored(
            with_columns(latest_df, is_new="true"), versions_table.parts_of(latest_df)
        )
        # Write the totals first: retractions need the stored versions before they are overwritten.
        if totals_table.version() <= batch_id:
            affected_df = combined_df.join(
                broadcast_if_small(latest_df), "listing_key", "left_semi"
            )
            input_dfs = [
                _build_changelog(affected_df),
                *([totals_table.read()] if totals_table.exists() else []),
            ]
            sum_exprs = {
                name: f"sum({name})" for name in ("units_sold", "sales_volume")
            }
            totals_table.write(
                aggregate(stack(input_dfs), ["list_office_name"], **sum_exprs).filter(
                    "units_sold > 0"
                )
            )
        versions_table.write(get_latest_versions(combined_df, version_columns))

    is_valid_sale = f"{IS_RESIDENTIAL} AND close_price > 0"
    stream_df = replace_nan_with_null(
        stream_records(workspace.spark, inbox)
    ).selectExpr(
        "listing_key",
        "row_id",
        f"if({is_valid_sale}, list_office_name, NULL) AS office",
        f"CAST(if({is_valid_sale}, close_price, NULL) AS decimal(38, 10)) AS price",
    )
    run_foreach_batch(workspace, OFFICE_TOTALS, stream_df, apply_changes)


def _build_changelog(versions_df: DataFrame) -> DataFrame:
    """For each key, emit a retraction of the previously counted version and an addition of the latest one."""
    changes_df = aggregate(
        versions_df,
        ["listing_key"],
        old="max_by(struct(office, price), row_id) FILTER (WHERE is_new IS NULL)",
        new="max_by(struct(office, price), row_id)",
    )
    delta_exprs = [
        {
            "list_office_name": f"{version}.office",
            "units_sold": f"{sign}1L",
            "sales_volume": f"{sign}{version}.price",
        }
        for version, sign in (("old", "-"), ("new", "+"))
    ]
    return filter_not_null(
        explode_variants(changes_df, [], delta_exprs), "list_office_name"
    )
