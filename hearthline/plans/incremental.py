"""Incremental loads that merge a new delivery into stored tables without recomputing their history."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, stack, with_columns
from hearthline.functions.dates import extract_delivery_month, month_index
from hearthline.functions.literals import is_in
from hearthline.operators.cleaning import parse_columns, replace_nan_with_null
from hearthline.operators.features import add_year_month
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.operators.versions import get_latest_versions
from hearthline.plans.workspace import Workspace
from hearthline.schema import Dataset
from hearthline.scratch import materialize_with_metric, releasing_intermediates
from hearthline.sources.stored import PartitionedTable

# Listing keys increase over time, so a delivery affects few key ranges. The modulo caps the partition count for sparse keys.
KEYS_PER_RANGE = 250_000
NUM_KEY_RANGES = 8192
KEY_RANGE_PARTITION_SQL = f"pmod(listing_key div {KEYS_PER_RANGE}, {NUM_KEY_RANGES})"
MONTH_PARTITION_SQL = f"coalesce({month_index('year_month')}, -1)"

_MONTH_KEYS = ["year_month"]


def write_partitioned_by_month(
    workspace: Workspace, dataset: Dataset, residential: DataFrame
) -> DataFrame:
    """Write parsed records partitioned by month, so one month can be read without scanning the others."""
    parsed = add_year_month(parse_columns(residential), dataset)
    return workspace.stage("by_month", dataset).write(parsed, partition_by=_MONTH_KEYS)


def describe_months(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each month's counts of rows, source files and late-arriving rows, and its first and last event dates."""
    file_stats = aggregate(
        records,
        ["year_month", "source_file"],
        rows="count(*)",
        first_event=f"min({dataset.event_date})",
        last_event=f"max({dataset.event_date})",
    )
    return aggregate(
        file_stats,
        _MONTH_KEYS,
        row_count="sum(rows)",
        source_files="count(*)",
        late_rows=f"sum(if({extract_delivery_month('source_file')} > year_month, rows, 0))",
        first_event="min(first_event)",
        last_event="max(last_event)",
    )


@releasing_intermediates()
def merge_sales(workspace: Workspace, sales: DataFrame, delivery_no: int) -> DataFrame:
    """Add a delivery of clean sales to the stored history and recompute only the affected months.

    A late-arriving record updates the month in which it closed. Resending a delivery with the same number
    replaces the earlier one, including in months where only the earlier one had sales. Returns the full
    monthly table, with columns showing this delivery's effect on each month.
    """
    history = workspace.batches("delivered_sales", sales.schema)
    monthly_table = workspace.partitioned("monthly_sales", MONTH_PARTITION_SQL)
    affected_dfs = [history.write(sales, delivery_no, partition_by=_MONTH_KEYS)]
    if monthly_table.exists():
        affected_dfs.append(
            monthly_table.read().filter(f"array_contains(deliveries, {delivery_no}L)")
        )
    partition_by_month = dict(
        stack(affected_dfs)
        .selectExpr("year_month", monthly_table.part)
        .distinct()
        .collect()
    )
    measures = {
        "sales_count": "count(*)",
        "added_sales": f"count_if(batch_no = {delivery_no})",
        "total_close_price": "sum(close_price)",
        "median_close_price": median("close_price"),
        "median_dom": median("days_on_market"),
        "rebuilt_for": f"{delivery_no}L",
        "deliveries": "collect_set(batch_no)",
    }
    affected_sales = history.read().filter(is_in("year_month", partition_by_month))
    monthly_table.write(
        summarize(affected_sales, _MONTH_KEYS, measures),
        set(partition_by_month.values()),
    )
    is_rebuilt = f"rebuilt_for = {delivery_no}"
    result = with_columns(
        monthly_table.read(),
        added_sales=f"if({is_rebuilt}, added_sales, 0)",
        rebuilt=is_rebuilt,
    )
    return result.drop("rebuilt_for", "deliveries")


def current_listings(workspace: Workspace) -> PartitionedTable:
    """Return the table maintained by ``merge_listings``."""
    return workspace.partitioned("current_listings", KEY_RANGE_PARTITION_SQL)


@releasing_intermediates()
def merge_listings(workspace: Workspace, batch: DataFrame) -> None:
    """Upsert complete listing files into the current listings table, rewriting only the affected key ranges.

    Previously merged files are skipped, and rows with a null key go to 'quarantined_listings'. The merged
    file log and the quarantined rows are written first, under the table's next version number, and take
    effect only once that version is committed. An interrupted merge therefore leaves the previous table
    unchanged, and any batch can be merged next.
    """
    current_table = current_listings(workspace)
    next_version = current_table.version() + 1
    merged_files = workspace.batches("merged_files", "source_file string")
    unmerged_files = (
        batch.select("source_file")
        .distinct()
        .join(merged_files.read(before=next_version), "source_file", "left_anti")
    )
    new_files, file_count = materialize_with_metric(unmerged_files, "count(*)")
    if not file_count and current_table.exists():
        return

    new_records = replace_nan_with_null(batch).join(
        broadcast_if_small(new_files), "source_file", "left_semi"
    )
    merged_files.write(new_files, next_version)
    workspace.batches("quarantined_listings", batch.schema).write(
        new_records.filter("listing_key IS NULL"), next_version
    )
    valid_records = filter_not_null(new_records, "listing_key")
    updates = with_columns(
        valid_records,
        first_row_id="row_id",
        first_source_file="source_file",
        deliveries="1L",
    )
    current_table.write(
        _merge_versions(
            current_table.with_stored(updates, current_table.parts_of(valid_records))
        )
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Return each key's latest row with its aggregated history. Merging incrementally or all at once is equivalent."""
    history_aggs = {
        "first_row_id": "min(first_row_id)",
        "first_source_file": "min_by(first_source_file, first_row_id)",
        "deliveries": "sum(deliveries)",
    }
    data_columns = [
        name for name in versions.columns if name not in ("listing_key", *history_aggs)
    ]
    return get_latest_versions(versions, data_columns, **history_aggs)
