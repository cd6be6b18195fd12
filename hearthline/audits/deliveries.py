"""Delivery audits: pre-load file profiling, late-arriving records and duplicate keys."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.functions.dates import extract_delivery_month, month_index
from hearthline.functions.parsing import is_integer, is_number
from hearthline.operators.cleaning import (
    IS_RESIDENTIAL,
    parse_columns,
    replace_nan_with_null,
)
from hearthline.operators.joins import outer_join_aggregates, broadcast_if_small
from hearthline.schema import DATE_COLUMNS, LINEAGE_COLUMNS, NUMBER_COLUMNS
from hearthline.scratch import materialize
from hearthline.sources.delivery import MONTHLY_FEED, FeedConfig
from hearthline.sources.extracts import ExtractFiles


def count_records_per_file(
    lines: DataFrame, feed: FeedConfig = MONTHLY_FEED
) -> DataFrame:
    """Run ``build_file_report`` on a delivery stored as a table of raw lines."""
    extracts = ExtractFiles(feed.selected(lines))
    record_counts = aggregate(
        extracts.known_records("property_type"),
        ["file_name"],
        record_count="count(*)",
        residential_count=f"count_if({IS_RESIDENTIAL})",
    )
    column_counts = extracts.headers.selectExpr(
        "file_name", "size(names) AS column_count"
    )
    return build_file_report(
        feed.classify(lines.select("file_name").distinct()),
        column_counts,
        record_counts,
    )


def build_file_report(files: DataFrame, *counts: DataFrame) -> DataFrame:
    """Join per-file counts onto the classified files. Counts are null for files that were not selected."""
    report = outer_join_aggregates(["file_name"], files, *counts)
    count_cols = [name for name in report.columns if name not in files.columns]
    return with_columns(
        report,
        **{
            name: f"if(status = 'selected', coalesce({name}, 0), NULL)"
            for name in count_cols
        },
    )


def summarize_by_dataset(files: DataFrame) -> DataFrame:
    """Aggregate a file report by dataset: file counts, and record counts before and after the residential filter."""
    return aggregate(
        filter_not_null(files, "dataset"),
        ["dataset"],
        selected_files="count_if(status = 'selected')",
        skipped_files="count_if(status = 'skipped')",
        record_count="coalesce(sum(record_count), 0)",
        residential_count="coalesce(sum(residential_count), 0)",
    )


def profile_headers(lines: DataFrame, feed: FeedConfig = MONTHLY_FEED) -> DataFrame:
    """For each dataset and column name, count the files that contain the column and infer its type.

    Values are pre-aggregated by file and position, so only the counts are joined to the headers.
    """
    extracts = ExtractFiles(feed.selected(lines))
    count_exprs = {
        "value_count": "count(*)",
        "integer_count": f"count_if({is_integer('value')})",
        "number_count": f"count_if({is_number('value')})",
    }
    files = feed.classify(extracts.headers)
    file_columns = files.selectExpr(
        "dataset", "file_name", "names", "explode(array_distinct(names)) AS column_name"
    )
    file_columns = with_columns(
        file_columns, position="int(array_position(names, column_name))"
    )
    join_keys = ["file_name", "position"]
    column_stats = aggregate(
        file_columns.join(
            aggregate(extracts.fields(), join_keys, **count_exprs), join_keys, "left"
        ),
        ["dataset", "column_name"],
        files_with="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    return column_stats.join(
        aggregate(files, ["dataset"], all_files="count(*)"), "dataset"
    ).selectExpr(
        "dataset",
        "column_name",
        "files_with",
        "all_files - files_with AS files_without",
        *count_exprs,
        """CASE value_count WHEN 0 THEN 'empty' WHEN integer_count THEN 'integer'
            WHEN number_count THEN 'double' ELSE 'string' END AS inferred_type""",
    )


def parse_with_error_counts(records: DataFrame) -> DataFrame:
    """Parse numeric and date columns, counting each record's parse failures in ``bad_values``."""
    columns_to_parse = [
        name for name in records.columns if name in NUMBER_COLUMNS + DATE_COLUMNS
    ]
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns_to_parse)
    parsed = parse_columns(with_columns(records, bad_values=non_null_count))
    return with_columns(parsed, bad_values=f"bad_values - ({non_null_count})")


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return listing keys with more than one row. A ``version_count`` of 1 means all rows have the same content.

    Duplicate keys are found from the key column alone. Only their rows are compared, using a SHA-256
    digest of the content to avoid shuffling long remarks.
    """
    keyed = filter_not_null(records, "listing_key")
    dup_keys = (
        aggregate(keyed, ["listing_key"], rows="count(*)")
        .filter("rows > 1")
        .select("listing_key")
    )
    dup_rows = replace_nan_with_null(keyed).join(
        broadcast_if_small(materialize(dup_keys)), "listing_key", "left_semi"
    )
    # Adding zero normalizes -0.0 to 0.0 so that both serialize identically.
    content_sql = ", ".join(
        f"`{name}` + 0" if data_type == "double" else f"`{name}`"
        for name, data_type in records.dtypes
        if name not in LINEAGE_COLUMNS
    )
    return aggregate(
        with_columns(
            dup_rows, digest=f"unhex(sha2(to_json(struct({content_sql})), 256))"
        ),
        ["listing_key"],
        row_count="count(*)",
        file_count="count(DISTINCT source_file)",
        version_count="count(DISTINCT digest)",
        first_file="min_by(source_file, row_id)",
        last_file="max_by(source_file, row_id)",
    )


def compute_reporting_lag(records: DataFrame) -> DataFrame:
    """Count each month's records by reporting lag in months, with the cumulative share reported.

    This shows how much recent months' figures may still change. Records dated after their delivery
    count as on time.
    """
    file_counts = aggregate(records, ["year_month", "source_file"], rows="count(*)")
    lag = f"{month_index(extract_delivery_month('source_file'))} - {month_index('year_month')}"
    lags = filter_not_null(
        with_columns(file_counts, lag_months=f"if({lag} < 0, 0, {lag})"), "lag_months"
    )
    by_month = "PARTITION BY year_month"
    return with_columns(
        aggregate(lags, ["year_month", "lag_months"], row_count="sum(rows)"),
        reported_share=f"sum(row_count) OVER ({by_month} ORDER BY lag_months) / sum(row_count) OVER ({by_month})",
    )
