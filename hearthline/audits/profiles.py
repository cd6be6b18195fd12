"""Column profiling. Each profile computes all of its columns in the same passes over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, existing_columns, with_columns
from hearthline.functions.arithmetic import coalesce_false, percent
from hearthline.functions.literals import literal
from hearthline.operators.cleaning import (
    IS_RESIDENTIAL,
    SPARSE_THRESHOLD_PERCENT,
    replace_nan_with_null,
)
from hearthline.operators.quantiles import Quantile, median
from hearthline.operators.summaries import summarize_columns
from hearthline.schema import LINEAGE_COLUMNS, SOLD, Dataset

PRICING_COLUMNS = ("list_price", "original_list_price", "living_area", "days_on_market")
BUILDING_COLUMNS = (
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "year_built",
)


def get_pricing_columns(dataset: Dataset) -> tuple[str, ...]:
    """Return the numeric columns used by the market metrics. Only sales have a close price."""
    return ("close_price", *PRICING_COLUMNS) if dataset == SOLD else PRICING_COLUMNS


def profile_table(records: DataFrame) -> DataFrame:
    """Return each column's position and data type, along with the table's row and column counts."""
    metrics = {
        name: {
            "position": str(position),
            "data_type": literal(data_type),
            "row_count": "count(*)",
        }
        for position, (name, data_type) in enumerate(records.dtypes, start=1)
    }
    return with_columns(
        summarize_columns(records, "column_name", metrics),
        column_count=str(len(metrics)),
    )


def value_counts(records: DataFrame, column: str) -> DataFrame:
    """Return the row count and share of each distinct value in a column, including null."""
    counts = aggregate(records, [column], row_count="count(*)")
    total = aggregate(counts, [], total="sum(row_count)").scalar()
    return counts.withColumn("share", counts["row_count"] / total)


def profile_property_types(records: DataFrame) -> DataFrame:
    """Count rows per property type and flag the types that pass the residential filter."""
    return with_columns(
        value_counts(records, "property_type"), kept=coalesce_false(IS_RESIDENTIAL)
    )


def missing_values(
    records: DataFrame, threshold_percent: float = SPARSE_THRESHOLD_PERCENT
) -> DataFrame:
    """Count missing values per column. Returns no rows for an empty table.

    ``reported_sparse`` uses the rounded percentage and ``dropped`` uses the exact share, so a column at
    90.004% is dropped even though it is reported as 90.0.
    """
    metrics = {
        name: {"missing_count": f"count_if(`{name}` IS NULL)", "row_count": "count(*)"}
        for name in records.columns
        if name not in LINEAGE_COLUMNS
    }
    rounded_percent = percent("missing_count", "row_count", 2)
    counts = summarize_columns(
        replace_nan_with_null(records), "column_name", metrics
    ).filter("row_count > 0")
    return counts.selectExpr(
        "column_name",
        "missing_count",
        f"{rounded_percent} AS missing_percent",
        f"{rounded_percent} > {threshold_percent} AS reported_sparse",
        f"missing_count * 100 > {threshold_percent} * row_count AS dropped",
    )


def numeric_summary(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, exact quartiles and mean of ``columns``, skipping any that don't exist."""
    metrics = {
        name: {
            "value_count": f"count({name})",
            "min_value": f"min({name})",
            "p25": Quantile(name, 0.25),
            "median_value": median(name),
            "mean_value": f"avg({name})",
            "p75": Quantile(name, 0.75),
            "max_value": f"max({name})",
        }
        for name in existing_columns(records, columns)
    }
    return summarize_columns(records, "column_name", metrics)


def summarize_key_metrics(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Run ``numeric_summary`` on a dataset's prices, sizes, room counts, year built and days on market."""
    return numeric_summary(records, get_pricing_columns(dataset) + BUILDING_COLUMNS)
