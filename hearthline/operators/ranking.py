"""Sorting and top-N helpers. Ties are always broken by key, so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from hearthline.frames import aggregate, with_columns
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize


def by_month(df: DataFrame, *leading_keys: str) -> DataFrame:
    """Sort by ``leading_keys`` and then by month, with null months last."""
    return df.orderBy(*leading_keys, asc_nulls_last("year_month"))


def sort_descending(
    df: DataFrame, measure: str, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort by ``measure`` in descending order. If ``limit`` is set, each task keeps only that many rows."""
    sorted_df = df.orderBy(desc(measure), *keys)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by the SQL sort expressions ``order_by``, with a 1-based ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a skewed group is never sent whole to one
    task. The sort is fastest when the highest-cardinality column comes first in ``group_keys``.
    """
    window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(order_by)}"
    return with_columns(df, rank_no=f"row_number() OVER ({window})").filter(
        f"rank_no <= {limit}"
    )


def add_running_total(df: DataFrame, order_by: Sequence[str], value: str) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over all preceding rows. ``order_by`` must be unique per row.

    Rows are range-partitioned and summed in parallel; only the per-partition totals go through a single task.
    """
    partitioned = materialize(
        with_columns(df.repartitionByRange(*order_by), _range="spark_partition_id()")
    )
    offsets = aggregate(partitioned, ["_range"], total=f"sum({value})").selectExpr(
        "_range", "sum(total) OVER (ORDER BY _range) - total AS _offset"
    )
    running_sum = (
        f"sum({value}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)})"
    )
    joined = partitioned.join(broadcast_if_small(materialize(offsets)), "_range")
    return with_columns(
        joined, total_before=f"_offset + {running_sum} - ({value})"
    ).drop("_range", "_offset")


def load_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort records in load order, whether read from a table or directly from files."""
    return ["row_id"] if "row_id" in records.columns else ["source_file", "record_no"]
