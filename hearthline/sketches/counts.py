"""Approximate distinct counts and heavy hitters, with memory use independent of cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, filter_not_null
from hearthline.operators.summaries import summarize_columns

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch of this size has a count error well below 0.1% of the row count.
MAX_TRACKED_VALUES = 10_000


def approximate_distinct_counts(
    records: DataFrame, group_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return row counts and approximate distinct counts per group, plus a grand total row with a null group key.

    ``columns`` maps output names to input columns. The total merges the per-group sketches, so the records
    are scanned and sketched only once.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"
        for name, column in columns.items()
    }
    group_sketches = aggregate(
        filter_not_null(records, group_column),
        [group_column],
        row_count="count(*)",
        **sketch_exprs,
    )
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in columns
    )
    return group_sketches.rollup(group_column).agg(
        expr("sum(row_count) AS row_count"), *estimates
    )


def find_heavy_hitters(
    records: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows, with estimated counts.

    Values less than ``tolerance`` below ``min_share`` may also be returned.
    """
    threshold = min_share - tolerance / 2
    top_k = int(1 / (min_share - tolerance)) + 1
    aggs_by_column = {
        column: {
            "total_rows": f"count({column})",
            "top": f"approx_top_k({column}, {top_k}, {MAX_TRACKED_VALUES}) FILTER (WHERE {column} IS NOT NULL)",
        }
        for column in columns
    }
    return (
        summarize_columns(records, "segment", aggs_by_column)
        .selectExpr(
            "segment", "inline(top) AS (segment_value, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {threshold}D * total_rows")
    )
