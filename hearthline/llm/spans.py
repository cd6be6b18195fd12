"""Utilities for merging overlapping position spans."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns


def merge_spans(spans_df: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent half-open [start, stop) intervals into a sorted ``spans`` array per ``key``."""
    window_spec = f"PARTITION BY {key} ORDER BY start, stop"
    previous_max_stop_expr = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = with_columns(
        spans_df.select(key, "start", "stop"),
        opens=f"coalesce(start > {previous_max_stop_expr}, true)",
    )
    numbered_df = with_columns(flagged_df, run=f"count_if(opens) OVER ({window_spec})")
    merged_df = aggregate(
        numbered_df, [key, "run"], start="min(start)", stop="max(stop)"
    )
    return aggregate(
        merged_df, [key], spans="sort_array(collect_list(struct(start, stop)))"
    )


def covered_length_sql(spans_expr: str) -> str:
    """Build a SQL expression for the total length of an array of disjoint spans."""
    return (
        f"aggregate({spans_expr}, 0L, (total, span) -> total + span.stop - span.start)"
    )
