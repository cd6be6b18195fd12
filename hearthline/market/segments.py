"""Sales summaries across five dimensions, using the same measures so that segments can be compared directly."""

import logging

from pyspark.sql import DataFrame

from hearthline.frames import (
    aggregate,
    existing_columns,
    filter_not_null,
    explode_variants,
)
from hearthline.functions.literals import literal, is_in
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import top_n_per_group, sort_descending
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

log = logging.getLogger(__name__)

# Full segments report every value. Ranked segments have high cardinality and report only the top values by sales count.
FULL_SEGMENTS = ("county_or_parish", "property_sub_type")
RANKED_SEGMENTS = ("list_office_name", "mls_area_major", "buyer_office_name")
SEGMENTS = FULL_SEGMENTS + RANKED_SEGMENTS

_SEGMENT_KEYS = ["segment", "segment_value"]
_MEDIAN_MEASURES = {
    "median_close_price": "close_price",
    "median_dom": "days_on_market",
    "median_price_per_sqft": "price_per_sqft",
    "median_close_to_orig": "close_to_original_list_ratio",
    "median_list_to_close": "list_to_close_ratio",
}


def segment_summaries(sales: DataFrame, limit: int = 50) -> DataFrame:
    """Return one summary row per segment and value. All segments share the same scans; missing columns are skipped."""
    segments = existing_columns(sales, SEGMENTS)
    for column in SEGMENTS:
        if column not in segments:
            log.warning("%s is absent, so its segment is skipped", column)
    variants = [
        {"segment": literal(column), "segment_value": column} for column in segments
    ]
    unpivoted = filter_not_null(
        explode_variants(sales, list(_MEDIAN_MEASURES.values()), variants),
        "segment_value",
    )

    sales_counts = aggregate(unpivoted, _SEGMENT_KEYS, sales="count(*)")
    is_full_segment = is_in("segment", FULL_SEGMENTS)
    top_values = top_n_per_group(
        sales_counts.filter(f"NOT {is_full_segment}"),
        ["segment"],
        ["sales DESC", "segment_value"],
        limit,
    )
    reported_sales = unpivoted.join(
        broadcast_if_small(materialize(top_values)), _SEGMENT_KEYS, "left"
    ).filter(f"{is_full_segment} OR rank_no IS NOT NULL")
    medians = {name: median(column, 2) for name, column in _MEDIAN_MEASURES.items()}
    return summarize(
        reported_sales, _SEGMENT_KEYS, {"sales_count": "count(*)", **medians}
    )


def select_segment(summaries: DataFrame, column: str) -> DataFrame:
    """Extract one segment from ``segment_summaries``, sorted by descending sales count."""
    table = summaries.filter(f"segment = {literal(column)}").drop("segment")
    return sort_descending(
        table.withColumnRenamed("segment_value", column), "sales_count", [column]
    )
