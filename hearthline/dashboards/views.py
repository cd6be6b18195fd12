"""Month, postal code, agent and office views of both dashboards for one slice of the market."""

from pyspark.sql import DataFrame

from hearthline.competition.rankings import (
    AGENT_KEYS,
    PERFORMANCE_INPUT_COLUMNS,
    get_top_parties,
    explode_by_party,
)
from hearthline.frames import aggregate, stack, explode_variants
from hearthline.functions.arithmetic import exact_sum
from hearthline.operators.joins import outer_join_aggregates, join_groups_null_safe
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

VIEWS = (
    "months",
    "postal_codes",
    "agents_by_volume",
    "agents_by_units",
    "offices_by_volume",
    "offices_by_units",
)
SALE_COLUMNS = ("year_month", "postal_code", *AGENT_KEYS, *PERFORMANCE_INPUT_COLUMNS)

_ROW_KEYS = ["view_name", "label", "email", "rank_no"]
_MEASURE_INPUT_COLUMNS = [
    "close_price",
    "days_on_market",
    "close_to_original_list_ratio",
]
_MEASURES = {
    "closed_sales": "count(*)",
    "sales_volume": exact_sum("close_price", 2),
    "median_close_price": median("close_price"),
    "mean_dom": "avg(days_on_market)",
    "mean_close_to_orig": "avg(close_to_original_list_ratio)",
}


def build_dashboard_views(
    sales: DataFrame, listings: DataFrame, limit: int = 100
) -> DataFrame:
    """Build the rows of all ``VIEWS`` in shared passes, computing the same measures over each row's sales."""
    top_parties = get_top_parties(sales, [], limit).selectExpr(
        "kind",
        "party_name",
        "email",
        "rank_no",
        "kind || 's_by_' || rank_by AS view_name",
    )
    top_party_sales = join_groups_null_safe(
        explode_by_party(sales, _MEASURE_INPUT_COLUMNS),
        materialize(top_parties),
        ["kind", "party_name", "email"],
    )
    view_variants = [
        {"view_name": "'months'", "label": "year_month"},
        {"view_name": "'postal_codes'", "label": "postal_code"},
    ]
    month_and_zip_sales = explode_variants(
        sales, _MEASURE_INPUT_COLUMNS, view_variants
    ).filter("label IS NOT NULL OR view_name = 'months'")
    sales_summary = summarize(
        stack(
            [
                top_party_sales.withColumnRenamed("party_name", "label"),
                month_and_zip_sales,
            ]
        ),
        _ROW_KEYS,
        _MEASURES,
    )
    listing_months = listings.selectExpr(
        "'months' AS view_name", "year_month AS label", "listing_key"
    )
    listing_counts = aggregate(
        listing_months, ["view_name", "label"], new_listings="count(listing_key)"
    )
    return outer_join_aggregates(
        _ROW_KEYS,
        sales_summary,
        listing_counts,
        zero_filled=["new_listings", "closed_sales", "sales_volume"],
    ).selectExpr(
        *_ROW_KEYS,
        "if(view_name = 'months', new_listings, NULL) AS new_listings",
        *_MEASURES
    )
