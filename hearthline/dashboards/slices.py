"""Dashboard measures precomputed for every saved filter or every combination of single-value filters."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null
from hearthline.functions.arithmetic import safe_divide
from hearthline.operators.filters import match_filters
from hearthline.operators.joins import outer_join_aggregates
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

# Maps each cube dimension to its bit in ``slice_mask``.
CUBE_BITS = {"county_or_parish": 8, "city": 4, "postal_code": 2, "property_sub_type": 1}

_MEAN_COLUMNS = {
    "mean_dom": "days_on_market",
    "mean_close_to_orig": "close_to_original_list_ratio",
}


def compute_filtered_trends(
    sales: DataFrame, listings: DataFrame, filter_index: DataFrame
) -> DataFrame:
    """Compute the market dashboard's five monthly series for each saved filter."""
    keys = ["filter_id", "year_month"]
    measures = {
        "median_close_price": median("close_price"),
        **{name: f"avg({column})" for name, column in _MEAN_COLUMNS.items()},
    }
    sales_summary = summarize(
        match_filters(sales, filter_index),
        keys,
        {"closed_sales": "count(*)", **measures},
    )
    listing_counts = aggregate(
        match_filters(listings, filter_index), keys, new_listings="count(listing_key)"
    )
    count_columns = ["closed_sales", "new_listings"]
    return outer_join_aggregates(
        keys, sales_summary, listing_counts, zero_filled=count_columns
    ).select(*keys, *count_columns, *measures)


def heat_map(sales: DataFrame, *slice_keys: str) -> DataFrame:
    """Aggregate homes sold and median close price by ``slice_keys`` and postal code."""
    measures = {"homes_sold": "count(*)", "median_close_price": median("close_price")}
    return summarize(
        filter_not_null(sales, "postal_code"), [*slice_keys, "postal_code"], measures
    )


def cube(sales: DataFrame) -> DataFrame:
    """Compute monthly sales measures for all 16 grouping sets of the four dimensions.

    Sales are pre-aggregated by month, dimensions and price before being exploded into grouping sets. Rolled-up
    dimensions are null in the output. A sale with a null dimension is excluded from the sets that group by it.
    """
    partial_measures = {"sales": "count(*)"}
    for name, column in _MEAN_COLUMNS.items():
        partial_measures |= {
            f"{name}_sum": f"sum({column})",
            f"{name}_count": f"count({column})",
        }
    pre_aggregated = materialize(
        aggregate(sales, ["year_month", *CUBE_BITS, "close_price"], **partial_measures)
    )

    num_grouping_sets = 2 ** len(CUBE_BITS)
    null_mask = " + ".join(
        f"if({column} IS NULL, {bit}, 0)" for column, bit in CUBE_BITS.items()
    )
    slices = (
        pre_aggregated.selectExpr(
            "*", f"explode(sequence(0, {num_grouping_sets - 1})) AS slice_mask"
        )
        .filter(f"slice_mask & ({null_mask}) = 0")
        .selectExpr(
            f"* EXCEPT ({', '.join(CUBE_BITS)})",
            *(
                f"if(slice_mask & {bit} = 0, NULL, {column}) AS {column}"
                for column, bit in CUBE_BITS.items()
            ),
        )
    )
    measures = {
        "closed_sales": "sum(sales)",
        "median_close_price": median("close_price"),
        **{
            name: safe_divide(f"sum({name}_sum)", f"sum({name}_count)")
            for name in _MEAN_COLUMNS
        },
    }
    return summarize(
        slices, ["slice_mask", "year_month", *CUBE_BITS], measures, weight="sales"
    )
