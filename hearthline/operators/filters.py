"""Dashboard filters. Medians cannot be re-aggregated, so filters are applied before aggregation."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from hearthline.frames import filter_not_null
from hearthline.functions.literals import is_in
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize

# Maps each filter list to the column it restricts, ordered from most to least selective.
FILTER_COLUMNS = {
    "postal_codes": "postal_code",
    "cities": "city",
    "counties": "county_or_parish",
    "year_months": "year_month",
    "sub_types": "property_sub_type",
}


def apply_market_filter(
    records: DataFrame, **criteria: Collection[str] | None
) -> DataFrame:
    """Apply one filter, such as ``cities=["Fresno"]``. Missing or empty lists are ignored."""
    unknown_keys = sorted(set(criteria) - set(FILTER_COLUMNS))
    if unknown_keys:
        raise ValueError(
            f"unknown filter lists {unknown_keys}; choose from {list(FILTER_COLUMNS)}"
        )
    for name, values in criteria.items():
        if values:
            records = records.filter(
                is_in(
                    FILTER_COLUMNS[name],
                    (value for value in values if value is not None),
                )
            )
    return records


def index_filters(filters_df: DataFrame) -> DataFrame:
    """Build and materialize an index of saved filters, keyed by each distinct value of their most selective list.

    A filter with no criteria is indexed under a catch-all key that every record looks up.
    """
    lists_expr = f"array({', '.join(FILTER_COLUMNS)}, array(''))"
    entries_df = filters_df.selectExpr(
        "filter_id",
        *FILTER_COLUMNS,
        f"int(array_position(transform({lists_expr}, chosen -> size(chosen) > 0), true)) - 1 AS list_no",
    ).selectExpr("*", f"explode(array_distinct({lists_expr}[list_no])) AS value")
    non_null_df = filter_not_null(entries_df, "value")
    return materialize(
        non_null_df.selectExpr(
            "xxhash64(list_no, value) AS _entry", "filter_id", *FILTER_COLUMNS
        )
    )


def match_filters(records: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return one row per record and matching saved filter, with its ``filter_id``.

    Each record needs six hash lookups regardless of the number of filters, and the full predicate is
    evaluated only for the candidate filters those lookups return.
    """
    key_exprs = (
        f"xxhash64({list_index}, {value})"
        for list_index, value in enumerate([*FILTER_COLUMNS.values(), "''"])
    )
    keyed_df = records.selectExpr(
        "*", f"explode(array({', '.join(key_exprs)})) AS _entry"
    )
    predicate = " AND ".join(
        f"({name} IS NULL OR size({name}) = 0 OR array_contains({name}, {column}))"
        for name, column in FILTER_COLUMNS.items()
    )
    return (
        keyed_df.join(broadcast_if_small(index_df), "_entry")
        .filter(predicate)
        .drop("_entry", *FILTER_COLUMNS)
    )
