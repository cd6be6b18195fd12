"""Public heat map aggregates, with small-cell suppression to avoid disclosing individual sales."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, with_columns
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize, release

MIN_HOMES = 5

# Level 1 groups by all of these keys; each subsequent level drops the last remaining key.
PUBLIC_KEYS = ("year_month", "county_or_parish", "postal_code")

_MEDIAN_COLUMNS = {
    "median_close_price": "close_price",
    "median_price_per_sqft": "price_per_sqft",
    "median_dom": "days_on_market",
}


def assign_cells(sales: DataFrame, min_homes: int = MIN_HOMES) -> DataFrame:
    """Return materialized sales with ``cell_level``, the first level whose cell has enough distinct homes.

    Each level considers only sales not assigned at an earlier level. Sales that never qualify have a null level.
    """
    projected = sales.select("listing_key", *PUBLIC_KEYS, *_MEDIAN_COLUMNS.values())
    assigned = with_columns(projected, cell_level="int(NULL)")
    lookups = []
    for level in range(1, len(PUBLIC_KEYS) + 1):
        keys = list(PUBLIC_KEYS[: len(PUBLIC_KEYS) + 1 - level])
        unassigned = filter_not_null(assigned.filter("cell_level IS NULL"), *keys)
        home_counts = aggregate(unassigned, keys, homes="count(DISTINCT listing_key)")
        lookups.append(materialize(home_counts.filter(f"homes >= {min_homes}")))
        joined = assigned.join(broadcast_if_small(lookups[-1]), keys, "left")
        assigned = with_columns(
            joined, cell_level=f"coalesce(cell_level, nvl2(homes, {level}, NULL))"
        ).drop("homes")
    if (
        aggregate(
            assigned.filter("cell_level IS NULL"),
            [],
            homes="count(DISTINCT listing_key)",
        ).first()[0]
        >= min_homes
    ):
        assigned = with_columns(
            assigned, cell_level=f"coalesce(cell_level, {len(PUBLIC_KEYS) + 1})"
        )
    materialized = materialize(assigned.drop("listing_key"))
    release(*lookups)
    return materialized


def summarize_cells(assigned: DataFrame) -> DataFrame:
    """Aggregate to one row per published cell. Keys rolled up at the cell's level are null."""
    masked_keys = {
        key: f"if(cell_level <= {len(PUBLIC_KEYS) - index}, {key}, NULL)"
        for index, key in enumerate(PUBLIC_KEYS)
    }
    measures = {
        "homes_sold": "count(*)",
        **{name: median(column) for name, column in _MEDIAN_COLUMNS.items()},
    }
    published = with_columns(filter_not_null(assigned, "cell_level"), **masked_keys)
    return summarize(published, ["cell_level", *PUBLIC_KEYS], measures)
