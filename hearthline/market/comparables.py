"""Comparable sales: an exact nearest-neighbour search for each listing's recent sales of the same subtype.

Listings and sales are joined on the cells of a spatiotemporal grid. Four optimizations keep this from
degenerating into a cross join in dense areas:

* Only sparse cells are joined. Dense cells are searched with a k-d tree, split into a number of tasks that
  scales with their listing and sale counts.
* If a cell exceeds the per-tree sales limit, the search first runs with a smaller radius. A listing that
  finds all its comparables there is complete, because no sale outside that radius can be nearer.
* Sales with the same location and day are pruned to the few that could be selected.
* Listings with the same location and day are deduplicated into one search.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, filter_not_null, stack, with_columns
from hearthline.functions.arithmetic import safe_divide
from hearthline.functions.geometry import MEAN_EARTH_RADIUS_METRES, great_circle_metres
from hearthline.market.sale_tree import SaleKDTree
from hearthline.operators.joins import broadcast_if_small, join_groups_null_safe
from hearthline.operators.quality import STATE_BOUNDS, BoundingBox
from hearthline.operators.ranking import top_n_per_group
from hearthline.schema import LISTINGS, SOLD, Dataset
from hearthline.scratch import materialize, materialize_with_metric, release
from hearthline.session import get_shuffle_partitions

_POINT_COLUMNS = ["latitude", "longitude", "day", "property_sub_type"]
_SEARCH_COLUMNS = [*_POINT_COLUMNS, "excluded_key"]
_CANDIDATE_COLUMNS = ["row_id", "unit_price", "latitude", "longitude"]
_TREE_PAIRS_SCHEMA = "search_id bigint, north double, east double, row_id bigint, unit_price double, latitude double, longitude double"
_RADIUS_GROWTH_FACTOR = 3
_MIN_RADIUS_METRES = 0.01


@dataclass(frozen=True)
class ComparableCriteria:
    """Criteria for selecting comparable sales. The last three fields only affect performance, never the result."""

    count: int = 5
    radius_metres: float = 1000.0
    max_age_days: int = 180
    bounds: BoundingBox = STATE_BOUNDS
    crowded_cell: int = 250
    sales_per_tree: int = 250_000
    searches_per_task: int = 10_000


def price_against_comparables(
    listings: DataFrame,
    sales: DataFrame,
    criteria: ComparableCriteria = ComparableCriteria(),
) -> DataFrame:
    """Return each listing's median comparable price per square foot and the ratio of its asking price to it.

    Comparables must have closed before the listing date and exclude the listed home itself. Distance ties are
    broken by load order. Records missing a living area, subtype, date or valid coordinates are excluded.
    """
    candidate_sales = materialize(
        _prune_candidate_sales(
            _select_eligible_records(sales, SOLD, criteria), criteria
        )
    )
    eligible_listings = materialize(
        _add_excluded_key(
            _select_eligible_records(listings, LISTINGS, criteria), candidate_sales
        )
    )
    searches = materialize(
        aggregate(eligible_listings, _SEARCH_COLUMNS, search_id="min(row_id)")
    )
    sorted_prices = "sort_array(collect_list(unit_price))"
    comparable_stats = aggregate(
        _search_within_radius(
            searches, candidate_sales, criteria.radius_metres, criteria
        ),
        ["search_id"],
        found="int(count(*))",
        nearest_sale_row_id="min_by(row_id, rank_no)",
        comparable_price_per_sqft=f"({sorted_prices}[int((count(*) - 1) / 2)] + {sorted_prices}[int(count(*) / 2)]) / 2",
    )
    search_results = materialize(searches.join(comparable_stats, "search_id", "left"))
    release(candidate_sales, searches)
    return join_groups_null_safe(
        eligible_listings, search_results, _SEARCH_COLUMNS
    ).selectExpr(
        "row_id",
        "coalesce(found, 0) AS comparable_count",
        "nearest_sale_row_id",
        "comparable_price_per_sqft",
        f"{safe_divide('unit_price', 'comparable_price_per_sqft')} AS asking_ratio",
    )


def _select_eligible_records(
    records: DataFrame, dataset: Dataset, criteria: ComparableCriteria
) -> DataFrame:
    eligible = filter_not_null(
        records, "living_area", "property_sub_type", dataset.event_date
    ).filter(criteria.bounds.test)
    enriched = with_columns(
        eligible,
        day=f"unix_date(date({dataset.event_date}))",
        unit_price=f"{dataset.price} / living_area",
    )
    return enriched.select("row_id", "listing_key", "unit_price", *_POINT_COLUMNS)


def _prune_candidate_sales(sales: DataFrame, criteria: ComparableCriteria) -> DataFrame:
    """Keep enough sales per location and day that the first ``count`` remain after excluding any one listing key."""
    top_per_key = top_n_per_group(
        sales, [*_POINT_COLUMNS, "listing_key"], ["row_id"], criteria.count
    )
    return top_n_per_group(
        top_per_key, _POINT_COLUMNS, ["row_id"], 2 * criteria.count
    ).drop("rank_no")


def _add_excluded_key(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Set ``excluded_key`` only for listings whose key sold earlier, so that the rest can share searches."""
    first_sales = materialize(aggregate(sales, ["listing_key"], first_sold="min(day)"))
    joined = listings.join(broadcast_if_small(first_sales), "listing_key", "left")
    return joined.selectExpr(
        "row_id",
        "unit_price",
        *_POINT_COLUMNS,
        "if(first_sold < day, listing_key, NULL) AS excluded_key",
    )


class _SearchGrid:
    """A grid over subtype, latitude, longitude and day for one search radius. Cell IDs are a hash of all four."""

    def __init__(self, radius: float, criteria: ComparableCriteria):
        self.radius = radius
        angle = radius / MEAN_EARTH_RADIUS_METRES * 1.001
        min_cos_lat = math.cos(
            math.radians(max(abs(criteria.bounds.south), abs(criteria.bounds.north)))
        )
        lat_delta = math.degrees(angle)
        lon_delta = math.degrees(math.asin(math.sin(angle) / min_cos_lat))
        # Per column, the minimum and maximum of (search value - sale value) for a sale within range.
        self._reach = {
            "latitude": (-lat_delta, lat_delta),
            "longitude": (-lon_delta, lon_delta),
            "day": (0.5, criteria.max_age_days + 0.5),
        }

    def _step(self, column: str, offset: float = 0.0) -> str:
        lower, upper = self._reach[column]
        return f"floor(({column} + {offset}D) / {upper - lower}D)"

    def place(self, searches: DataFrame) -> DataFrame:
        """Assign each search to a single grid ``cell``."""
        cell_indices = ", ".join(self._step(column) for column in self._reach)
        return searches.selectExpr(
            "*", f"xxhash64(property_sub_type, {cell_indices}) AS cell"
        )

    def offer(self, sales: DataFrame) -> DataFrame:
        """Replicate each sale to every ``cell`` (two per axis) whose searches could match it."""
        replicated_sales = sales
        for column, (lower, upper) in self._reach.items():
            index_range = (
                f"sequence({self._step(column, lower)}, {self._step(column, upper)})"
            )
            replicated_sales = replicated_sales.selectExpr(
                "*", f"explode({index_range}) AS {column}_step"
            )
        cell_indices = ", ".join(f"{column}_step" for column in self._reach)
        return replicated_sales.selectExpr(
            *sales.columns, f"xxhash64(property_sub_type, {cell_indices}) AS cell"
        )

    @property
    def in_reach(self) -> str:
        """A cheap bounding-box join condition that holds for every ``home`` and ``sale`` pair within the radius."""
        range_condition = " AND ".join(
            f"home.{column} - sale.{column} >= {lower}D AND home.{column} - sale.{column} <= {upper}D"
            for column, (lower, upper) in self._reach.items()
        )
        return f"home.cell = sale.cell AND home.property_sub_type = sale.property_sub_type AND {range_condition}"


def _search_within_radius(
    searches: DataFrame, sales: DataFrame, radius: float, criteria: ComparableCriteria
) -> DataFrame:
    """Return (search_id, rank_no, row_id, unit_price) for each search's nearest sales within ``radius``."""
    grid = _SearchGrid(radius, criteria)
    cell_searches, replicated_sales = grid.place(searches), grid.offer(sales)
    has_multiple_locations = (
        "min(latitude) < max(latitude) OR min(longitude) < max(longitude)"
    )
    is_overfull = f"count(*) > {criteria.sales_per_tree} AND ({has_multiple_locations}) AND {radius > _MIN_RADIUS_METRES}"
    cell_stats = aggregate(
        replicated_sales, ["cell"], sales="count(*)", overfull=is_overfull
    )
    dense_cells, has_overfull = materialize_with_metric(
        cell_stats.filter(f"sales > {criteria.crowded_cell}"), "max(overfull)"
    )
    if has_overfull is None:
        return _select_nearest(
            _find_pairs_by_join(cell_searches, replicated_sales, grid), grid, criteria
        )

    completed = []
    if has_overfull:
        overfull_cells = dense_cells.filter("overfull").select("cell")
        overfull_searches = materialize(
            _filter_by_cells(cell_searches, overfull_cells).drop("cell")
        )
        overfull_sales = materialize(
            _filter_by_cells(replicated_sales, overfull_cells).drop("cell").distinct()
        )
        inner_matches = _search_within_radius(
            overfull_searches, overfull_sales, radius / _RADIUS_GROWTH_FACTOR, criteria
        )
        with_counts = with_columns(
            inner_matches, found="count(*) OVER (PARTITION BY search_id)"
        )
        completed.append(
            materialize(with_counts.filter(f"found = {criteria.count}").drop("found"))
        )
        release(overfull_searches, overfull_sales)
        cell_searches = materialize(
            cell_searches.join(
                completed[0].filter("rank_no = 1"), "search_id", "left_anti"
            )
        )
    sparse_inputs = (
        _filter_by_cells(df, dense_cells, "left_anti")
        for df in (cell_searches, replicated_sales)
    )
    candidates = stack(
        [
            _find_pairs_by_join(*sparse_inputs, grid),
            _find_pairs_by_kd_tree(
                cell_searches, replicated_sales, dense_cells, grid, criteria
            ),
        ]
    )
    return stack([*completed, _select_nearest(candidates, grid, criteria)])


def _filter_by_cells(
    df: DataFrame, cells: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return df.join(broadcast_if_small(cells), "cell", how)


def _find_pairs_by_join(
    searches: DataFrame, replicated_sales: DataFrame, grid: _SearchGrid
) -> DataFrame:
    join_condition = expr(
        f"{grid.in_reach} AND (home.excluded_key = sale.listing_key) IS NOT TRUE"
    )
    # Force a sort-merge join: the optimizer's size estimate ignores the replication, so it might broadcast the sales.
    candidates = searches.alias("home").join(
        replicated_sales.hint("merge").alias("sale"), join_condition
    )
    distance = great_circle_metres(
        "home.latitude", "home.longitude", "sale.latitude", "sale.longitude"
    )
    return candidates.selectExpr(
        "search_id", "row_id", "unit_price", f"{distance} AS distance"
    )


def _find_pairs_by_kd_tree(
    searches: DataFrame,
    replicated_sales: DataFrame,
    dense_cells: DataFrame,
    grid: _SearchGrid,
    criteria: ComparableCriteria,
) -> DataFrame:
    """Hash-partition each dense cell's sales into k-d trees and pair its searches with their nearest sales per tree."""

    def query_tree(search_table: pa.Table, sales_table: pa.Table) -> pa.Table:
        search_idx, sale_idx = SaleKDTree(sales_table).nearest(
            search_table, criteria.count, grid.radius, criteria.max_age_days
        )
        matched = search_table.select(["search_id", "latitude", "longitude"]).take(
            search_idx
        ), sales_table.select(_CANDIDATE_COLUMNS).take(sale_idx)
        return pa.table(
            [*matched[0].columns, *matched[1].columns],
            ["search_id", "north", "east", *_CANDIDATE_COLUMNS],
        )

    search_splits = aggregate(
        _filter_by_cells(searches, dense_cells),
        ["cell"],
        shares=f"int(ceil(count(*) / {criteria.searches_per_task}))",
    )
    sale_splits = dense_cells.selectExpr(
        "cell", f"int(ceil(sales / {criteria.sales_per_tree})) AS trees"
    )
    splits = broadcast_if_small(materialize(search_splits.join(sale_splits, "cell")))
    salted_searches = searches.join(splits, "cell").selectExpr(
        *searches.columns,
        "int(pmod(xxhash64(search_id), shares)) AS share",
        "explode(sequence(0, trees - 1)) AS tree",
    )
    salted_sales = replicated_sales.join(splits, "cell").selectExpr(
        *replicated_sales.columns,
        "explode(sequence(0, shares - 1)) AS share",
        "int(pmod(xxhash64(row_id), trees)) AS tree",
    )
    # An explicit partition count keeps AQE from coalescing these small but CPU-intensive groups.
    group_keys = ["cell", "property_sub_type", "share", "tree"]
    num_partitions = get_shuffle_partitions(salted_searches.sparkSession)
    salted_searches, salted_sales = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (salted_searches, salted_sales)
    )
    distance = great_circle_metres("north", "east", "latitude", "longitude")
    return (
        salted_searches.cogroup(salted_sales)
        .applyInArrow(query_tree, _TREE_PAIRS_SCHEMA)
        .selectExpr("search_id", "row_id", "unit_price", f"{distance} AS distance")
    )


def _select_nearest(
    pairs: DataFrame, grid: _SearchGrid, criteria: ComparableCriteria
) -> DataFrame:
    within_radius = pairs.filter(f"distance <= {grid.radius}D")
    return top_n_per_group(
        within_radius, ["search_id"], ["distance", "row_id"], criteria.count
    ).drop("distance")
