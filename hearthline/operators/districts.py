"""Assign records to school districts with a point-in-polygon join implemented as an equi-join.

Each boundary is split into thin latitude strips. Only the edges that intersect a point's strip affect
the result, typically a handful of a district's hundreds or thousands, so the join matches each point
to a single grid cell and runs the exact containment test on just those edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, require_columns, filter_not_null
from hearthline.functions.geometry import strictly_inside, upward_edge
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize

UNIFIED = "Unified"
STRIPS_PER_DEGREE = 128

_DISTRICT_COLUMNS = ["district_id", "district_name"]


def _strip_index_sql(latitude: str) -> str:
    return f"floor({latitude} * {STRIPS_PER_DEGREE})"


def select_districts(districts: DataFrame, district_type: str = UNIFIED) -> DataFrame:
    """Keep the districts whose type is exactly ``district_type``."""
    return districts.filter(f"district_type = {literal(district_type)}")


def index_districts(districts: DataFrame) -> DataFrame:
    """Build and materialize a spatial index of grid cells, each one strip high and one degree wide.

    Each row is a cell with the ``_shapes`` that overlap it: per district, its longitude range and each
    polygon's edges within the strip. Array sizes are bounded by the boundaries that overlap one cell.
    """
    edges_df = (
        districts.selectExpr(
            *_DISTRICT_COLUMNS, "posexplode(boundary) AS (polygon, rings)"
        )
        .selectExpr(*_DISTRICT_COLUMNS, "polygon", "explode(rings) AS ring")
        .selectExpr(
            *_DISTRICT_COLUMNS,
            "polygon",
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (a, b)",
        )
        .filter("b IS NOT NULL")
        .selectExpr(*_DISTRICT_COLUMNS, "polygon", f"{upward_edge('a', 'b')} AS edge")
        .selectExpr(
            "*",
            f"explode(sequence({_strip_index_sql('edge.y1')}, {_strip_index_sql('edge.y2')})) AS _strip",
        )
        .repartition("_strip")
    )
    polygons_df = aggregate(
        edges_df,
        ["_strip", *_DISTRICT_COLUMNS, "polygon"],
        west="min(least(edge.x1, edge.x2))",
        east="max(greatest(edge.x1, edge.x2))",
        edges="collect_list(edge)",
    )
    shapes_df = aggregate(
        polygons_df,
        ["_strip", *_DISTRICT_COLUMNS],
        west="min(west)",
        east="max(east)",
        polygons="collect_list(edges)",
    ).selectExpr("*", "explode(sequence(floor(west), floor(east))) AS _degree")
    shape_expr = (
        "struct(struct(district_id, district_name) AS district, west, east, polygons)"
    )
    return materialize(
        aggregate(
            shapes_df, ["_strip", "_degree"], _shapes=f"collect_list({shape_expr})"
        )
    )


def locate_in_districts(
    records: DataFrame, index_df: DataFrame, into: str = "districts"
) -> DataFrame:
    """Add an array of the (district_id, district_name) that strictly contain each record's coordinates.

    Returns exactly one row per record, with an empty array if no district matches. The records are not
    shuffled as long as the index is small enough to broadcast. Streaming DataFrames are supported.
    """
    require_columns(records, ["latitude", "longitude"], "placing records in districts")
    join_condition = expr(
        f"_strip = {_strip_index_sql('latitude')} AND _degree = floor(longitude)"
    )
    contains_point = (
        "longitude > shape.west AND longitude < shape.east"
        f" AND exists(shape.polygons, edges -> {strictly_inside('longitude', 'latitude', 'edges')})"
    )
    return records.join(
        broadcast_if_small(index_df), join_condition, "left"
    ).selectExpr(
        "* EXCEPT (_strip, _degree, _shapes)",
        f"coalesce(filter(_shapes, shape -> {contains_point}).district, array()) AS {into}",
    )


def explode_districts(located_df: DataFrame) -> DataFrame:
    """Explode ``districts`` into one row per district. An unmatched record yields one row with null district columns."""
    return located_df.selectExpr("* EXCEPT (districts)", "inline_outer(districts)")


def add_district(
    records: DataFrame, index_df: DataFrame, lowest_id_only: bool = False
) -> DataFrame:
    """Add ``district_id`` and ``district_name`` with a left spatial join.

    A record in overlapping districts yields one row per district, unless ``lowest_id_only`` is set.
    """
    located_df = locate_in_districts(records, index_df)
    if lowest_id_only:
        located_df = located_df.withColumn(
            "districts", expr("slice(sort_array(districts), 1, 1)")
        )
    return explode_districts(located_df)


def count_district_changes(
    records: DataFrame, old_index_df: DataFrame, new_index_df: DataFrame
) -> DataFrame:
    """Count the records with coordinates by their district under the old and new boundaries.

    Where districts overlap, the first name in code-point order is used, so each record counts once.
    """
    points_df = filter_not_null(
        records.select("latitude", "longitude"), "latitude", "longitude"
    )
    names_df = locate_in_districts(
        locate_in_districts(points_df, old_index_df, into="old"),
        new_index_df,
        into="new",
    ).selectExpr(
        "array_min(old.district_name) AS old_district",
        "array_min(new.district_name) AS new_district",
    )
    counts_df = aggregate(
        names_df, ["old_district", "new_district"], sales_count="count(*)"
    )
    return counts_df.selectExpr(
        "*", "old_district IS DISTINCT FROM new_district AS changed"
    )
