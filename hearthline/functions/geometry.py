"""Point-in-polygon, distance and map projection on plain doubles."""

MEAN_EARTH_RADIUS_METRES = 6_371_000
WEB_MERCATOR_RADIUS_METRES = 6_378_137


def upward_edge(start: str, end: str) -> str:
    """An edge between two [x, y] vertices as a struct whose first end is the lower one.

    Neighbours then run identical arithmetic on a shared border, so no point is in both or neither.
    """

    def edge(low: str, high: str) -> str:
        return (
            f"struct({low}[0] AS x1, {low}[1] AS y1, {high}[0] AS x2, {high}[1] AS y2)"
        )

    return f"if({start}[1] <= {end}[1], {edge(start, end)}, {edge(end, start)})"


def strictly_inside(x: str, y: str, edges: str) -> str:
    """Even-odd test of a point against all of a polygon's upward edges that reach its height.

    It counts the edges that pass east of the point. An edge through the point voids the count, so a
    point on an outline, a vertex or the rim of a hole is outside.
    """
    side = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    crossings = f"""aggregate({edges}, 0, (crossed, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR {x} > e.x1 AND {x} > e.x2 THEN crossed
        WHEN {x} < e.x1 AND {x} < e.x2 OR {side} > 0 THEN if({y} < e.y2, crossed + 1, crossed)
        WHEN {side} < 0 THEN crossed
        ELSE NULL END)"""
    return f"({crossings} % 2 <=> 1)"


def mercator_to_degrees(vertex: str) -> str:
    """A Web Mercator [x, y] in metres as [longitude, latitude]."""
    radius = WEB_MERCATOR_RADIUS_METRES
    return f"array(degrees({vertex}[0] / {radius}), degrees(atan(sinh({vertex}[1] / {radius}))))"


def great_circle_metres(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """The haversine distance between two points given in degrees."""
    north = f"sin(radians({other_latitude} - {latitude}) / 2)"
    east = f"sin(radians({other_longitude} - {longitude}) / 2)"
    haversine = f"pow({north}, 2) + cos(radians({latitude})) * cos(radians({other_latitude})) * pow({east}, 2)"
    return f"(2 * {MEAN_EARTH_RADIUS_METRES} * asin(sqrt({haversine})))"
