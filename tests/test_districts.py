import json
import math
import random
from fractions import Fraction

import pytest

from hearthline.operators.districts import (
    add_district,
    count_district_changes,
    index_districts,
    select_districts,
)
from tests.support import (
    DISTRICT_SCHEMA,
    assert_same_rows,
    make_df,
    report,
    rows,
    make_square,
)

DISTRICTS = [
    (
        1,
        "Holed",
        "Unified",
        [
            [make_square(0, 0, 4), make_square(1, 1, 2)[::-1]],
            [make_square(1.5, 1.5, 1)],
            [make_square(10, 10, 1)],
        ],
    ),
    (2, "Overlapping", "Unified", [[make_square(3.5, 0, 2)[::-1]]]),
    (3, None, "Unified", [[make_square(-2, -2, 1)]]),
    (4, "Shapeless", "Unified", None),
    (5, "Lower case", "unified", [[make_square(20, 20, 1)]]),
]


def build_district_index(spark, districts):
    return index_districts(select_districts(make_df(spark, DISTRICT_SCHEMA, districts)))


def make_points_df(spark, points):
    return make_df(
        spark,
        "point int, longitude double, latitude double",
        [(i, *xy) for i, xy in enumerate(points)],
    )


def test_add_district_handles_boundaries_holes_islands_and_overlaps(spark, either_plan):
    expected = {
        (0.5, 0.5): [1],
        (0.5, 1.0): [1],
        (0.0, 2.0): [None],
        (2.0, 4.0): [None],
        (0.0, 0.0): [None],
        (1.25, 1.25): [None],
        (2.0, 1.0): [None],
        (2.0, 2.0): [1],
        (10.5, 10.5): [1],
        (3.75, 0.5): [1, 2],
        (4.0, 0.5): [2],
        (-1.5, -1.5): [3],
        (20.5, 20.5): [None],
        (None, 0.5): [None],
        (1e300, -1e300): [None],
    }
    joined_df = add_district(
        make_points_df(spark, expected), build_district_index(spark, DISTRICTS)
    )
    expected_pairs = [
        (point_id, district)
        for point_id, districts in enumerate(expected.values())
        for district in districts
    ]
    assert_same_rows(rows(joined_df, "point", "district_id"), expected_pairs)


def test_lowest_id_only_returns_one_match_per_record(spark):
    joined_df = add_district(
        make_points_df(spark, [(3.75, 0.5)]),
        build_district_index(spark, DISTRICTS),
        lowest_id_only=True,
    )
    assert rows(joined_df, "district_name") == [("Holed",)]


def is_point_in_ring(point, ring):
    """Run the winding-number test in exact arithmetic. Points on the boundary count as outside."""
    x, y = map(Fraction, point)
    winding = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (Fraction(x1) - x) * (Fraction(y2) - y) - (Fraction(x2) - x) * (
            Fraction(y1) - y
        )
        if (
            cross == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return False
        winding += (y1 <= y < y2 and cross > 0) - (y2 <= y < y1 and cross < 0)
    return winding != 0


def test_concave_polygons_match_brute_force_point_in_polygon(spark):
    rng = random.Random(2)

    def snap_to_grid(value):
        return round(value * 64) / 64

    def make_star_ring(x, y):
        polar_coords = [
            (rng.uniform(0.4, 1), step / 24 * math.tau) for step in range(24)
        ]
        ring = [
            [
                snap_to_grid(x + radius * math.cos(angle)),
                snap_to_grid(y + radius * math.sin(angle)),
            ]
            for radius, angle in polar_coords
        ]
        return [*ring, ring[0]]

    rings = [
        make_star_ring(-118 + rng.uniform(-0.5, 0.5), 34 + rng.uniform(-0.5, 0.5))
        for _ in range(4)
    ]
    points = [
        (
            snap_to_grid(rng.uniform(-119.5, -116.5)),
            snap_to_grid(rng.uniform(32.5, 35.5)),
        )
        for _ in range(1500)
    ]
    points += [
        ((x1 + x2) / 2, (y1 + y2) / 2)
        for (x1, y1), (x2, y2) in zip(rings[0], rings[0][1:])
    ]
    index = build_district_index(
        spark,
        [
            (district_id, "Star", "Unified", [[ring]])
            for district_id, ring in enumerate(rings)
        ],
    )
    matched_df = add_district(make_points_df(spark, points), index).filter(
        "district_id IS NOT NULL"
    )
    assert sorted(rows(matched_df, "point", "district_id")) == [
        (point_id, district_id)
        for point_id, point in enumerate(points)
        for district_id, ring in enumerate(rings)
        if is_point_in_ring(point, ring)
    ]


def test_district_changes_count_each_record_with_coordinates_once(spark):
    new_index = build_district_index(
        spark, [(1, "Holed", "Unified", [[make_square(0, 0, 1)]])]
    )
    points_df = make_points_df(spark, [(0.5, 0.5), (3.75, 0.5), (50, 50), (None, None)])
    assert_same_rows(
        rows(
            count_district_changes(
                points_df, build_district_index(spark, DISTRICTS), new_index
            )
        ),
        [
            ("Holed", "Holed", 1, False),
            ("Holed", None, 1, True),
            (None, None, 1, False),
        ],
    )


def write_geojson(path, geometries, crs=None, district_type="Unified"):
    properties = {
        "DistrictName": path.stem,
        "CountyName": None,
        "DistrictType": district_type,
    }
    features = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for geometry in geometries
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": features, **crs_member}, indent=1
        )
    )
