from collections import defaultdict

import pytest

from hearthline.dashboards import queries, slices
from hearthline.dashboards.takeaways import get_latest_month, build_takeaways
from hearthline.operators.filters import (
    FILTER_COLUMNS,
    index_filters,
    match_filters,
    apply_market_filter,
)
from tests.support import column, make_df, listings, rows, sales

HOME_OVERRIDES = [
    {},
    {"city": "Brook"},
    {"city": None},
    {"city": "ashby"},
    {"close_date": "TBD"},
    {"postal_code": "1234"},
]
FILTER_CASES = [
    ({}, [1, 2, 3, 4, 5, 6]),
    ({"cities": [], "counties": None}, [1, 2, 3, 4, 5, 6]),
    ({"cities": ["Ashby", "Ashby", "Nowhere"]}, [1, 5, 6]),
    (
        {
            "cities": ["Ashby", "Brook"],
            "year_months": ["2024-03"],
            "postal_codes": ["01234"],
        },
        [1, 2],
    ),
    ({"cities": [None]}, []),
    ({"cities": ["Brook"], "sub_types": ["Townhouse"]}, []),
]


def test_saved_filters_and_market_filter_match_same_records(spark, either_plan):
    sales_df = sales(spark, HOME_OVERRIDES)
    schema = "filter_id int, " + ", ".join(
        f"{name} array<string>" for name in FILTER_COLUMNS
    )
    filters_df = make_df(
        spark,
        schema,
        [{"filter_id": i, **filters} for i, (filters, _) in enumerate(FILTER_CASES)],
    )
    matches = rows(
        match_filters(sales_df, index_filters(filters_df)), "filter_id", "row_id"
    )
    assert sorted(matches) == [
        (i, row_id)
        for i, (_, expected_ids) in enumerate(FILTER_CASES)
        for row_id in expected_ids
    ]
    for filters, expected_ids in FILTER_CASES:
        assert (
            column(apply_market_filter(sales_df, **filters), "row_id") == expected_ids
        )


def test_unknown_filter_name_raises(spark):
    with pytest.raises(ValueError, match="citys"):
        apply_market_filter(sales(spark, HOME_OVERRIDES), citys=["Ashby"])


def test_null_city_is_excluded_only_from_city_slices(spark, either_plan):
    cube = slices.cube(
        sales(
            spark,
            [
                {"close_price": 100},
                {"close_price": 100},
                {"close_price": 700, "city": None},
            ],
        )
    )
    by_mask = sorted(rows(cube, "slice_mask", "closed_sales", "median_close_price"))
    assert by_mask == [
        (mask, 2 if mask & slices.CUBE_BITS["city"] else 3, 100.0) for mask in range(16)
    ]


def test_injected_anomaly_is_top_takeaway_for_each_city(spark):
    def make_two_year_overrides(city, latest_year_overrides, shared_overrides):
        return [
            {
                "city": city,
                "close_date": day,
                "list_office_name": f"Office {i % 10}",
                **shared_overrides,
                **override,
            }
            for i in range(60)
            for day, override in (
                ("2024-06-01", {}),
                (
                    "2025-06-01",
                    {"source_file": "Sold202506.csv", **latest_year_overrides},
                ),
            )
        ]

    overrides = [
        *make_two_year_overrides("Plain", {}, {}) * 8,
        *make_two_year_overrides("Boom", {"living_area": 1275}, {}),
        *make_two_year_overrides("Slow", {}, {"days_on_market": 80}),
        *make_two_year_overrides("Captive", {}, {"list_office_name": "Only Office"}),
        {"city": "Plain", "close_date": "2042-01-01"},
    ]
    top_df = build_takeaways(
        sales(spark, overrides), listings(spark, overrides)
    ).filter("area_level = 'city' AND rank_no = 1")
    top_by_city = dict(rows(top_df, "area", "takeaway"))
    assert top_by_city["Boom"] == (
        "A square foot cost $400 in the last twelve months, above the $300 of the year before."
        " Based on 60 sales a year, outliers included."
    )
    assert top_by_city["Slow"] == (
        "The median home took 80 days to sell, above the market's 20. Based on 120 sales, outliers included."
    )
    assert top_by_city["Captive"].startswith(
        "Only Office leads with 100% of sales, above the 10% usual in areas of this"
    )


def test_single_sale_area_states_sample_size_and_has_zero_competition_notability(spark):
    overrides = [{"list_office_name": f"Office {i}"} for i in range(20)] + [
        {"city": "Lone"},
        {"city": "Alone"},
    ]
    takeaways = (
        build_takeaways(sales(spark, overrides), listings(spark, [{}]))
        .filter("area = 'Lone'")
        .collect()
    )
    assert takeaways and all(
        row.takeaway.endswith("Based on 1 sale, outliers included.")
        for row in takeaways
    )
    assert all(row.notability == 0 for row in takeaways if row.topic == "competition")


def test_latest_month_comes_from_latest_delivery(spark):
    history = [
        {"close_date": f"{2006 + i // 12}-{i % 12 + 1:02d}-01"} for i in range(246)
    ]
    latest = [
        {"source_file": "Sold202606_00.csv", "close_date": "2042-01-01"},
        {"source_file": "Sold999999.csv"},
    ]
    assert get_latest_month(sales(spark, history + latest)) == "2026-06"


def test_every_area_gets_three_to_five_takeaways_on_distinct_topics(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    by_area = defaultdict(list)
    for row in queries.market_takeaways(spark, data_dir).orderBy("rank_no").collect():
        by_area[row.area_level, row.area].append(row)
    assert set(by_area) >= set(
        rows(queries.area_market_brief(spark, data_dir), "area_level", "area")
    )
    for takeaways in by_area.values():
        assert [row.rank_no for row in takeaways] in (
            [1, 2, 3],
            [1, 2, 3, 4],
            [1, 2, 3, 4, 5],
        )
        assert len({row.topic for row in takeaways}) == len(takeaways)
        assert sorted(takeaways, key=lambda row: -row.notability) == takeaways
        assert not any("null" in row.takeaway for row in takeaways)
