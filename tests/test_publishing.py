"""Tests for public heat maps, restatements, coordinate repair and area reports, using synthetic sales."""

from pathlib import Path

import pytest

from hearthline.operators.districts import index_districts
from hearthline.plans import preparation, restatements
from hearthline.plans.area_report import write_area_report
from hearthline.plans.exports import export_public_heat_map
from hearthline.schema import LISTINGS, SOLD
from tests.support import (
    DISTRICT_SCHEMA,
    make_df,
    listings,
    read_csv_folder,
    report,
    rows,
    sales,
    make_square,
)


def test_small_cells_are_rolled_up_and_remainder_is_suppressed(spark, workspace):
    repeat_sales = [{"postal_code": "2", "listing_key": 0, "close_price": 100}] * 2
    overrides = [{}, {}, *repeat_sales, {"postal_code": None}]
    overrides += [
        {"county_or_parish": "Birch"},
        {"county_or_parish": None},
        {"close_date": "TBD"},
    ]
    cells_df = export_public_heat_map(workspace, sales(spark, overrides), min_homes=2)
    assert sorted(rows(cells_df.drop("median_price_per_sqft", "median_dom"))) == [
        (1, "2024-03", "Alder", "01234", 2, 510_000),
        (2, "2024-03", "Alder", None, 3, 100),
        (3, "2024-03", None, None, 2, 510_000),
    ]
    sales_by_level = {
        row["cell_level"]: row["sales_count"]
        for row in report(workspace, "published_sales")
    }
    assert sales_by_level == {"1": "2", "2": "3", "3": "2", "withheld": "1"}
    assert [path.name for path in Path(workspace.folder, "public").iterdir()] == [
        "heat_map"
    ]
    assert (
        list(read_csv_folder(f"{workspace.folder}/public/heat_map")[0])
        == cells_df.columns
    )


def test_backfill_reclassifies_earlier_outliers_as_new_files_arrive(spark, workspace):
    dom = {
        "202403": [10, 11, 12, 13, 40],
        "202404": [45, 50],
        "202406": [11] * 3 + [12] * 3,
        "none": [1],
    }
    overrides = [
        {"source_file": f"Sold{month}.csv", "days_on_market": days}
        for month in dom
        for days in dom[month]
    ]
    sales_df = sales(spark, overrides)
    runs_df = restatements.backfill_runs(
        workspace, sales_df, restatements.list_deliveries(sales_df)
    )
    metrics = (
        "seen_sales",
        "closed_sales",
        "added_sales",
        "readmitted_sales",
        "newly_trimmed_sales",
        "median_dom",
    )
    assert sorted(rows(runs_df, "run_month", *metrics)) == [
        ("202403", 5, 4, 4, 0, 0, 11.5),
        ("202404", 7, 7, 2, 1, 0, 13),
        ("202406", 13, 10, 6, 0, 3, 11.5),
    ]
    fences = [
        row["upper_fence"]
        for row in report(workspace, "run_fences")
        if row["field_name"] == "days_on_market"
    ]
    assert fences == ["16.0", "89.0", "16.0"]


def test_coordinate_repairs_are_applied_in_priority_order(spark, workspace):
    raw_coords = [(34.25, -118.5), (34.25, 118.5), (-118.5, 34.25), (0, 0)]
    sold = [{"latitude": lat, "longitude": lon} for lat, lon in raw_coords] + [
        {"latitude": None, "postal_code": "9"}
    ]
    clean_dfs = {
        SOLD: sales(spark, sold),
        LISTINGS: listings(spark, [{"latitude": 34.75}]),
    }
    index = index_districts(
        make_df(
            spark,
            DISTRICT_SCHEMA,
            [(1, "North", "Unified", [[make_square(-119, 34, 1)]])],
        )
    )
    repaired_df = preparation.repair_coordinates(workspace, clean_dfs, index)[
        SOLD
    ].orderBy("row_id")
    assert rows(
        repaired_df,
        "position_source",
        "latitude",
        "longitude",
        "delivered_latitude",
        "district_name",
    ) == [
        ("given", 34.25, -118.5, 34.25, "North"),
        ("sign", 34.25, -118.5, 34.25, "North"),
        ("swapped", 34.25, -118.5, -118.5, "North"),
        ("postal_code", 34.5, -118.5, 0, "North"),
        ("none", None, None, None, None),
    ]
    assert (
        sum(
            int(row["gained_district"])
            for row in report(workspace, "sold_position_sources")
        )
        == 3
    )


def test_area_report_raises_for_unknown_area(spark, workspace):
    with pytest.raises(ValueError, match="no sale or listing has the city 'ashby'"):
        write_area_report(
            workspace, sales(spark, [{}]), listings(spark, [{}]), "city", "ashby"
        )
