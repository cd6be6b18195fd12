import pytest

from hearthline.audits import profiles, steps
from hearthline.operators.cleaning import (
    drop_sparse_columns,
    parse_columns,
    filter_residential,
    filter_valid,
)
from hearthline.operators.features import add_features, add_sale_metrics
from hearthline.operators.quality import (
    COORDINATE_FLAGS,
    TIMELINE_FLAGS,
    BoundingBox,
    add_quality_flags,
    flag_coordinates,
)
from hearthline.schema import LISTINGS, SOLD
from tests.support import (
    NAN,
    column,
    listings,
    records,
    rows,
    sales,
    make_column_overrides,
)


def test_residential_filter_requires_exact_match(spark):
    property_types = [
        "Residential",
        "residential",
        "Residential ",
        "ResidentialLease",
        None,
    ]
    assert column(
        filter_residential(
            records(spark, make_column_overrides("property_type", property_types))
        ),
        "row_id",
    ) == [1]


@pytest.mark.parametrize(
    ("name", "valid", "invalid"),
    [
        ("close_price", [0.01], [0, -1, None, NAN]),
        ("list_price", [0.01], [0, None, NAN]),
        ("original_list_price", [1, None, NAN], [0, -1]),
        ("living_area", [0.5, 20_000, None, NAN], [0, 20_001]),
        ("days_on_market", [0], [-1, None, NAN]),
    ],
)
def test_validation_rules(spark, name, valid, invalid):
    valid_df = filter_valid(
        records(spark, make_column_overrides(name, valid + invalid)), SOLD
    )
    assert column(valid_df, "row_id") == list(range(1, len(valid) + 1))


def test_listings_do_not_require_close_price(spark):
    assert filter_valid(records(spark, [{"close_price": None}]), LISTINGS).count() == 1


def test_funnel_attributes_removed_rows_to_first_failed_rule(spark):
    df = records(
        spark, [{}, {"close_price": 0, "days_on_market": -1}, {"days_on_market": None}]
    )
    assert rows(
        steps.cleaning_funnel(df, SOLD), "rule_name", "rows_removed", "rows_remaining"
    ) == [
        ("close_price", 1, 2),
        ("list_price", 0, 2),
        ("original_list_price", 0, 2),
        ("living_area", 0, 2),
        ("days_on_market", 1, 1),
    ]


def test_sparse_columns_are_dropped_by_exact_missing_rate_but_reported_by_rounded_rate(
    spark,
):
    missing_counts = {"at_90": 90_000, "just_over": 90_004, "well_over": 91_000}
    df = spark.range(100_000).selectExpr(
        *(
            f"if(id < {count}, if(id < 5, double('NaN'), NULL), 1D) AS {name}"
            for name, count in missing_counts.items()
        )
    )
    result_df, dropped_columns = drop_sparse_columns(df)
    assert (result_df.columns, dropped_columns) == (
        ["at_90"],
        ["just_over", "well_over"],
    )
    assert rows(profiles.missing_values(df)) == [
        ("at_90", 90_000, 90.0, False, False),
        ("just_over", 90_004, 90.0, False, True),
        ("well_over", 91_000, 91.0, True, True),
    ]


def test_derives_features_for_typical_sale(spark):
    expected = {
        "year_month": "2024-03",
        "close_year": 2024,
        "close_month": 3,
        "close_quarter": 1,
        "list_month": 1,
        "price_per_sqft": 300.0,
        "list_to_close_ratio": 1.02,
        "price_reduction": 20_000.0,
        "price_reduction_pct": 3.85,
        "close_to_original_list_ratio": 0.9808,
        "listing_to_contract_days": 20,
        "contract_to_close_days": 31,
    }
    assert sales(spark, [{}]).select(*expected).first().asDict() == expected


def test_listing_price_features_use_list_price(spark):
    listings_df = listings(
        spark, [{"living_area": 1000, "original_list_price": 400_000}]
    )
    assert rows(
        listings_df, "price_per_sqft", "price_reduction", "price_reduction_pct"
    ) == [(500.0, -100_000.0, -25.0)]
    assert "list_to_close_ratio" not in listings_df.columns


def test_dom_buckets_include_upper_bound_and_zero_days_is_opt_in(spark):
    df = parse_columns(
        records(
            spark,
            make_column_overrides("days_on_market", [0, 0.5, 7, 8, 30, 31, 90, 91]),
        )
    )
    labels = ["0-7 days"] * 2 + ["8-30 days"] * 2 + ["31-90 days"] * 2 + ["90+ days"]
    assert column(add_features(df, SOLD), "dom_bucket") == [None, *labels]
    assert column(add_features(df, SOLD, bucket_zero_days=True), "dom_bucket") == [
        "0-7 days",
        *labels,
    ]


def collect_raised_flags(flagged_df, flags):
    return [
        [flag for flag in flags if row[flag] is not False]
        for row in flagged_df.orderBy("row_id").collect()
    ]


def test_coordinate_flags(spark):
    points = [(None, 118), (0, 0), (34, 118), (45, -120), (32.5, -124.5), (NAN, -118)]
    df = sales(
        spark,
        [
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in points
        ],
    )
    assert collect_raised_flags(flag_coordinates(df), COORDINATE_FLAGS) == [
        ["missing_coords_flag", "positive_longitude_flag"],
        ["zero_coords_flag"],
        ["positive_longitude_flag"],
        ["out_of_state_flag"],
        [],
        ["missing_coords_flag"],
    ]
    custom_bounds_df = flag_coordinates(
        df, BoundingBox(south=42, north=46.3, west=-124.6, east=-116.5)
    )
    assert column(custom_bounds_df.filter("out_of_state_flag"), "row_id") == [5]


def test_timeline_flags_compare_only_against_close_date(spark):
    overrides = [
        {"purchase_contract_date": "2024-01-05"},
        {"listing_contract_date": "2024-03-01 00:00:01"},
        {"purchase_contract_date": "03/02/2024"},
        {"close_date": "TBD"},
    ]
    assert collect_raised_flags(
        add_quality_flags(sales(spark, overrides), SOLD), TIMELINE_FLAGS
    ) == [
        [],
        ["listing_after_close_flag", "negative_timeline_flag"],
        ["purchase_after_close_flag", "negative_timeline_flag"],
        [],
    ]


def test_missing_optional_columns_log_warnings_without_failing(spark, caplog):
    df = parse_columns(records(spark, [{"bathrooms_total_integer": -1}]))
    flagged_df = add_sale_metrics(
        add_quality_flags(df.drop("purchase_contract_date", "bedrooms_total"), SOLD)
    )
    checked_columns = (
        "purchase_after_close_flag",
        "contract_to_close_days",
        "negative_bathrooms_flag",
    )
    assert rows(flagged_df, *checked_columns) == [(False, None, True)]
    assert "negative_bedrooms_flag" not in flagged_df.columns
    assert (
        "purchase_contract_date is absent" in caplog.text
        and "bedrooms_total is absent" in caplog.text
    )
