import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from hearthline.market import inventory, sale_tree, trends
from hearthline.market import tables as market
from hearthline.market.comparables import ComparableCriteria, price_against_comparables
from hearthline.market.price_index import price_index
from hearthline.operators.cleaning import parse_columns
from tests.support import (
    assert_same_rows,
    make_df,
    listings,
    make_record_rows,
    records,
    rows,
    sales,
    make_column_overrides,
)


def test_absorption_outer_joins_months_and_sorts_null_month_last(spark):
    listings_df = listings(
        spark,
        make_column_overrides(
            "listing_contract_date", ["2024-01-01", "2024-01-31", "TBD"]
        ),
    )
    sales_df = sales(
        spark, make_column_overrides("close_date", ["2024-02-01", None, ""])
    )
    assert rows(market.monthly_absorption(listings_df, sales_df)) == [
        ("2024-01", 2, 0, 0.0),
        ("2024-02", 0, 1, None),
        (None, 1, 2, 2.0),
    ]


def test_dom_buckets_sort_lexicographically_and_exclude_zero_days(spark):
    result_df = market.dom_by_county(
        sales(spark, make_column_overrides("days_on_market", [0, 1, 10, 40, 100]))
    )
    assert rows(result_df, "dom_bucket") == [
        ("0-7 days",),
        ("31-90 days",),
        ("8-30 days",),
        ("90+ days",),
    ]


def test_price_change_is_null_when_prior_period_is_missing(spark, either_plan):
    prices = [
        ("2024-01", 100),
        ("2024-01", 100),
        ("2024-02", 400),
        ("2024-04", 200),
        ("2025-02", 500),
    ]
    sales_df = sales(
        spark,
        [
            {"close_date": f"{month}-15", "close_price": price}
            for month, price in prices
        ],
    )
    changes_df = trends.price_changes(sales_df)
    assert sorted(
        rows(
            changes_df, "year_month", "month_change", "year_change", "rolling_median_3m"
        )
    ) == [
        ("2024-01", None, None, 100.0),
        ("2024-02", 3.0, None, 100.0),
        ("2024-04", None, None, 300.0),
        ("2025-02", None, 0.25, 500.0),
    ]


def test_payment_change_decomposes_into_price_and_rate_effects(spark):
    sold = [
        {"close_date": "2024-03-01", "close_price": 500_000},
        {"close_date": "2025-03-01", "close_price": 450_000},
    ]
    rates_df = make_df(
        spark,
        "year_month string, rate_30yr_fixed double",
        [("2024-03", 6.0), ("2025-03", 0.0)],
    )
    payments_df = trends.payment_trends(sales(spark, sold), rates_df).orderBy(
        "year_month"
    )
    assert rows(payments_df, "monthly_payment", "price_effect", "rate_effect") == [
        (pytest.approx(2398.20, abs=0.01), None, None),
        pytest.approx((1000, -0.1, 400_000 / 360 / 2398.2021 - 1)),
    ]


def test_correlation_requires_three_months_and_nonzero_variance(spark):
    df = sales(
        spark,
        [
            {"close_date": f"2024-0{month}-15", "close_price": 900 - 100 * month}
            for month in (1, 2, 3)
        ],
    )
    rates_df = make_df(
        spark,
        "year_month string, rate_30yr_fixed double",
        [(f"2024-0{m}", 6.1 + m) for m in (1, 2, 3)],
    )
    assert sorted(
        rows(trends.rate_correlations(df, rates_df).drop("county_or_parish"))
    ) == [
        (0, 3, pytest.approx(-1), None, None),
        (1, 2, None, None, None),
        (2, 1, None, None, None),
        (3, 0, None, None, None),
    ]


def test_active_inventory_counts_only_latest_listing_version(spark):
    versions = [
        {"listing_key": 1, "days_on_market": 300},
        {
            "listing_key": 1,
            "listing_contract_date": "2024-01-30",
            "days_on_market": 30.9,
        },
        {"listing_key": 2, "listing_contract_date": "2024-02-29", "days_on_market": 1},
        {"listing_key": 3},
        {"listing_key": 3, "property_type": "Land"},
    ]
    result_df = inventory.active_inventory(
        parse_columns(records(spark, versions)), parse_columns(records(spark, [{}]))
    )
    assert sorted(rows(result_df.drop("county_or_parish"))) == [
        ("2024-01", 1, 1, 0, 0.0, None),
        ("2024-02", 2, 2, 0, 0.0, None),
        ("2024-03", 1, 0, 1, 1.0, 0.0),
    ]


def test_price_index_matches_least_squares_fit(spark):
    rng = random.Random(6)
    sale_keys = [
        (f"9000{rng.randrange(8)}", rng.choice([1, 2, 2, 2, 3, 4])) for _ in range(150)
    ]
    prices = [
        rng.lognormvariate(13 + int(code[-1]) / 5 + month / 20, 0.2)
        for code, month in sale_keys
    ]
    overrides = [
        {"postal_code": code, "close_date": f"2024-0{month}-15", "close_price": price}
        for (code, month), price in zip(sale_keys, prices)
    ]
    disconnected = {"postal_code": "elsewhere", "close_date": "2024-09-15"}
    invalid = [{"postal_code": None}, {"living_area": None}, {"close_date": "TBD"}]
    index = rows(
        price_index(sales(spark, [*overrides, disconnected, *invalid])),
        "year_month",
        "price_index",
    )

    postal_codes = sorted({code for code, _ in sale_keys})
    design = [
        [code == c for c in postal_codes] + [month == m for m in (1, 3, 4)]
        for code, month in sale_keys
    ]
    month_effects = np.linalg.lstsq(np.array(design, dtype=float), np.log(prices))[0][
        len(postal_codes) :
    ]
    january, march, april = map(float, 100 * np.exp(month_effects))
    expected = [
        ("2024-01", january),
        ("2024-02", 100.0),
        ("2024-03", march),
        ("2024-04", april),
        ("2024-09", None),
    ]
    assert_same_rows(index, expected)


def test_price_index_handles_thousands_of_single_sale_months(spark):
    base_sales = [
        {"postal_code": code, "close_price": price}
        for code, price in (("1", 100), ("2", 300))
    ] * 2
    sparse_sales = [
        {
            "postal_code": "12"[month % 2],
            "close_date": f"{year}-{month:02d}-01",
            "close_price": year,
        }
        for year in range(3000, 3500)
        for month in range(1, 13)
    ]
    index = dict(
        rows(
            price_index(sales(spark, base_sales + sparse_sales)),
            "year_month",
            "price_index",
        )
    )
    assert len(index) == 6001
    assert [
        index[month] for month in ("2024-03", "3300-01", "3300-02")
    ] == pytest.approx([100, 1100, 3300])


def test_price_index_uses_single_month_as_base_period(spark):
    assert rows(price_index(sales(spark, [{}, {}]))) == [("2024-03", 2, 100.0)]


def generate_homes(rng, count, date_column):
    """Generate homes with dispersed, densely clustered and identical coordinates, and many duplicate keys and dates."""
    homes = []
    for _ in range(count):
        spread = rng.choice([0.02, 0.0004, 0])
        homes.append(
            {
                "listing_key": rng.choice([None, 1, 1, rng.randrange(50)]),
                "property_sub_type": rng.choice(["Condominium"] * 5 + ["Townhouse"]),
                "latitude": 41.9 + rng.uniform(-spread, spread),
                "longitude": -120 + rng.uniform(-spread, spread),
                "living_area": rng.randrange(500, 3000),
                date_column: str(
                    date(2024, 1, 1)
                    + timedelta(rng.choice([0, 1, 180, 181, rng.randrange(400)]))
                ),
            }
        )
    return homes


def brute_force_comparables(home, sale_rows):
    def distance_metres(sale):
        half_dlat, half_dlon = (
            math.radians(sale[axis] - home[axis]) / 2
            for axis in ("latitude", "longitude")
        )
        cos_product = math.cos(math.radians(home["latitude"])) * math.cos(
            math.radians(sale["latitude"])
        )
        return (
            2
            * 6_371_000
            * math.asin(
                math.sqrt(
                    math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2
                )
            )
        )

    listing_date = date.fromisoformat(home["listing_contract_date"])
    nearest = sorted(
        (
            distance_metres(sale),
            sale["row_id"],
            sale["close_price"] / sale["living_area"],
        )
        for sale in sale_rows
        if sale["property_sub_type"] == home["property_sub_type"]
        and 1 <= (listing_date - date.fromisoformat(sale["close_date"])).days <= 180
        and (home["listing_key"] is None or sale["listing_key"] != home["listing_key"])
        and distance_metres(sale) <= 1000
    )[:5]
    if not nearest:
        return home["row_id"], 0, None, None, None
    comp_ppsf = statistics.median(unit_price for _, _, unit_price in nearest)
    return (
        home["row_id"],
        len(nearest),
        nearest[0][1],
        comp_ppsf,
        home["list_price"] / home["living_area"] / comp_ppsf,
    )


@pytest.mark.parametrize(
    "tuning",
    [
        {"crowded_cell": 10_000},
        {"crowded_cell": 3},
        {"crowded_cell": 30, "sales_per_tree": 120, "searches_per_task": 20},
    ],
)
def test_comparables_match_brute_force_regardless_of_tuning(spark, tuning):
    rng = random.Random(9)
    listed = generate_homes(rng, 300, "listing_contract_date")
    sold = generate_homes(rng, 600, "close_date")
    invalid = [
        {"latitude": None},
        {"latitude": 42.1},
        {"living_area": None},
        {"property_sub_type": None},
    ]
    result_df = price_against_comparables(
        listings(spark, listed + invalid),
        sales(spark, sold + invalid),
        ComparableCriteria(**tuning),
    )
    sale_rows = make_record_rows(sold)
    assert_same_rows(
        rows(result_df),
        [brute_force_comparables(home, sale_rows) for home in make_record_rows(listed)],
    )


def test_kd_tree_prunes_most_sales_in_distant_dense_cluster(monkeypatch):
    num_sales = 50_000
    rng = np.random.default_rng(1)
    distance_counts = []

    def make_cluster(latitude, day, count, key_column):
        offsets = rng.uniform(0, 0.0004, (2, count))
        columns = {
            "latitude": latitude + offsets[0],
            "longitude": -120 + offsets[1],
            "day": np.full(count, day),
        }
        return pa.table(
            {
                **columns,
                "row_id": np.arange(count),
                key_column: pa.nulls(count, pa.int64()),
            }
        )

    def haversine_spy(dlat, dlon, cos_product, haversine=sale_tree.haversine):
        distance_counts.append(dlat.size)
        return haversine(dlat, dlon, cos_product)

    monkeypatch.setattr(sale_tree, "haversine", haversine_spy)
    tree = sale_tree.SaleKDTree(make_cluster(37, 0, num_sales, "listing_key"))
    query_ids, _ = tree.nearest(
        make_cluster(37.005, 1, 1000, "excluded_key"),
        count=5,
        metres=1000,
        max_age_days=180,
    )
    assert len(query_ids) == 5000 and sum(distance_counts) < 1000 * num_sales / 50
