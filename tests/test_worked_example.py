"""Test queries against hand-calculated results for a synthetic dataset of six valid sales and five listings."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from hearthline.catalog import discover_queries
from hearthline.competition.rankings import top_offices
from hearthline.market.segments import segment_summaries
from hearthline.market.tables import top_cities
from hearthline.operators.filters import FILTER_COLUMNS
from hearthline.schema import RECORD_SCHEMA
from tests.support import (
    DISTRICT_SCHEMA,
    make_arrow_table,
    assert_same_rows,
    make_record_rows,
    rows,
    sales,
    make_square,
)

SALE_COLUMNS = (
    "close_date close_price list_price original_list_price living_area days_on_market "
    "city postal_code list_office_name list_agent_full_name list_agent_email longitude"
).split()
# Row 6 is an outlier in price, price per square foot and days on market. Row 7 is invalid (zero close price).
SALES = [
    (
        "2024-03-01",
        100e3,
        100e3,
        100e3,
        1000,
        0,
        "Ashby",
        "01234",
        "Acorn",
        "Ada",
        "ada@",
        -118.5,
    ),
    (
        "2024-03-01",
        200e3,
        240e3,
        250e3,
        1000,
        7,
        "Ashby",
        "01234",
        "Acorn",
        "Ada",
        "ada@",
        -118.1,
    ),
    (
        "2024-03-01",
        330e3,
        300e3,
        300e3,
        None,
        8,
        "Brook",
        "05678",
        "Birch",
        "Bo",
        "bo@",
        -118.5,
    ),
    ("TBD", 400e3, 400e3, 500e3, 2000, 20, "Ashby", "01234", "Birch", "Cy", None, None),
    (
        "2024-04-01",
        270e3,
        300e3,
        None,
        1800,
        10,
        None,
        None,
        None,
        "Ada",
        "ada@",
        -117.0,
    ),
    (
        "2024-04-01",
        9e6,
        9e6,
        8e6,
        1500,
        91,
        "Brook",
        "05678",
        "Cedar",
        "Di",
        "di@",
        -118.5,
    ),
    (
        "2024-03-01",
        0.0,
        100e3,
        100e3,
        1000,
        5,
        "Ashby",
        "01234",
        "Acorn",
        "Ada",
        "ada@",
        -118.5,
    ),
]
LISTINGS = [
    {"list_price": 100e3},
    {"list_price": 300e3},
    {"list_price": 800e3, "listing_key": None},
    {"listing_contract_date": "TBD"},
    {
        "listing_key": 9,
        "listing_contract_date": "2024-03-05",
        "city": "Brook",
        "postal_code": "05678",
    },
]
FILTERS = [
    {"filter_id": 1, "cities": ["Ashby"]},
    {"filter_id": 2, "year_months": ["2024-03"], "postal_codes": ["05678"]},
    {"filter_id": 3, "counties": ["Nowhere"]},
]
DISTRICTS = [
    (1, "North", "Unified", [[make_square(-119, 34, 1)]]),
    (2, "Overlap", "Unified", [[make_square(-118.25, 34, 1)]]),
]
EXTRACT_LINES = [
    "ClosePrice,ListPrice,CloseDate",
    '"$420,000",NA,2024-02-30',
    " 8.5E+05 ,call agent,03/01/2024",
    ",,",
]

MARCH = "2024-03"
APRIL = "2024-04"
CONDO = "Condominium"

# Expected rows, keyed by "<query name>" or "<query name>: <SQL filter applied to the result>".
EXPECTED = {
    "monthly_dom": [(MARCH, 7, 5, 3), (APRIL, 50.5, 50.5, 2), (None, 20, 20, 1)],
    "monthly_price_per_sqft": [
        (MARCH, 150, 150, 2),
        (APRIL, 3075, 3075, 2),
        (None, 200, 200, 1),
    ],
    "monthly_list_to_close": [
        (MARCH, 0.9778, 1, 3),
        (APRIL, 0.95, 0.95, 2),
        (None, 1, 1, 1),
    ],
    "monthly_new_listings": [
        ("2024-01", 2, 300e3),
        (MARCH, 1, 500e3),
        (None, 1, 500e3),
    ],
    "market_summary": [(6, MARCH, APRIL, 300e3, 9, 200, 6.5)],
    "top_cities": [
        ("Ashby", 3, 200e3, 200, 7, 0.94),
        ("Brook", 2, 4665e3, 6000, 49.5, 1.05),
    ],
    "top_offices": [
        ("Birch", 2, 730e3, 365e3, 14, 200, 0.95, 2),
        ("Acorn", 2, 300e3, 150e3, 3.5, 150, 0.9, 1),
    ],
    "top_districts": [
        ("sold", 1, "North", 4),
        ("sold", 2, "Overlap", 1),
        ("listings", 1, "North", 5),
    ],
    "enrichment_coverage": [
        ("sold", 6, 3, 1, 4, 2, 1, 7),
        ("listings", 5, 4, 0, 5, 0, 0, 5),
    ],
    "dom_distribution: dataset = 'sold'": [
        ("sold", 1, "0-7 days", 1),
        ("sold", 2, "8-30 days", 3),
        ("sold", 3, "31-90 days", 0),
        ("sold", 4, "90+ days", 1),
    ],
    "above_below_original_list": [
        (MARCH, CONDO, 3, 1, 1, 1, 1, 1 / 3, 0),
        (APRIL, CONDO, 1, 1, 0, 0, 0, 1, 1e6),
        (None, CONDO, 1, 0, 0, 1, 1, 0, -100e3),
    ],
    "price_cut_outcomes": [
        (CONDO, "raised", 1, 91, 1, 1.125, 0.2),
        (CONDO, "unchanged", 2, 4, 1.05, 1.05, 0.4),
        (CONDO, "up to 7%", 1, 7, 0.8333, 0.8, 0.2),
        (CONDO, "over 7%", 1, 20, 1, 0.8, 0.2),
    ],
    "listing_sell_through": [
        ("2024-01", 2, 2, 2, 2, 2, 1, 51),
        (MARCH, 1, 0, 0, 0, 0, 0, None),
    ],
    "leaders_by_units": [
        ("agent", 1, "Ada", "ada@", 3, 570e3),
        ("agent", 2, "Bo", "bo@", 1, 330e3),
        ("office", 1, "Acorn", None, 2, 300e3),
        ("office", 2, "Birch", None, 2, 730e3),
    ],
    "zip_month_summary": [
        ("01234", MARCH, "Alder", "Ashby", 2, 150e3, 150, 3.5),
        ("01234", None, "Alder", "Ashby", 1, 400e3, 200, 20),
        ("05678", MARCH, "Alder", "Brook", 1, 330e3, None, 8),
    ],
    "zip_heat_map": [(1, "01234", 3, 200e3), (2, "05678", 1, 330e3)],
    "filtered_market_trends": [
        (1, "2024-01", 0, 2, None, None, None),
        (1, MARCH, 2, 0, 150e3, 3.5, 0.9),
        (1, None, 1, 1, 400e3, 20, 0.8),
        (2, MARCH, 1, 1, 330e3, 8, 1.1),
    ],
    "filtered_office_leaders: filter_id = 1": [
        (1, "volume", 1, "Birch", 1, 400e3),
        (1, "volume", 2, "Acorn", 2, 300e3),
        (1, "units", 1, "Acorn", 2, 300e3),
        (1, "units", 2, "Birch", 1, 400e3),
    ],
    "filtered_agent_leaders: rank_by = 'units'": [
        (1, "units", 1, "Ada", "ada@", 2, 300e3),
        (2, "units", 1, "Bo", "bo@", 1, 330e3),
    ],
    "area_leaders: area = 'Ashby' AND rank_by = 'volume'": [
        ("city", "Ashby", "agent", "volume", 1, "Ada", "ada@", 2, 300e3),
        ("city", "Ashby", "office", "volume", 1, "Birch", None, 1, 400e3),
        ("city", "Ashby", "office", "volume", 2, "Acorn", None, 2, 300e3),
    ],
    "area_market_brief: area_level = 'city'": [
        ("city", "Ashby", "2024-01", 2, 0, 0, None, None, None, None),
        ("city", "Ashby", MARCH, 0, 2, 300e3, 150e3, 3.5, 150, 0.9),
        ("city", "Brook", MARCH, 1, 1, 330e3, 330e3, 8, None, 1.1),
    ],
    "numeric_profile: column_name = 'close_price'": [
        ("sold", "close_price", 7, 0, 150e3, 270e3, 10.3e6 / 7, 365e3, 9e6),
    ],
    "feature_check: feature IN ('price_reduction', 'contract_to_close_days')": [
        ("price_reduction", 5, 0, -178e3),
        ("contract_to_close_days", 5, 31, 43.4),
    ],
    "outlier_flag_summary: sales_count > 0": [
        ("any_outlier", 1, 100 / 6),
        ("no_outlier", 5, 500 / 6),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    filter_fields_ddl = ", ".join(f"{name} array<string>" for name in FILTER_COLUMNS)
    extract_rows = [("Sold.csv", *line) for line in enumerate(EXTRACT_LINES)]
    tables = {
        "sold": (
            RECORD_SCHEMA,
            make_record_rows([dict(zip(SALE_COLUMNS, sale)) for sale in SALES]),
        ),
        "listings": (RECORD_SCHEMA, make_record_rows(LISTINGS)),
        "weekly_rates": (
            "observation_date string, observation_value string",
            [("2024-03-07", "6.5")],
        ),
        "school_districts": (DISTRICT_SCHEMA, DISTRICTS),
        "dashboard_filters": (f"filter_id long, {filter_fields_ddl}", FILTERS),
        "extract_lines": (
            "file_name string, line_no long, line_text string",
            extract_rows,
        ),
    }
    for name, (schema, data) in tables.items():
        pq.write_table(make_arrow_table(schema, data), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(case):
        query_name, _, condition = case.partition(": ")
        return rows(
            discover_queries()[query_name](spark, folder).filter(condition or "true")
        )

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, case) for case in EXPECTED}


def cast_ints_to_floats(records):
    return [
        tuple(float(value) if isinstance(value, int) else value for value in row)
        for row in records
    ]


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(
        cast_ints_to_floats(results[case].result()), cast_ints_to_floats(EXPECTED[case])
    )


def test_feature_sample_returns_first_five_sales_with_durations(spark, folder):
    sample_df = discover_queries()["feature_sample"](spark, folder)
    durations = rows(
        sample_df, "row_id", "listing_to_contract_days", "contract_to_close_days"
    )
    assert durations == [
        (1, 20, 31),
        (2, 20, 31),
        (3, 20, 31),
        (4, 20, None),
        (5, 20, 62),
    ]


def test_bad_values_counts_unparseable_but_not_missing_values(spark, folder):
    typed_df = discover_queries()["type_extract_values"](spark, folder)
    assert sorted(rows(typed_df, "line_no", "close_price", "bad_values")) == [
        (1, None, 2),
        (2, 850e3, 1),
        (3, None, 0),
    ]


def test_top_50_and_top_100_break_ties_by_name_ascending(spark):
    names = (
        [f"{number:03d}" for number in reversed(range(102))] + ["zz"] * 2 + [None] * 3
    )
    sales_df = sales(
        spark, [{"city": name, "list_office_name": name} for name in names]
    )
    expected_top_100 = [("zz",), *((f"{number:03d}",) for number in range(99))]
    assert (
        rows(top_cities(sales_df), "city")
        == expected_top_100
        == rows(top_offices(sales_df), "list_office_name")
    )
    offices_df = segment_summaries(sales_df).filter("segment = 'list_office_name'")
    assert sorted(rows(offices_df, "segment_value")) == sorted(expected_top_100[:50])
