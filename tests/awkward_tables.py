"""Edge-case variants of the sample tables: one with skewed keys and corrupt values, and one with no records."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, TABLES

# Synthetic values, deliberately corrupted for testing.
_EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "13/01/2024",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-10 02:30:00",
    "1970-01-01",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Zéphor",
    "Zéphor",
    "\U0001f3e0",
    "Ａ",
    'O\'Neil, "Bo" \\',
    "line\r\nbreak",
    "NULL",
]
_CORRUPTIONS = {
    "listing_key": [None, 0, -1],
    "property_type": [None, "residential", "Residential "],
    "close_price": [None, NAN, 0.0, -5.0, 0.01, 123456.78, 9e14],
    "list_price": [None, NAN, 0.0, 0.5],
    "original_list_price": [None, NAN, 0.0, 1.0],
    "living_area": [None, NAN, 0.0, 0.5, 20_000.0, 20_000.5],
    "days_on_market": [None, NAN, -1.0, 0.0, 0.5, 7.0, 7.25, 90.0, 3650.0, 1e12],
    "bedrooms_total": [None, NAN, -1.0],
    "latitude": [None, NAN, 0.0, 42.0, 1e300],
    "longitude": [None, NAN, 0.0, 118.0, -114.1],
    **dict.fromkeys(
        ["listing_contract_date", "purchase_contract_date", "close_date"],
        _EDGE_CASE_DATES,
    ),
    **dict.fromkeys(
        [
            "county_or_parish",
            "city",
            "postal_code",
            "property_sub_type",
            "public_remarks",
        ],
        _EDGE_CASE_NAMES,
    ),
    **dict.fromkeys(
        [
            "list_office_name",
            "buyer_office_name",
            "list_agent_full_name",
            "list_agent_email",
        ],
        _EDGE_CASE_NAMES,
    ),
}
_SKEWED_COLUMNS = (
    ["county_or_parish", "city", "postal_code"],
    ["latitude", "longitude"],
    ["list_office_name"],
    ["list_agent_email"],
    ["listing_key"],
)


def _copy_samples(sample_dir, output_dir):
    for name in TABLES:
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")


def write_edge_case_tables(sample_dir, output_dir):
    """Copy the samples, assigning a hot key to about a third of each skewed column and injecting corrupt values."""
    _copy_samples(sample_dir, output_dir)
    rng = random.Random(11)
    hot_values = (
        pq.read_table(f"{sample_dir}/sold.parquet")
        .select(sum(_SKEWED_COLUMNS, []))
        .drop_null()
        .to_pylist()[0]
    )
    for name in ("sold", "listings"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        records = table.to_pylist()
        for record in records:
            for columns in _SKEWED_COLUMNS:
                if rng.random() < 1 / 3:
                    record.update({column: hot_values[column] for column in columns})
            for column, values in _CORRUPTIONS.items():
                if rng.random() < 0.06:
                    record[column] = rng.choice(values)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )

    filters = pq.read_table(f"{sample_dir}/dashboard_filters.parquet")
    edge_case_filters = [
        {"filter_id": -1, "cities": [None]},
        {"filter_id": -2, "cities": ["", None, hot_values["city"]], "sub_types": []},
        {
            "filter_id": -3,
            "postal_codes": [hot_values["postal_code"]],
            "counties": [None, hot_values["county_or_parish"]],
        },
    ]
    all_filters = pa.concat_tables(
        [filters, pa.Table.from_pylist(edge_case_filters, filters.schema)]
    )
    pq.write_table(all_filters, output_dir / "dashboard_filters.parquet")
    return str(output_dir)


def write_empty_tables(sample_dir, output_dir):
    """Write empty tables with the sample schemas, keeping only the CSV header lines in ``extract_lines``."""
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        header_rows = (
            [line for line in table.to_pylist() if line["line_no"] == 0]
            if name == "extract_lines"
            else []
        )
        pq.write_table(
            pa.Table.from_pylist(header_rows, table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
