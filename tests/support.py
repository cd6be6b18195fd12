"""Shared test data builders and assertion helpers. All names, addresses and transactions are synthetic."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.operators.features import add_sale_metrics
from hearthline.schema import LISTINGS, RECORD_SCHEMA, SOLD
from hearthline.scratch import SMALL_TABLE_SETTING
from hearthline.sources.tables import clean_records

NAN = float("nan")
LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TABLES = (
    "sold",
    "listings",
    "extract_lines",
    "legacy_files",
    "weekly_rates",
    "school_districts",
    "boundary_files",
    "dashboard_filters",
)
DISTRICT_SCHEMA = "district_id bigint, district_name string, district_type string, boundary array<array<array<array<double>>>>"

DEFAULT_RECORD = {
    "source_file": "Sold202403_00.csv",
    "property_type": "Residential",
    "property_sub_type": "Condominium",
    "listing_status": "Closed",
    "close_price": 510_000,
    "list_price": 500_000,
    "original_list_price": 520_000,
    "living_area": 1700,
    "days_on_market": 20,
    "bedrooms_total": 3,
    "bathrooms_total_integer": 2,
    "listing_contract_date": "2024-01-10",
    "purchase_contract_date": "2024-01-30",
    "close_date": "2024-03-01",
    "latitude": 34.5,
    "longitude": -118.5,
    "county_or_parish": "Alder",
    "city": "Ashby",
    "postal_code": "01234",
    "mls_area_major": "1 - Ashby",
    "list_office_name": "Acorn Realty",
    "buyer_office_name": "Birch Homes",
    "list_agent_full_name": "Ada Quill",
    "list_agent_email": "ada@acorn.example",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_record_rows(overrides, first_row_id=1):
    """Build one default record per dict of overrides, with sequential ``row_id`` and ``listing_key`` values."""
    return [
        {**DEFAULT_RECORD, "row_id": row_id, "listing_key": row_id, **override}
        for row_id, override in enumerate(overrides, start=first_row_id)
    ]


def records(spark, overrides):
    return make_df(spark, RECORD_SCHEMA, make_record_rows(overrides))


def sales(spark, overrides):
    return add_sale_metrics(clean_records(records(spark, overrides), SOLD))


def listings(spark, overrides):
    return clean_records(records(spark, overrides), LISTINGS)


def make_column_overrides(column_name, values):
    return [{column_name: value} for value in values]


def deliver(input_dir, name, overrides):
    """Write a Parquet file of records to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(RECORD_SCHEMA, make_record_rows(overrides)),
        input_dir / f"{name}.parquet",
    )


def make_square(west, south, side):
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def column(df, name):
    """Collect one column's values, ordered by ``row_id`` if present."""
    ordered_df = df.orderBy("row_id") if "row_id" in df.columns else df
    return [value for (value,) in rows(ordered_df, name)]


def evaluate_expression(spark, expression, schema, inputs):
    """Evaluate a SQL expression for each input, given as a row tuple or a scalar."""
    df = make_df(
        spark, schema, [item if isinstance(item, tuple) else (item,) for item in inputs]
    )
    return [value for (value,) in rows(df.selectExpr(expression))]


def read_csv_folder(folder):
    """Read an exported CSV table as dicts of strings, in file order and without Spark."""
    csv_rows = []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    return csv_rows


def report(workspace, name):
    assert Path(workspace.folder, "reports", name).is_dir()
    return read_csv_folder(f"{workspace.folder}/reports/{name}")


def list_data_files(folder):
    """Return the Parquet files under a folder. Spark gives every file it writes a new name."""
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def untouched(workspace, stage, part):
    """Temporarily corrupt a partition's files so reads fail, and assert that the block does not add or remove any."""
    folder = f"{workspace.stage_path(stage)}/data/part={part}"
    original_contents = {file: file.read_bytes() for file in list_data_files(folder)}
    for file in original_contents:
        file.write_bytes(b"deliberately corrupted for the test")
    yield
    assert original_contents and list_data_files(folder) == set(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


def collect_and_get_plan(df):
    df.collect()
    return get_final_plan(df)


def get_final_plan(collected_df):
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        collected_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans():
    """Yield a list that captures the physical plan of every DataFrame written or collected, on any thread."""
    plans = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "csv", "save"),
        DataFrame: ("collect", "toArrow", "count", "isEmpty"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(statement, folder):
    """Run a DuckDB statement against a folder of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_key(row):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
