import pytest

from hearthline.plans import incremental
from hearthline.schema import RECORD_SCHEMA, SOLD
from hearthline.sources.stored import PartitionedTable
from tests.support import (
    NAN,
    assert_same_rows,
    list_data_files,
    collect_and_get_plan,
    records,
    rows,
    sales,
    untouched,
    make_column_overrides,
)


def test_reading_one_month_prunes_other_partitions(spark, workspace):
    sold_df = records(
        spark, make_column_overrides("close_date", ["2024-03-01", "04/02/2024", "TBD"])
    )
    incremental.write_partitioned_by_month(workspace, SOLD, sold_df)
    stored_df = workspace.stage("by_month", SOLD).read()
    april_df = stored_df.filter("year_month = '2024-04'").select("row_id")
    assert rows(april_df) == [
        (2,)
    ] and "PartitionFilters: [isnotnull(year_month" in collect_and_get_plan(april_df)
    assert (
        stored_df.count() == 3 and ("close_date", "timestamp_ntz") in stored_df.dtypes
    )


def test_merge_sales_rebuilds_only_affected_months_and_is_idempotent(spark, workspace):
    history_df = sales(
        spark, make_column_overrides("close_date", ["2024-01-05", "2024-02-05", "TBD"])
    )
    late_sale = {"close_date": "2024-01-20", "close_price": 310_000}
    delivery_df = sales(
        spark, [late_sale, {"close_date": "2024-03-05"}, {"close_date": None}]
    )
    incremental.merge_sales(workspace, history_df, delivery_no=0)
    february_files = list_data_files(
        f"{workspace.stage_path('monthly_sales')}/data/part={2024 * 12 + 1}"
    )
    for _ in range(2):
        monthly_df = incremental.merge_sales(workspace, delivery_df, delivery_no=1)
        assert_same_rows(
            rows(
                monthly_df,
                "year_month",
                "sales_count",
                "added_sales",
                "median_close_price",
                "rebuilt",
            ),
            [
                ("2024-01", 2, 1, 410_000.0, True),
                ("2024-02", 1, 0, 510_000.0, False),
                ("2024-03", 1, 1, 510_000.0, True),
                (None, 2, 1, 510_000.0, True),
            ],
        )
    assert february_files and february_files <= list_data_files(
        workspace.stage_path("monthly_sales")
    )


def test_corrected_delivery_retracts_sales_from_removed_months(spark, workspace):
    def merge_and_count(delivery_no, *close_dates):
        monthly_df = incremental.merge_sales(
            workspace,
            sales(spark, make_column_overrides("close_date", close_dates)),
            delivery_no,
        )
        return dict(rows(monthly_df, "year_month", "sales_count"))

    merge_and_count(0, "2024-02-05")
    assert merge_and_count(1, "2024-02-06", "2024-03-05", "2024-04-05") == {
        "2024-02": 2,
        "2024-03": 1,
        "2024-04": 1,
    }
    assert merge_and_count(1, "2024-03-05") == {"2024-02": 1, "2024-03": 1}


def test_merge_listings_does_not_read_or_rewrite_other_key_ranges(spark, workspace):
    next_range_key = incremental.KEYS_PER_RANGE
    incremental.merge_listings(
        workspace,
        records(spark, make_column_overrides("listing_key", [1, next_range_key])),
    )
    with untouched(workspace, "current_listings", 0):
        correction = {
            "row_id": 9,
            "listing_key": next_range_key,
            "source_file": "b.csv",
        }
        incremental.merge_listings(workspace, records(spark, [correction]))
    assert sorted(
        rows(incremental.current_listings(workspace).read(), "row_id", "deliveries")
    ) == [(1, 1), (9, 2)]


FILES = {
    "a.csv": [{"row_id": 1, "listing_key": 7}, {"row_id": 2, "listing_key": None}],
    "b.csv": [{"row_id": 3, "listing_key": 7}, {"row_id": 4, "listing_key": 8}],
    "c.csv": [{"row_id": 5, "listing_key": 7, "list_price": NAN}],
}
EXPECTED_CURRENT_ROWS = [
    (7, 5, "c.csv", "a.csv", 3, None),
    (8, 4, "b.csv", "b.csv", 1, 500_000.0),
]


def merge_files(spark, workspace, *file_names):
    batch_df = records(
        spark,
        [
            {**override, "source_file": name}
            for name in file_names
            for override in FILES[name]
        ],
    )
    incremental.merge_listings(workspace, batch_df)
    current_df = incremental.current_listings(workspace).read()
    lineage_columns = ("row_id", "source_file", "first_source_file", "deliveries")
    return sorted(rows(current_df, "listing_key", *lineage_columns, "list_price"))


def read_quarantined_rows(workspace):
    return rows(
        workspace.batches("quarantined_listings", RECORD_SCHEMA).read(), "row_id"
    )


def test_merge_listings_is_order_independent_and_idempotent(spark, workspace):
    merge_files(spark, workspace, "c.csv", "a.csv")
    assert merge_files(spark, workspace, "a.csv", "b.csv") == EXPECTED_CURRENT_ROWS
    assert merge_files(spark, workspace, "b.csv") == EXPECTED_CURRENT_ROWS
    assert (
        read_quarantined_rows(workspace) == [(2,)]
        and incremental.current_listings(workspace).version() == 2
    )


def test_interrupted_merge_is_not_committed(spark, workspace, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rows_before = merge_files(spark, workspace, "c.csv")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "write", raise_interrupted)
        merge_files(spark, workspace, "a.csv")
    assert merge_files(spark, workspace, "c.csv") == rows_before
    merge_files(spark, workspace, "b.csv")
    assert merge_files(spark, workspace, "a.csv") == EXPECTED_CURRENT_ROWS
    assert read_quarantined_rows(workspace) == [(2,)]
