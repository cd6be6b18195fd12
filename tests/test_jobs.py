"""Tests for stage jobs and end-to-end pipeline runs. All extracts are synthetic."""

import csv
import json
import re
from pathlib import Path

import pytest

from hearthline import cli
from hearthline.frames import MissingColumnError
from hearthline.plans import exports, full_run, preparation
from hearthline.plans.workspace import Workspace
from hearthline.schema import FIELDS, SOLD
from hearthline.sources.delivery import LEGACY_FEED
from tests.support import (
    DISTRICT_SCHEMA,
    list_data_files,
    make_df,
    read_csv_folder,
    make_record_rows,
    records,
    report,
    rows,
    sales,
    make_square,
    make_column_overrides,
)


def test_cleaning_drops_and_reports_sparse_columns(spark, workspace):
    clean_df = preparation.clean_and_engineer(
        workspace, SOLD, records(spark, [{}, {"close_price": 0}])
    )
    assert (
        clean_df.count() == 1
        and "price_per_sqft" in clean_df.columns
        and "tax_year" not in clean_df.columns
    )
    assert "tax_year" in [
        row["column_name"] for row in report(workspace, "sold_dropped_columns")
    ]
    assert report(workspace, "sold_cleaning_funnel")[0]["rows_removed"] == "1"


def test_cleaning_raises_when_required_column_is_too_sparse(spark, workspace):
    with pytest.raises(MissingColumnError, match="living_area"):
        preparation.clean_and_engineer(
            workspace,
            SOLD,
            records(spark, make_column_overrides("living_area", [None] * 10 + [900])),
        )


def test_flag_in_place_is_idempotent(spark, workspace):
    same_day_contract = {"purchase_contract_date": "2024-03-01 10:00:00"}
    workspace.stage(preparation.WITH_DISTRICTS, SOLD).write(
        sales(spark, [{}, same_day_contract])
    )
    first_df = preparation.flag_in_place(workspace, SOLD)
    expected = (first_df.dtypes, sorted(rows(first_df)))
    second_df = preparation.flag_in_place(workspace, SOLD)
    assert (second_df.dtypes, sorted(rows(second_df))) == expected
    assert ("close_date", "date") in second_df.dtypes
    assert rows(
        second_df.filter("purchase_after_close_flag"),
        "row_id",
        "contract_to_close_days",
    ) == [(2, -1)]


def test_flagged_sales_equal_trimmed_sales_plus_outliers(spark, workspace):
    sales_df = sales(
        spark, make_column_overrides("days_on_market", [1, 2, 3, 4, 5, 100])
    ).drop("living_area")
    flagged_df = preparation.detect_outliers(workspace, sales_df)
    trimmed_df = workspace.stage(preparation.TRIMMED, SOLD).read()
    assert (
        trimmed_df.columns == flagged_df.columns
        and "living_area_outlier_flag" not in flagged_df.columns
    )
    assert rows(flagged_df.exceptAll(trimmed_df), "row_id") == [(6,)]
    assert list(report(workspace, "sold_outlier_impact")[0].values()) == [
        "row_count",
        "6.0",
        "5.0",
        "-1.0",
    ]


def test_export_segments_skips_segment_with_missing_column(spark, workspace, caplog):
    exported = exports.export_segments(
        workspace, sales(spark, [{}]).drop("mls_area_major")
    )
    assert len(exported) == 4 and "mls_area_major is absent" in caplog.text
    assert rows(exported["segment_by_county"]) == [
        ("Alder", 1, 510_000.0, 20.0, 300.0, 0.98, 1.02)
    ]


def test_resume_skips_completed_stages_and_rebuilds_partially_written_stage(
    spark, workspace, monkeypatch
):
    sold_df = records(
        spark,
        [
            *make_column_overrides("days_on_market", [1, 2, 3, 4, 5, 100, -1]),
            {"property_type": "Land"},
        ],
    )

    def fail_after_partial_write(clean_df):
        clean_df.limit(2).write.parquet(f"{workspace.stage_path('trimmed', SOLD)}/a")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "trim_outliers", fail_after_partial_write)
        full_run.run_sale_stages(workspace, sold_df)
    assert not workspace.stage("trimmed", SOLD).exists()
    clean_files = list_data_files(workspace.stage_path("clean", SOLD))

    summary_columns = ("stage", "row_count", "distinct_rows", "finished_in_run")
    resumed_summary = rows(
        full_run.run_sale_stages(workspace, sold_df, resume=True), *summary_columns
    )
    assert resumed_summary == [
        ("residential", 7, 7, 1),
        ("clean", 6, 6, 1),
        ("trimmed", 5, 5, 2),
    ]
    assert list_data_files(workspace.stage_path("clean", SOLD)) == clean_files
    fresh_summary = rows(
        full_run.run_sale_stages(workspace, sold_df.limit(1)), *summary_columns
    )
    assert fresh_summary == [
        ("residential", 1, 1, 1),
        ("clean", 1, 1, 1),
        ("trimmed", 1, 1, 1),
    ]


def write_extract(path, overrides, fields=FIELDS):
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.writer(csv_file)
        writer.writerow(field.header for field in fields)
        writer.writerows(
            [record.get(field.column) for field in fields]
            for record in make_record_rows(overrides)
        )


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    """Run the CLI on a delivery with one bad sale, then on the corrected one, and return the workspace and CLI args."""
    run_dir = tmp_path_factory.mktemp("run")
    (run_dir / "extracts").mkdir()
    (run_dir / "rates").write_text("date,rate\n2024-03-07,6.5\n2024-03-14,7.0\n")
    districts = {
        "North": make_square(-119, 34, 1),
        "Overlap": make_square(-118.25, 34, 1),
    }
    features = [
        {
            "properties": {"DistrictName": name, "DistrictType": "Unified"},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }
        for name, ring in districts.items()
    ]
    (run_dir / "boundaries").write_text(json.dumps({"features": features}))
    april_sales = [
        {"close_date": "04/02/2024", "longitude": -118.1, "county_or_parish": "Birch"},
        {
            "close_date": "2024-04-09",
            "close_price": "9.9E+06",
            "county_or_parish": "Birch",
        },
        {"close_price": "call agent"},
    ]
    write_extract(run_dir / "extracts/Sold202404.csv", april_sales, fields=FIELDS[::-1])
    write_extract(
        run_dir / "extracts/Listing202403.csv",
        [{}, *make_column_overrides("listing_contract_date", ["2024-03-05"] * 4)],
    )
    cli_args = [
        "run",
        *(
            f"--{name}={run_dir / name}"
            for name in ("extracts", "rates", "boundaries", "output")
        ),
    ]
    for march_sales in ([{"close_date": "1999-03-01"}], [{}, {"close_date": "TBD"}]):
        write_extract(run_dir / "extracts/Sold202403.csv", march_sales)
        cli.main(cli_args)
    return Workspace(spark, str(run_dir / "output")), cli_args


def read_exported_rows(finished_run, name, *columns):
    workspace, _ = finished_run
    return [
        tuple(row[column] for column in columns)
        for row in read_csv_folder(f"{workspace.folder}/{name}")
    ]


def test_full_run_writes_all_tables_and_validation_reports(finished_run):
    workspace, _ = finished_run
    for group, table_count in {"segments": 5, "market": 10, "dashboards": 9}.items():
        assert len(list(Path(workspace.folder, group).iterdir())) == table_count
    for dataset in ("sold", "listings"):
        assert report(workspace, f"{dataset}_missing_values") and report(
            workspace, f"{dataset}_numeric_summary"
        )
        assert [
            row["property_type"]
            for row in report(workspace, f"{dataset}_property_types")
        ] == ["Residential"]


def test_full_run_counts_unparseable_values_as_missing(finished_run):
    workspace, _ = finished_run
    missing_stats, numeric_stats = (
        next(
            row
            for row in report(workspace, f"sold_{name}")
            if row["column_name"] == "close_price"
        )
        for name in ("missing_values", "numeric_summary")
    )
    assert (missing_stats["missing_count"], numeric_stats["value_count"]) == ("1", "4")
    assert workspace.stage(preparation.WITH_RATES, SOLD).read().count() == 5


def test_legacy_run_without_sales_succeeds_and_ignores_stale_sales(
    spark, workspace, tmp_path
):
    workspace.stage("combined", SOLD).write(records(spark, [{}]))
    (tmp_path / "extracts").mkdir()
    write_extract(tmp_path / "extracts/Listing202403.csv", [{}])
    rates_df = make_df(spark, "day string, rate string", [])
    districts_df = make_df(spark, DISTRICT_SCHEMA, [])
    full_run.run_all(
        str(tmp_path / "extracts"),
        workspace.folder,
        rates_df,
        districts_df,
        LEGACY_FEED,
    )
    trends_df = workspace.read_export("dashboards", "combined_trends")
    assert rows(
        trends_df, "year_month", "closed_sales_count", "new_listings_count"
    ) == [("2024-01", "0", "1")]


def test_market_tables_keep_outliers_and_count_each_sale_once_per_district(
    finished_run,
):
    assert read_exported_rows(
        finished_run,
        "market/monthly_price_vs_rate",
        "year_month",
        "avg_rate_30yr",
        "sales_count",
    ) == [
        ("2024-03", "6.75", "1"),
        ("2024-04", "", "3"),
        ("", "", "1"),
    ]
    assert read_exported_rows(
        finished_run, "market/price_by_county", "county_or_parish"
    ) == [("Birch",), ("Alder",)]
    by_district = read_exported_rows(
        finished_run, "market/price_by_district", "district_name", "sales_count"
    )
    assert by_district == [("North", "4"), ("Overlap", "1")]


def test_dashboard_tables_trim_outliers_from_sales_but_not_listings(finished_run):
    columns = (
        "year_month",
        "closed_sales_count",
        "new_listings_count",
        "absorption_rate",
    )
    assert read_exported_rows(finished_run, "dashboards/combined_trends", *columns) == [
        ("2024-01", "0", "1", "0.0"),
        ("2024-03", "1", "4", "0.25"),
        ("2024-04", "2", "0", ""),
        ("", "1", "0", ""),
    ]


def test_office_detail_orders_office_before_agent_and_omits_email(finished_run):
    workspace, _ = finished_run
    columns = workspace.read_export("dashboards", "office_detail").columns
    assert (
        columns[9:12] == ["list_office_name", "list_agent_full_name", "city"]
        and len(columns) == 18
    )


def test_resuming_completed_run_does_not_rewrite_stages(finished_run):
    workspace, cli_args = finished_run
    files_before = list_data_files(workspace.stage_path(preparation.CLEAN, SOLD))
    cli.main([*cli_args, "--resume"])
    assert (
        list_data_files(workspace.stage_path(preparation.CLEAN, SOLD)) == files_before
    )


def test_cli_loads_and_queries_delivered_files(finished_run, tmp_path, capsys):
    _, (_, *input_args, _) = finished_run
    tables_arg = f"--tables={tmp_path / 'tables'}"
    cli.main(["load", *input_args, tables_arg])
    cli.main(
        ["query", "price_by_district", tables_arg, f"--output={tmp_path / 'districts'}"]
    )
    districts = [
        (row["district_name"], row["sales_count"])
        for row in read_csv_folder(tmp_path / "districts")
    ]
    assert districts == [("North", "4"), ("Overlap", "1")]
    cli.main(["query", "monthly_price_vs_rate", tables_arg])
    assert "6.75" in capsys.readouterr().out


def test_cli_writes_filtered_views_and_county_report(finished_run, tmp_path):
    _, (_, extracts_arg, *_) = finished_run
    tables_arg = f"--tables={tmp_path / 'tables'}"
    output_arg = f"--output={tmp_path}"
    cli.main(["load", extracts_arg, tables_arg])
    cli.main(
        [
            "views",
            tables_arg,
            output_arg,
            "--counties",
            "Birch",
            "Nowhere",
            "--year-months",
            "2024-04",
        ]
    )
    assert len(list((tmp_path / "views").iterdir())) == 6
    (month_row,) = read_csv_folder(tmp_path / "views/months")
    assert (month_row["label"], month_row["closed_sales"]) == ("2024-04", "1")

    cli.main(["report", tables_arg, output_arg, "--area=Alder"])
    markdown = (tmp_path / "area_report/report.md").read_text()
    assert re.findall("^## (.*)", markdown, re.MULTILINE) == [
        "Overview",
        "Pricing",
        "Activity",
        "Competition",
        "Takeaways",
    ]
    assert (
        "| all | 5 | 2 | $1,020,000 |" in markdown
        and "| 1 | Acorn Realty | 2 |" in markdown
    )
    assert 3 <= markdown.count("Based on") <= 5 and read_csv_folder(
        tmp_path / "area_report/figures"
    )


def test_cli_list_describes_every_query(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "monthly_dom: How long sold homes" in stdout and ": None" not in stdout
