from contextlib import ExitStack
from pathlib import Path

import pytest

from hearthline.operators.districts import index_districts
from hearthline.plans.incremental import KEYS_PER_RANGE
from hearthline.schema import SOLD
from hearthline.sources.replay import BATCH_NUMBERS, BatchReplay, split_into_batches
from hearthline.streaming import intake, matching, totals
from tests.support import (
    DISTRICT_SCHEMA,
    NAN,
    assert_same_rows,
    deliver,
    make_df,
    rows,
    make_square,
    untouched,
)


def delete_last_commit(workspace, query_name):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(workspace.folder, "progress", query_name, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("size", [1, 100])
def test_backfill_delivers_every_row_exactly_once(spark, tmp_path, size):
    source_df = spark.range(size).selectExpr("id", "nullif(id % 10, 0) AS key")
    batches = [rows(batch) for batch in split_into_batches(source_df, "key")]
    assert_same_rows(sum(batches, []), rows(source_df))
    assert sum(len({key for _, key in batch}) for batch in batches) == min(size, 10)

    replay = BatchReplay(source_df, "key", str(tmp_path))
    for batch_no in BATCH_NUMBERS:
        replay.deliver(batch_no)
        delivered_df = spark.read.parquet(replay.inbox, recursiveFileLookup=True)
        assert_same_rows(rows(delivered_df), sum(batches[: batch_no + 1], []))


def test_ingests_each_file_once_despite_schema_drift(workspace, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "Sold1.csv").write_text(
        'City,PropertyType\n"Ash\nby",Residential\nBrook,Land\n'
    )
    intake.ingest_extracts(workspace, str(inbox))
    delete_last_commit(workspace, "ingested")
    (inbox / "Sold2.csv").write_text("PropertyType,Unheard,City\nResidential,1,Cove\n")
    (inbox / "Sold2_filled.csv").write_text("PropertyType\nResidential\n")
    for _ in range(2):
        intake.ingest_extracts(workspace, str(inbox))
    ingested_rows = rows(
        intake.get_ingested_table(workspace, SOLD).read(), "source_file", "city"
    )
    assert sorted(ingested_rows) == [("Sold1.csv", "Ash\nby"), ("Sold2.csv", "Cove")]


def test_enrich_sales_appends_exactly_once_and_counts_dropped_rows(
    spark, workspace, tmp_path
):
    inbox = tmp_path / "inbox"
    rates_df = make_df(
        spark, "year_month string, rate_30yr_fixed double", [("2024-03", 6.75)]
    )
    index = index_districts(
        make_df(
            spark,
            DISTRICT_SCHEMA,
            [(1, "North", "Unified", [[make_square(-119, 34, 1)]])],
        )
    )
    deliver(inbox, "first", [{}, {"close_price": NAN}, {"property_type": None}])
    counts = intake.enrich_sales(workspace, str(inbox), rates_df, index)
    assert counts == {"arrived": 3, "not_residential": 1, "invalid": 1}
    delete_last_commit(workspace, intake.ENRICHED_SALES)
    deliver(
        inbox, "late", [{"row_id": 9, "close_date": "1970-01-01", "latitude": None}]
    )
    intake.enrich_sales(workspace, str(inbox), rates_df, index)
    enriched_df = spark.read.parquet(workspace.stage_path(intake.ENRICHED_SALES))
    assert sorted(rows(enriched_df, "row_id", "district_name", "rate_30yr_fixed")) == [
        (1, "North", 6.75),
        (9, None, None),
    ]


def test_late_sale_updates_its_month_after_far_future_event(workspace, tmp_path):
    inbox = tmp_path / "inbox"
    deliver(
        inbox,
        "first",
        [{"close_price": 100}, {"close_date": "2042-01-01"}, {"close_date": None}],
    )
    totals.track_county_trends(workspace, str(inbox))
    deliver(inbox, "late", [{"close_price": 200, "days_on_market": 30}])
    totals.track_county_trends(workspace, str(inbox))
    delete_last_commit(workspace, totals.COUNTY_TRENDS)
    totals.track_county_trends(workspace, str(inbox))
    assert_same_rows(
        rows(
            totals.get_monthly_table(workspace, totals.COUNTY_TRENDS)
            .read()
            .drop("county_or_parish")
        ),
        [
            ("2024-03", 2, 300.0, 150.0, 25.0),
            ("2042-01", 1, 510_000.0, 510_000.0, 20.0),
            (None, 1, 510_000.0, 510_000.0, 20.0),
        ],
    )


def test_absorption_stays_up_to_date_when_one_stream_lags(workspace, tmp_path):
    listings_dir = tmp_path / "listings"
    sales_dir = tmp_path / "sales"

    def run_and_collect():
        totals.track_absorption(workspace, str(listings_dir), str(sales_dir))
        return rows(totals.get_monthly_table(workspace, totals.ABSORPTION).read())

    listings_dir.mkdir()
    deliver(sales_dir, "first", [{}])
    assert run_and_collect() == [("2024-03", 0, 1, None)]
    delete_last_commit(workspace, totals.ABSORPTION)
    deliver(listings_dir, "first", [{"listing_contract_date": "2024-03-09"}] * 3)
    assert run_and_collect() == [("2024-03", 3, 1, 0.3333)]
    assert workspace.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_quality_metrics_are_aggregated_per_file_across_batches(workspace, tmp_path):
    inbox = tmp_path / "inbox"
    on_time = {"listing_contract_date": "2024-03-09"}
    batches = {
        "first": [{}, {"property_type": "Land", "latitude": None}],
        "second": [
            {**on_time, "list_price": None, "latitude": NAN},
            {"listing_contract_date": "TBD"},
        ],
    }
    for batch_name, overrides in batches.items():
        deliver(inbox, batch_name, overrides)
        intake.monitor_quality(workspace, str(inbox))
    assert rows(intake.get_delivery_quality_table(workspace).read()) == [
        ("Sold202403_00.csv", 4, 3, 1, 1, 1, 1)
    ]


def test_correction_retracts_previous_version_from_office_totals(workspace, tmp_path):
    inbox = tmp_path / "inbox"

    def process_batch(batch_name, *versions):
        columns = ("listing_key", "row_id", "list_office_name", "close_price")
        deliver(
            inbox, batch_name, [dict(zip(columns, version)) for version in versions]
        )
        totals.track_office_totals(workspace, str(inbox))
        return sorted(rows(workspace.stage(totals.OFFICE_TOTALS).read()))

    assert process_batch(
        "first", (1, 10, "A", 1e15), (2, 20, "A", 0.25), (None, 21, "A", 5)
    ) == [("A", 2, 1e15 + 0.25)]
    assert process_batch("moved", (1, 30, "B", 100), (2, 5, "C", 7)) == [
        ("A", 1, 0.25),
        ("B", 1, 100),
    ]
    delete_last_commit(workspace, totals.OFFICE_TOTALS)
    assert process_batch("voided", (2, 40, "A", NAN)) == [("B", 1, 100)]


def test_matches_each_pair_once_regardless_of_arrival_order(workspace, tmp_path):
    listings_dir = tmp_path / "listings"
    sales_dir = tmp_path / "sales"
    deliver(sales_dir, "first", [{"row_id": 1, "listing_key": 7}])
    deliver(
        listings_dir, "first", [{"row_id": 11, "listing_key": 8, "list_price": NAN}]
    )
    matching.match_listings_to_sales(workspace, str(listings_dir), str(sales_dir))
    deliver(
        sales_dir,
        "second",
        [{"row_id": 2, "listing_key": 8}, {"row_id": 3, "listing_key": 7}],
    )
    dates = {12: "2023-03-02", 13: "2023-03-01", 14: "2024-03-02"}
    late_rows = [
        {"row_id": row_id, "listing_key": 7, "listing_contract_date": date}
        for row_id, date in dates.items()
    ]
    deliver(listings_dir, "second", late_rows)
    matching.match_listings_to_sales(workspace, str(listings_dir), str(sales_dir))
    delete_last_commit(workspace, "listing_sale_matches")
    matching.match_listings_to_sales(workspace, str(listings_dir), str(sales_dir))
    assert sorted(
        rows(matching.get_matches_table(workspace).read().drop("batch_no"))
    ) == [
        (11, 2, 8, 51, None),
        (12, 1, 7, 365, 10_000.0),
        (12, 3, 7, 365, 10_000.0),
    ]


def test_join_key_skewed_on_both_sides_matches_all_pairs_across_tasks(
    workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(matching, "PAIRS_PER_TASK", 50)
    deliver(tmp_path / "inbox", "first", [{"listing_key": 7}] * 20)
    matching.match_listings_to_sales(
        workspace, str(tmp_path / "inbox"), str(tmp_path / "inbox")
    )
    matched_pairs = rows(
        matching.get_matches_table(workspace).read(), "listing_row_id", "sale_row_id"
    )
    assert sorted(matched_pairs) == [
        (listing, sale) for listing in range(1, 21) for sale in range(1, 21)
    ]


MARCH_2024 = 2024 * 12 + 2


def match_both_ways(workspace, inbox):
    matching.match_listings_to_sales(workspace, inbox, inbox)


@pytest.mark.parametrize(
    "job, stages, part",
    [
        (
            totals.track_county_trends,
            ["price_counts", totals.COUNTY_TRENDS],
            MARCH_2024,
        ),
        (totals.track_office_totals, ["sale_versions"], 0),
        (intake.monitor_quality, [intake.DELIVERY_QUALITY], MARCH_2024),
        (match_both_ways, ["listing_sale_events"], 0),
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    workspace, tmp_path, job, stages, part
):
    inbox = tmp_path / "inbox"
    deliver(inbox, "march", [{}])
    job(workspace, str(inbox))
    april_row = {
        "row_id": 2,
        "listing_key": KEYS_PER_RANGE,
        "close_date": "2024-04-02",
        "source_file": "Sold202404.csv",
    }
    deliver(inbox, "april", [april_row])
    with ExitStack() as stack:
        for stage in stages:
            stack.enter_context(untouched(workspace, stage, part))
        job(workspace, str(inbox))
