"""Query entry points that run the jobs against a directory of loaded tables.

Each runs its job in a new workspace in the shared directory and returns the main columns of the
output. To choose the output directory, call the job directly.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits.steps import PRICE_FEATURES, SALE_METRICS
from hearthline.concurrency import for_each_dataset
from hearthline.dashboards.public import PUBLIC_KEYS
from hearthline.frames import (
    aggregate,
    filter_not_null,
    stack,
    union_with_label,
    with_columns,
)
from hearthline.functions.dates import extract_delivery_month
from hearthline.functions.literals import literal
from hearthline.operators.districts import locate_in_districts, explode_districts
from hearthline.operators.quality import COORDINATE_FLAGS, ROOM_FLAGS, TIMELINE_FLAGS
from hearthline.operators.ranking import sort_descending
from hearthline.plans import (
    area_report,
    exports,
    incremental,
    preparation,
    restatements,
)
from hearthline.plans.full_run import run_all
from hearthline.plans.workspace import Workspace
from hearthline.schema import DATASETS, LISTINGS, SOLD, Dataset
from hearthline.scratch import materialize, new_scratch_path
from hearthline.sources.archive import unpack_files, unpack_lines
from hearthline.sources.boundaries import summarize_boundaries
from hearthline.sources.delivery import LEGACY_FEED, MONTHLY_FEED, FeedConfig
from hearthline.sources.extracts import KNOWN_COLUMNS, ExtractFiles, load_records
from hearthline.sources.replay import split_into_batches
from hearthline.sources.tables import MarketTables


def _prepare_delivery_folder(tables: MarketTables) -> str:
    folder = new_scratch_path(tables.spark, "delivery")
    unpack_lines(tables.read("extract_lines"), folder)
    return folder


def load_extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered sales and listing records, with row IDs assigned in load order."""
    tables = MarketTables(spark, data_dir)
    lines = tables.read("extract_lines")
    loaded = tables.per_dataset(
        lambda dataset: load_records(
            ExtractFiles(MONTHLY_FEED.selected(lines, dataset))
        )
    )
    return loaded.select("dataset", "row_id", "source_file", *KNOWN_COLUMNS)


def validate_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validation reports for residential records and enrich each record with its monthly mortgage rate."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "validate")
    rates = tables.monthly_rates
    enriched = tables.per_dataset(
        lambda dataset: preparation.validate_and_enrich(
            workspace, dataset, tables.residential(dataset), rates
        )
    )
    return enriched.select(
        "dataset", "row_id", "listing_key", "year_month", "rate_30yr_fixed"
    )


def clean_and_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns and invalid records, then write the rest with calendar, price and days-on-market features."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "clean")
    clean = tables.per_dataset(
        lambda dataset: preparation.clean_and_engineer(
            workspace, dataset, tables.residential(dataset)
        )
    )
    calendar_columns = [
        "close_year",
        "close_month",
        "close_quarter",
        "list_year",
        "list_month",
    ]
    return clean.select(
        "dataset", "row_id", *calendar_columns, *PRICE_FEATURES, "dom_bucket"
    )


def add_school_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join clean sales and listings to unified school districts and write the result."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "districts")
    index = preparation.prepare_districts(workspace, tables.read("school_districts"))
    with_districts = tables.per_dataset(
        lambda dataset: preparation.add_school_districts(
            workspace, dataset, tables.clean(dataset), index
        )
    )
    return with_districts.select("dataset", "row_id", "district_id", "district_name")


def flag_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quality flags and sale durations to the stored clean tables, and export five segment tables."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "flags")

    def flag_dataset(dataset: Dataset) -> DataFrame:
        workspace.stage(preparation.CLEAN, dataset).write(tables.clean(dataset))
        flagged = preparation.flag_in_place(workspace, dataset, preparation.CLEAN)
        if dataset == SOLD:
            exports.export_segments(workspace, flagged)
        return flagged

    flag_columns = [*COORDINATE_FLAGS, *ROOM_FLAGS, *TIMELINE_FLAGS]
    return tables.per_dataset(flag_dataset).select(
        "dataset", "row_id", *flag_columns, "yr_mo", *SALE_METRICS
    )


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales outside the IQR fences of five metrics, and write the flagged and trimmed tables."""
    flagged = preparation.detect_outliers(
        Workspace.fresh(spark, "outliers"), MarketTables(spark, data_dir).sales
    )
    return flagged.select(
        "row_id", *(name for name in flagged.columns if name.endswith("_outlier_flag"))
    )


def _prepare_export_inputs(
    tables: MarketTables, sales: DataFrame, columns: list[str]
) -> tuple[DataFrame, ...]:
    """Return sales, listings and sales exploded by district, materializing the inputs once per export."""
    inputs = {
        SOLD: locate_in_districts(
            tables.with_rate(sales), tables.district_index
        ).select(*columns, "districts"),
        LISTINGS: tables.listings.select("year_month", "listing_key", "list_price"),
    }
    materialized = for_each_dataset(
        tables.spark, lambda dataset: materialize(inputs[dataset])
    )
    return (
        materialized[SOLD],
        materialized[LISTINGS],
        explode_districts(materialized[SOLD]),
    )


def market_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten market tables and return a manifest of their row counts and sales totals."""
    tables = MarketTables(spark, data_dir)
    inputs = _prepare_export_inputs(tables, tables.sales, exports.MARKET_COLUMNS)
    exported = exports.export_market_tables(Workspace.fresh(spark, "market"), *inputs)
    return exports.build_manifest(exported, "counted_sales", ["sales_count", "count"])


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine dashboard tables and return a manifest of their row counts and record totals."""
    tables = MarketTables(spark, data_dir)
    inputs = _prepare_export_inputs(
        tables, tables.trimmed_sales, exports.DASHBOARD_COLUMNS
    )
    exported = exports.export_dashboard_tables(
        Workspace.fresh(spark, "dashboards"), *inputs
    )
    count_columns = [
        "closed_sales_count",
        "units_sold",
        "homes_sold",
        "new_listings_count",
    ]
    return exports.build_manifest(exported, "counted_records", count_columns)


def export_sold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean sales to CSV and read them back, to show that numbers, dates and special characters round-trip."""
    reloaded = exports.export_records(
        Workspace.fresh(spark, "export"), "sold", MarketTables(spark, data_dir).sales
    )
    value_columns = [
        "year_month",
        "close_date",
        "listing_contract_date",
        "close_price",
        "living_area",
    ]
    text_columns = ["postal_code", "city", "list_office_name", "public_remarks"]
    string_casts = {
        name: f"string({name})" for name in ("close_date", "listing_contract_date")
    }
    return with_columns(reloaded, **string_casts).select(
        "row_id", *value_columns, *text_columns
    )


def extracts_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from monthly CSV files to all 24 tables, and return the exported combined trends."""
    tables = MarketTables(spark, data_dir)
    workspace = run_all(
        _prepare_delivery_folder(tables),
        new_scratch_path(spark, "full-run"),
        tables.read("weekly_rates"),
        tables.read("school_districts"),
    )
    column_types = {
        "median_close_price": "double",
        "mean_dom": "double",
        "median_price_per_sqft": "double",
        "median_close_to_orig_list_ratio": "double",
        "avg_rate_30yr_fixed": "double",
        "closed_sales_count": "bigint",
        "new_listings_count": "bigint",
        "absorption_rate": "double",
    }
    trends = workspace.read_export("dashboards", "combined_trends")
    return trends.selectExpr(
        "year_month",
        *(f"{data_type}({name}) AS {name}" for name, data_type in column_types.items()),
    )


def store_stage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed residential records partitioned by month, and summarize each stored partition."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "by-month")

    def write_and_describe(dataset: Dataset) -> DataFrame:
        stored = incremental.write_partitioned_by_month(
            workspace, dataset, tables.residential(dataset)
        )
        return incremental.describe_months(stored, dataset)

    return tables.per_dataset(write_and_describe)


def refresh_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the latest sales delivery, merge the latest incrementally and return the monthly table."""
    tables = MarketTables(spark, data_dir)
    workspace = Workspace.fresh(spark, "refresh")
    delivery_month = extract_delivery_month("source_file")
    latest = aggregate(
        tables.read(SOLD.name).select("source_file").distinct(),
        [],
        month=f"max({delivery_month})",
    ).first()
    is_latest = f"({delivery_month} = {literal(latest.month)})"
    incremental.merge_sales(
        workspace, tables.sales.filter(f"{is_latest} IS NOT TRUE"), delivery_no=0
    )
    return incremental.merge_sales(
        workspace, tables.sales.filter(is_latest), delivery_no=1
    )


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all listing files, in three batches, into a table holding the latest version of each listing."""
    listings = MarketTables(spark, data_dir).read(LISTINGS.name)
    workspace = Workspace.fresh(spark, "listings")
    for batch in split_into_batches(listings, "source_file"):
        incremental.merge_listings(workspace, batch)
    current = incremental.current_listings(workspace).read()
    lineage_columns = ["row_id", "source_file", "first_source_file", "deliveries"]
    return current.select(
        "listing_key",
        *lineage_columns,
        "listing_status",
        "list_price",
        "days_on_market",
    )


def backfill_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trimmed monthly metrics as of each past delivery, with restatements against the previous run."""
    tables = MarketTables(spark, data_dir)
    runs = restatements.list_deliveries(tables.read(SOLD.name))
    return restatements.backfill_runs(
        Workspace.fresh(spark, "backfill"), tables.sales, runs
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair or impute flagged coordinates in clean sales and listings, assign districts and write the result."""
    tables = MarketTables(spark, data_dir)
    clean = {dataset: tables.clean(dataset) for dataset in DATASETS}
    repaired = preparation.repair_coordinates(
        Workspace.fresh(spark, "positions"), clean, tables.district_index
    )
    combined = union_with_label(
        "dataset", {dataset.name: table for dataset, table in repaired.items()}
    )
    return combined.select(
        "dataset", "row_id", "position_source", "latitude", "longitude", "district_name"
    )


def public_heat_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export publishable heat map metrics, rolling up cells with fewer than five homes into larger areas."""
    sales = MarketTables(spark, data_dir).stored_trimmed_sales(
        "listing_key", *PUBLIC_KEYS
    )
    return exports.export_public_heat_map(Workspace.fresh(spark, "public"), sales)


def one_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-page market report for the county with the most sales, and return its metrics."""
    tables = MarketTables(spark, data_dir)
    area_column = "county_or_parish"
    sales = tables.stored_trimmed_sales(*area_report.SALE_COLUMNS)
    county_counts = aggregate(
        filter_not_null(sales, area_column), [area_column], sales="count(*)"
    )
    top_county = sort_descending(county_counts, "sales", [area_column]).first()
    if top_county is None:
        return spark.createDataFrame([], area_report.FIGURE_SCHEMA)
    workspace = Workspace.fresh(spark, "report")
    return area_report.write_area_report(
        workspace, sales, tables.listings, area_column, top_county[area_column]
    )
