"""Resumable end-to-end pipeline runs, in which each step reads the previous step's persisted output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.concurrency import for_each_dataset, run_concurrently
from hearthline.frames import aggregate, union_with_label
from hearthline.operators.cleaning import (
    parse_columns,
    filter_residential,
    replace_nan_with_null,
)
from hearthline.operators.outliers import trim_outliers
from hearthline.plans import exports, loading, preparation
from hearthline.plans.journal import RunJournal
from hearthline.plans.workspace import Workspace
from hearthline.schema import DATASETS, RAW_SCHEMA, LISTINGS, SOLD, Dataset
from hearthline.sources.boundaries import read_boundary_files
from hearthline.sources.delivery import MONTHLY_FEED, FeedConfig
from hearthline.sources.rates import read_rate_file
from hearthline.sources.tables import clean_records


def run_from_files(
    spark: SparkSession,
    delivery_dir: str,
    rates_file: str,
    boundaries_path: str,
    output_dir: str,
    feed: FeedConfig = MONTHLY_FEED,
    resume: bool = False,
) -> Workspace:
    """Call ``run_all`` with rates read from a downloaded CSV file and districts read from GeoJSON."""
    districts = loading.store_boundaries(
        Workspace(spark, output_dir), read_boundary_files(spark, boundaries_path)
    )
    return run_all(
        delivery_dir,
        output_dir,
        read_rate_file(spark, rates_file),
        districts,
        feed,
        resume,
    )


def run_all(
    delivery_dir: str,
    output_dir: str,
    raw_rates: DataFrame,
    districts: DataFrame,
    feed: FeedConfig = MONTHLY_FEED,
    resume: bool = False,
) -> Workspace:
    """Build every stage, report and analysis table from a directory of monthly CSV files.

    Districts are joined once, so a record in two overlapping districts is counted twice downstream.
    A dataset with no files in the feed passes through every step as an empty table.
    A new run overwrites all output; with ``resume``, steps completed by an interrupted run are skipped.
    """
    spark = districts.sparkSession
    workspace = Workspace(spark, output_dir)

    def read_stage(stage: str, dataset: Dataset | None = None) -> DataFrame:
        return workspace.stage(stage, dataset).read()

    def run_on_stage(
        stage: str, job: Callable[..., DataFrame], *lookups: DataFrame
    ) -> None:
        for_each_dataset(
            spark,
            lambda dataset: job(
                workspace, dataset, read_stage(stage, dataset), *lookups
            ),
        )

    def combine() -> None:
        combined = loading.combine_extracts(workspace, delivery_dir, feed)
        for dataset in set(DATASETS) - set(combined):
            workspace.stage(loading.COMBINED, dataset).write(
                spark.createDataFrame([], RAW_SCHEMA)
            )

    def validate() -> None:
        rates = loading.store_rates(workspace, raw_rates)
        parsed = {
            dataset: parse_columns(read_stage(loading.COMBINED, dataset))
            for dataset in DATASETS
        }
        for_each_dataset(
            spark,
            lambda dataset: preparation.validate_and_enrich(
                workspace, dataset, parsed[dataset], rates
            ),
        )

    def join_districts() -> None:
        district_index = preparation.prepare_districts(workspace, districts)
        run_on_stage(
            preparation.CLEAN, preparation.add_school_districts, district_index
        )

    def export() -> None:
        sales, listings = (
            read_stage(preparation.WITH_DISTRICTS, dataset)
            for dataset in (SOLD, LISTINGS)
        )
        trimmed_sales = read_stage(preparation.TRIMMED, SOLD)
        jobs = [
            partial(exports.export_segments, workspace, sales),
            partial(
                exports.export_market_tables,
                workspace,
                sales,
                listings,
                placed_sales=sales,
            ),
            partial(
                exports.export_dashboard_tables,
                workspace,
                trimmed_sales,
                listings,
                placed_sales=trimmed_sales,
            ),
        ]
        run_concurrently(spark, jobs)

    journal = RunJournal(workspace, resume)
    journal.step("combine", combine)
    journal.step("validate", validate)
    journal.step(
        "clean",
        partial(run_on_stage, preparation.WITH_RATES, preparation.clean_and_engineer),
    )
    journal.step("place", join_districts)
    journal.step(
        "flag",
        partial(for_each_dataset, spark, partial(preparation.flag_in_place, workspace)),
    )
    journal.step(
        "trim",
        lambda: preparation.detect_outliers(
            workspace, read_stage(preparation.WITH_DISTRICTS, SOLD)
        ),
    )
    journal.step("export", export)
    return workspace


def run_sale_stages(
    workspace: Workspace, sold: DataFrame, resume: bool = False
) -> DataFrame:
    """Write the 'residential', 'clean' and 'trimmed' stages from loaded sales, and return control totals for each."""
    residential, clean, trimmed = (
        workspace.stage(name, SOLD) for name in ("residential", "clean", "trimmed")
    )
    journal = RunJournal(workspace, resume)
    journal.step(
        "residential",
        lambda: residential.write(replace_nan_with_null(filter_residential(sold))),
    )
    journal.step("clean", lambda: clean.write(clean_records(residential.read(), SOLD)))
    journal.step("trimmed", lambda: trimmed.write(trim_outliers(clean.read())))

    control_totals = {
        name: aggregate(
            workspace.stage(name, SOLD).read(),
            [],
            row_count="count(*)",
            distinct_rows="count(DISTINCT row_id)",
            total_close_price="coalesce(sum(close_price), 0)",
            finished_in_run=str(attempt),
        )
        for name, attempt in journal.finished_in.items()
    }
    return union_with_label("stage", control_totals)
