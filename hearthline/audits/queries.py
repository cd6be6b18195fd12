"""Audit queries over a directory of loaded tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthline.audits import deliveries, profiles, steps
from hearthline.operators.districts import add_district, locate_in_districts
from hearthline.operators.outliers import (
    OUTLIER_FIELDS,
    compute_fences,
    flag_outliers,
    find_peer_outliers,
    trim_until_stable,
)
from hearthline.operators.quality import add_quality_flags
from hearthline.schema import DATE_COLUMNS, SOLD
from hearthline.scratch import materialize
from hearthline.sources.delivery import MONTHLY_FEED
from hearthline.sources.extracts import ExtractFiles
from hearthline.sources.tables import MarketTables

log = logging.getLogger(__name__)


def extract_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file with its load status and record counts before and after the residential filter."""
    file_report = materialize(
        deliveries.count_records_per_file(
            MarketTables(spark, data_dir).read("extract_lines")
        )
    )
    for totals in deliveries.summarize_by_dataset(file_report).collect():
        log.info("delivered: %s", totals.asDict())
    return file_report


def extract_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are present in or missing from the delivered files, with each column's inferred type."""
    return deliveries.profile_headers(
        MarketTables(spark, data_dir).read("extract_lines")
    )


def type_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key numeric and date columns of delivered records and count parse failures per record."""
    extracts = ExtractFiles(
        MONTHLY_FEED.selected(MarketTables(spark, data_dir).read("extract_lines"))
    )
    records = extracts.known_records(
        "listing_key",
        "postal_code",
        *profiles.get_pricing_columns(SOLD),
        "latitude",
        "longitude",
        *DATE_COLUMNS,
    )
    return deliveries.parse_with_error_counts(records).selectExpr(
        f"{MONTHLY_FEED.dataset} AS dataset", "*"
    )


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing keys delivered more than once (duplicates or corrections), which monthly tables double-count."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: deliveries.find_duplicate_keys(tables.read(dataset.name))
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's clean-record completeness after every delivery, showing how final recent months are."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: deliveries.compute_reporting_lag(tables.clean(dataset))
    )


def property_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per property type, showing which spellings the residential filter keeps or drops."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: profiles.profile_property_types(tables.read(dataset.name))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the residential records and flag columns too sparse to keep."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: profiles.missing_values(tables.residential(dataset))
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, exact quartiles and mean of the key numeric columns before cleaning."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: profiles.summarize_key_metrics(tables.typed(dataset), dataset)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residential records removed by and remaining after each validity rule, in rule order."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: steps.cleaning_funnel(tables.residential(dataset), dataset)
    )


def feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, median and mean of the seven numeric features derived for sales."""
    return steps.feature_check(MarketTables(spark, data_dir).sales)


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales with a listing-to-contract duration, along with its source dates."""
    return steps.feature_sample(MarketTables(spark, data_dir).sales)


def dom_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean sales and listings per days-on-market bucket."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: steps.dom_distribution(tables.clean(dataset))
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean records with each timeline, coordinate and room-count flag."""
    tables = MarketTables(spark, data_dir)
    return tables.per_dataset(
        lambda dataset: steps.count_quality_flags(
            add_quality_flags(tables.clean(dataset), dataset)
        )
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean records missing a rate, coordinates or a district, and those matching multiple districts."""
    tables = MarketTables(spark, data_dir)
    index = tables.district_index
    coverage = tables.per_dataset(
        lambda dataset: steps.enrichment_coverage(
            locate_in_districts(tables.with_rate(tables.clean(dataset)), index)
        )
    )
    return coverage.withColumnRenamed("row_count", "valid_rows")


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unified school districts by sales count and the top ten by listing count."""
    tables = MarketTables(spark, data_dir)
    index = tables.district_index
    top_counts = tables.per_dataset(
        lambda dataset: steps.get_top_districts(
            add_district(tables.clean(dataset), index)
        )
    )
    rank = "row_number() OVER (PARTITION BY dataset ORDER BY row_count DESC, district_name)"
    return top_counts.selectExpr(
        "dataset", f"{rank} AS rank_no", "district_name", "row_count"
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and flagged sales counts for the five outlier fields."""
    sales = MarketTables(spark, data_dir).sales
    return steps.summarize_outlier_bounds(sales, compute_fences(sales)).drop(
        "value_count"
    )


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales table's row count and medians before and after outlier removal."""
    sales = MarketTables(spark, data_dir).sales
    return steps.outlier_impact(
        flag_outliers(sales, compute_fences(sales)), OUTLIER_FIELDS
    )


def outlier_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of sales with any outlier flag, with none, and with only each field's flag."""
    sales = MarketTables(spark, data_dir).sales
    return steps.count_outlier_flags(
        flag_outliers(sales, compute_fences(sales)), OUTLIER_FIELDS
    )


def local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each sale's county and subtype, which market-wide fences miss."""
    return find_peer_outliers(MarketTables(spark, data_dir).sales)


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each county's close prices with the IQR rule until convergence, and report what remains."""
    return trim_until_stable(
        MarketTables(spark, data_dir).sales, "county_or_parish", "close_price"
    )
