"""Audits of each preparation step: rows removed, features derived, flags set and unmatched lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.frames import (
    aggregate,
    existing_columns,
    filter_not_null,
    select_existing,
    with_columns,
)
from hearthline.functions.arithmetic import percent
from hearthline.functions.dates import year_month
from hearthline.functions.literals import literal
from hearthline.operators.cleaning import get_validity_rules
from hearthline.operators.districts import UNIFIED
from hearthline.operators.features import DOM_BUCKETS
from hearthline.operators.outliers import Fences
from hearthline.operators.quality import (
    COORDINATE_FLAGS,
    IS_MISSING_COORDINATES,
    ROOM_FLAGS,
    TIMELINE_FLAGS,
)
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import by_month, sort_descending, load_order_columns
from hearthline.operators.summaries import summarize_columns
from hearthline.schema import LINEAGE_COLUMNS, Dataset

PRICE_FEATURES = (
    "price_per_sqft",
    "list_to_close_ratio",
    "price_reduction",
    "price_reduction_pct",
)
SALE_METRICS = (
    "close_to_original_list_ratio",
    "listing_to_contract_days",
    "contract_to_close_days",
)


def cleaning_funnel(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the rows removed by and remaining after each validity rule. A row counts against its first failed rule."""
    metrics, passed = {}, "true"
    for rule in get_validity_rules(dataset):
        passed_previous = passed
        passed = f"{passed} AND {rule.test}"
        metrics[rule.column] = {
            "rule_no": str(rule.number),
            "rows_removed": f"count_if({passed_previous}) - count_if({passed})",
            "rows_remaining": f"count_if({passed})",
        }
    funnel = summarize_columns(records, "rule_name", metrics)
    return funnel.select("rule_no", "rule_name", "rows_removed", "rows_remaining")


def compute_feature_coverage(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's non-null count, min and max. Min and max are cast to strings to support any type."""
    metrics = {
        name: {
            "value_count": f"count({name})",
            "lowest": f"string(min({name}))",
            "highest": f"string(max({name}))",
        }
        for name in existing_columns(records, features)
    }
    return summarize_columns(records, "feature", metrics)


def feature_check(
    records: DataFrame, features: Sequence[str] = PRICE_FEATURES + SALE_METRICS
) -> DataFrame:
    """Compute the non-null count, median and mean of each numeric feature present in the table."""
    metrics = {
        name: {
            "value_count": f"count({name})",
            "median_value": median(name),
            "mean_value": f"avg({name})",
        }
        for name in existing_columns(records, features)
    }
    return summarize_columns(records, "feature", metrics)


def feature_sample(sales: DataFrame, size: int = 5) -> DataFrame:
    """Return the first sales in load order that have a listing-to-contract duration, for spot checks."""
    sample = (
        filter_not_null(sales, "listing_to_contract_days")
        .orderBy(*load_order_columns(sales))
        .limit(size)
    )
    date_cols = (
        "listing_contract_date",
        "purchase_contract_date",
        "close_date",
        "yr_mo",
    )
    return select_existing(sample, (*LINEAGE_COLUMNS, *date_cols, *SALE_METRICS))


def dom_distribution(records: DataFrame) -> DataFrame:
    """Count records per days-on-market bucket, in bucket order and including empty buckets."""
    metrics = {
        label: {
            "bucket_no": str(bucket_no),
            "row_count": f"count_if(dom_bucket = {literal(label)})",
        }
        for bucket_no, label in enumerate(DOM_BUCKETS, start=1)
    }
    return summarize_columns(records, "dom_bucket", metrics).select(
        "bucket_no", "dom_bucket", "row_count"
    )


def count_flags(records: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Return the count and percentage of records that match each named predicate."""
    metrics = {
        name: {
            "flagged_count": f"count_if({cond})",
            "flagged_percent": percent(f"count_if({cond})", "count(*)"),
        }
        for name, cond in flags.items()
    }
    return summarize_columns(records, "flag_name", metrics)


def count_quality_flags(flagged: DataFrame) -> DataFrame:
    """Run ``count_flags`` on each quality flag in the table, plus rows with and without any coordinate issue."""
    flag_cols = existing_columns(
        flagged, (*TIMELINE_FLAGS, *COORDINATE_FLAGS, *ROOM_FLAGS)
    )
    any_geo_issue = " OR ".join(COORDINATE_FLAGS)
    flags = {column.removesuffix("_flag"): column for column in flag_cols}
    return count_flags(
        flagged,
        {
            **flags,
            "any_geo_issue": any_geo_issue,
            "clean_coords": f"NOT ({any_geo_issue})",
        },
    )


def enrichment_coverage(records: DataFrame) -> DataFrame:
    """Count records missing a rate or a district, for whichever of the two enrichments has been applied.

    District matches come from the array added by ``locate_in_districts``, so overlaps show up as extra joined rows.
    """
    metrics = {"row_count": "count(*)"}
    if "rate_30yr_fixed" in records.columns:
        metrics["without_rate"] = "count_if(rate_30yr_fixed IS NULL)"
    if "districts" in records.columns:
        records = with_columns(records, matches="size(districts)")
        metrics |= {
            "without_coordinates": f"count_if({IS_MISSING_COORDINATES})",
            "in_district": "count_if(matches > 0)",
            "in_no_district": "count_if(matches = 0)",
            "in_several_districts": "count_if(matches > 1)",
            "joined_rows": "coalesce(sum(greatest(matches, 1)), 0)",
        }
    return aggregate(records, [], **metrics)


def count_district_matches(enriched: DataFrame) -> DataFrame:
    """Count rows with and without coordinates, and with and without a district, after ``add_district``."""
    return aggregate(
        enriched,
        [],
        with_coordinates=f"count_if(NOT {IS_MISSING_COORDINATES})",
        without_coordinates=f"count_if({IS_MISSING_COORDINATES})",
        matched="count(district_id)",
        unmatched="count_if(district_id IS NULL)",
    )


def count_district_types(districts: DataFrame) -> DataFrame:
    """Count the loaded districts and how many of them are unified."""
    return aggregate(
        districts,
        [],
        loaded="count(*)",
        unified=f"count_if(district_type = '{UNIFIED}')",
    )


def get_top_districts(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top district names by row count."""
    counts = aggregate(
        enriched, ["district_name"], row_count="count(district_name)"
    ).filter("row_count > 0")
    return sort_descending(counts, "row_count", ["district_name"], limit)


def summarize_outlier_bounds(
    sales: DataFrame, fences: Mapping[str, Fences]
) -> DataFrame:
    """Return each field's quartiles and IQR fences, with the count and percentage of sales outside the fences."""
    metrics = {
        field: {
            "value_count": f"count({field})",
            **{
                name: f"double({literal(value)})"
                for name, value in bounds._asdict().items()
            },
            "flagged_count": f"count_if({bounds.exclude(field)})",
            "flagged_percent": percent(
                f"count_if({bounds.exclude(field)})", "count(*)"
            ),
        }
        for field, bounds in fences.items()
    }
    return summarize_columns(sales, "field_name", metrics)


def count_outlier_flags(flagged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count sales with any outlier flag, with none, and with only each field's flag."""
    flag_count = " + ".join(f"int({field}_outlier_flag)" for field in fields)
    flags = {"any_outlier": "any_outlier_flag", "no_outlier": "NOT any_outlier_flag"}
    flags |= {
        f"only_{field}": f"{field}_outlier_flag AND {flag_count} = 1"
        for field in fields
    }
    return count_flags(flagged, flags).toDF("flag_name", "sales_count", "sales_percent")


def outlier_impact(flagged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compare the sales count and each field's median before and after outlier removal."""
    row_counts = {
        "before_value": "double(count(*))",
        "after_value": "double(count_if(NOT any_outlier_flag))",
    }
    medians = {
        field: {
            "before_value": median(field),
            "after_value": median(f"if(any_outlier_flag, NULL, {field})"),
        }
        for field in fields
    }
    impact = summarize_columns(flagged, "metric", {"row_count": row_counts, **medians})
    return with_columns(impact, difference="after_value - before_value")


def summarize_rates(weekly_rates: DataFrame) -> DataFrame:
    """Return the number of valid weeks and months in the rate series, with its date and rate ranges."""
    return aggregate(
        weekly_rates,
        [],
        week_count="count(*)",
        month_count=f"count(DISTINCT {year_month('observation_date')})",
        first_date="min(observation_date)",
        last_date="max(observation_date)",
        lowest_rate="min(rate_30yr_fixed)",
        highest_rate="max(rate_30yr_fixed)",
    )


def get_recent_rates(monthly_rates: DataFrame, months: int = 6) -> DataFrame:
    """Return the most recent months of the rate series in chronological order."""
    return by_month(sort_descending(monthly_rates, "year_month", [], months))
