"""Derived calendar, price and days-on-market columns. Null inputs produce null features."""

import logging

from pyspark.sql import DataFrame

from hearthline.frames import existing_columns, with_columns
from hearthline.functions.arithmetic import percent, safe_divide, round_half_even
from hearthline.functions.dates import elapsed_days, year_month
from hearthline.functions.literals import literal
from hearthline.schema import DATE_COLUMNS, SOLD, Dataset

log = logging.getLogger(__name__)

# Days-on-market bucket labels in ascending order, each mapped to its exclusive lower bound in days.
DOM_BUCKETS = {"0-7 days": 0, "8-30 days": 7, "31-90 days": 30, "90+ days": 90}


def dom_bucket(include_zero: bool = False) -> str:
    """Return SQL for the days-on-market bucket label.

    Zero days usually means a sale entered retroactively, so it maps to null unless ``include_zero`` is set.
    """
    cases = [
        f"WHEN days_on_market > {lower_bound} THEN {literal(label)}"
        for label, lower_bound in reversed(DOM_BUCKETS.items())
    ]
    if include_zero:
        cases.append(f"WHEN days_on_market = 0 THEN {literal(next(iter(DOM_BUCKETS)))}")
    return f"CASE {' '.join(cases)} END"


def add_year_month(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the month in which a sale closed or a listing was signed."""
    return with_columns(records, year_month=year_month(dataset.event_date))


def feature_expressions(
    dataset: Dataset, bucket_zero_days: bool = False
) -> dict[str, str]:
    """Return the SQL expressions used by ``add_features``, keyed by column name."""
    reduction_expr = round_half_even("original_list_price - list_price", 2)
    common_features = {
        "list_year": "year(listing_contract_date)",
        "list_month": "month(listing_contract_date)",
        "price_per_sqft": safe_divide(dataset.price, "living_area", 2),
        "price_reduction": reduction_expr,
        "price_reduction_pct": percent(reduction_expr, "original_list_price", 2),
        "dom_bucket": dom_bucket(bucket_zero_days),
    }
    sold_features = {
        "close_year": "year(close_date)",
        "close_month": "month(close_date)",
        "close_quarter": "quarter(close_date)",
        "list_to_close_ratio": safe_divide("close_price", "list_price", 4),
    }
    return {**sold_features, **common_features} if dataset == SOLD else common_features


def add_features(
    records: DataFrame, dataset: Dataset, bucket_zero_days: bool = False
) -> DataFrame:
    """Add date parts, price per square foot, price reduction and the days-on-market bucket.

    Sales also get ``list_to_close_ratio``, the close price divided by the final list price.
    """
    return with_columns(records, **feature_expressions(dataset, bucket_zero_days))


def add_sale_metrics(sales: DataFrame) -> DataFrame:
    """Add the close month, close-to-original-list ratio, and listing-to-contract and contract-to-close days."""
    contract_date = "purchase_contract_date"
    if contract_date not in sales.columns:
        log.warning("%s is absent, so the durations are null", contract_date)
        contract_date = "CAST(NULL AS timestamp_ntz)"
    return with_columns(
        sales,
        yr_mo=year_month("close_date"),
        close_to_original_list_ratio=safe_divide(
            "close_price", "original_list_price", 4
        ),
        listing_to_contract_days=elapsed_days("listing_contract_date", contract_date),
        contract_to_close_days=elapsed_days(contract_date, "close_date"),
    )


def truncate_to_dates(records: DataFrame) -> DataFrame:
    """Drop the time of day from the date columns, so that they are written as yyyy-MM-dd."""
    return with_columns(
        records,
        **{name: f"date({name})" for name in existing_columns(records, DATE_COLUMNS)},
    )
