"""Outlier detection using the interquartile range (IQR): global, per peer group, or iterative."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.frames import (
    aggregate,
    existing_columns,
    filter_not_null,
    stack,
    explode_variants,
    with_columns,
)
from hearthline.functions.arithmetic import coalesce_false
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import Quantile, median
from hearthline.operators.summaries import summarize, summarize_columns
from hearthline.scratch import materialize, materialize_with_metric, release

log = logging.getLogger(__name__)

# Columns checked for outliers market-wide and within peer groups, respectively.
OUTLIER_FIELDS = (
    "close_price",
    "living_area",
    "days_on_market",
    "price_per_sqft",
    "list_to_close_ratio",
)
PEER_FIELDS = (
    "close_price",
    "living_area",
    "days_on_market",
    "price_per_sqft",
    "close_to_original_list_ratio",
)

# Distance from the quartiles to the fences, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """A field's quartiles and Tukey fences; all None if the field has no values."""

    q1: float | None = None
    q3: float | None = None
    iqr: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, iqr_multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        if q1 is None or q3 is None:
            return cls()
        iqr = q3 - q1
        return cls(q1, q3, iqr, q1 - iqr_multiplier * iqr, q3 + iqr_multiplier * iqr)

    def exclude(self, value: str) -> str:
        """Return a SQL predicate for values strictly outside the fences. Nulls are not outliers."""
        return coalesce_false(
            f"{value} < {literal(self.lower_fence)} OR {value} > {literal(self.upper_fence)}"
        )


def _quartile_measures(value: str) -> dict[str, Quantile]:
    return {"q1": Quantile(value, 0.25), "q3": Quantile(value, 0.75)}


def _add_fences(quartiles_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    margin = f"{iqr_multiplier}D * (q3 - q1)"
    return with_columns(
        quartiles_df, lower_fence=f"q1 - {margin}", upper_fence=f"q3 + {margin}"
    )


def _unpivot_fields(
    sales: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    return explode_variants(
        sales,
        id_cols,
        [
            {"field_name": literal(field), "field_value": f"double({field})"}
            for field in fields
        ],
    )


def compute_group_fences(
    sales: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute quartiles and fences for each group and ``field_name``."""
    quartiles_df = summarize(
        _unpivot_fields(sales, group_cols, fields),
        [*group_cols, "field_name"],
        _quartile_measures("field_value"),
    )
    return _add_fences(quartiles_df, iqr_multiplier)


def compute_fences(
    sales: DataFrame,
    fields: Sequence[str] = OUTLIER_FIELDS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> dict[str, Fences]:
    """Compute each field's fences from its exact quartiles over the whole table, skipping absent fields.

    The fences are collected to the driver, so applying them requires no join.
    """
    available_fields = existing_columns(sales, fields)
    for field in fields:
        if field not in available_fields:
            log.warning("%s is absent, so it is not checked for outliers", field)
    if not available_fields:
        return {}
    quartiles_df = summarize_columns(
        sales, "field", {field: _quartile_measures(field) for field in available_fields}
    )
    return {
        field: Fences.around(q1, q3, iqr_multiplier)
        for field, q1, q3 in quartiles_df.collect()
    }


def flag_outliers(sales: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Add ``<field>_outlier_flag`` for every field in ``fences``, and ``any_outlier_flag``."""
    flags = {
        f"{field}_outlier_flag": field_fences.exclude(field)
        for field, field_fences in fences.items()
    }
    return with_columns(
        sales, **flags, any_outlier_flag=" OR ".join(flags.values()) or "false"
    )


def drop_outliers(flagged_df: DataFrame) -> DataFrame:
    """Keep the rows with no outlier flag set."""
    return flagged_df.filter("NOT any_outlier_flag")


def trim_outliers(
    sales: DataFrame, fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Drop the sales that are outliers in any field. All fences are computed before any rows are removed."""
    return drop_outliers(flag_outliers(sales, compute_fences(sales, fields)))


def find_peer_outliers(
    sales: DataFrame,
    group_cols: Sequence[str] = ("county_or_parish", "property_sub_type"),
    fields: Sequence[str] = PEER_FIELDS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per sale and field whose value lies outside the fences of the sale's peer group."""
    non_null_df = filter_not_null(sales, *group_cols)
    fences_df = materialize(
        compute_group_fences(non_null_df, group_cols, fields, iqr_multiplier)
    )
    return (
        _unpivot_fields(non_null_df, ["row_id", *group_cols], fields)
        .join(broadcast_if_small(fences_df), [*group_cols, "field_name"])
        .filter("field_value < lower_fence OR field_value > upper_fence")
        .select(
            "row_id",
            "field_name",
            *group_cols,
            "field_value",
            "lower_fence",
            "upper_fence",
        )
    )


def trim_until_stable(
    sales: DataFrame, group_col: str, field: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove IQR outliers within each group until convergence, and summarize the remaining sales.

    The sales are scanned once and aggregated into counts per distinct value. Each iteration works on
    those counts, excluding values already removed and groups that have converged.
    """
    counts_df = aggregate(
        filter_not_null(sales, group_col, field), [group_col, field], sales="count(*)"
    )
    remaining_df = materialize(with_columns(counts_df, first_count="bigint(NULL)"))
    measures = {
        **_quartile_measures(field),
        "middle": median(field),
        "lowest": f"min({field})",
        "highest": f"max({field})",
        "kept_count": "sum(sales)",
        "first_count": "coalesce(max(first_count), sum(sales))",
    }
    has_outliers = "lowest < lower_fence OR highest > upper_fence"
    converged_dfs = []
    while True:
        summary_df = _add_fences(
            summarize(remaining_df, [group_col], measures, weight="sales"),
            iqr_multiplier,
        )
        groups_df, num_unconverged = materialize_with_metric(
            summary_df, f"count_if({has_outliers})"
        )
        converged_dfs.append(
            with_columns(
                groups_df.filter(f"NOT ({has_outliers})"),
                rounds=str(len(converged_dfs)),
            )
        )
        if not num_unconverged:
            break
        fences_df = broadcast_if_small(groups_df).filter(has_outliers)
        previous_df = remaining_df
        remaining_df = materialize(
            remaining_df.drop("first_count")
            .join(
                fences_df.select(
                    group_col, "first_count", "lower_fence", "upper_fence"
                ),
                group_col,
            )
            .filter(f"{field} >= lower_fence AND {field} <= upper_fence")
            .drop("lower_fence", "upper_fence")
        )
        release(previous_df)
    release(remaining_df)
    return stack(converged_dfs).selectExpr(
        group_col,
        "rounds",
        "kept_count",
        "first_count - kept_count AS removed_count",
        "lower_fence",
        "upper_fence",
        f"middle AS median_{field}",
    )
