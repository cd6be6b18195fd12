"""Approximate quantiles. Counts, minimums and maximums remain exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, existing_columns, filter_not_null
from hearthline.operators.outliers import OUTLIER_FIELDS, IQR_MULTIPLIER, Fences
from hearthline.operators.summaries import summarize_columns

# Accuracy for percentile_approx; the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4000

# KLL sketch size parameter (k); 800 gives a rank error near 0.4% in about 20 kB per stored sketch.
SKETCH_SIZE = 800

PROFILE_PERCENTS = (1, 25, 50, 75, 99)


def _approx_percentiles_sql(column: str, fractions: Sequence[float]) -> str:
    return f"percentile_approx({column}, array({', '.join(map(str, fractions))}), {RANK_ACCURACY})"


def approximate_profile(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, min, max and approximate percentiles (p01 to p99) of each column, skipping missing columns."""
    fractions = [percent / 100 for percent in PROFILE_PERCENTS]
    aggs_by_column = {
        name: {
            "value_count": f"count({name})",
            "min_value": f"min({name})",
            "estimates": _approx_percentiles_sql(name, fractions),
            "max_value": f"max({name})",
        }
        for name in existing_columns(records, columns)
    }
    percentile_exprs = (
        f"estimates[{index}] AS p{percent:02d}"
        for index, percent in enumerate(PROFILE_PERCENTS)
    )
    profile = summarize_columns(records, "column_name", aggs_by_column)
    return profile.selectExpr(
        "column_name", "value_count", "min_value", *percentile_exprs, "max_value"
    )


def approximate_fences(
    sales: DataFrame,
    fields: Sequence[str] = OUTLIER_FIELDS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> dict[str, Fences]:
    """Compute outlier fences from approximate quartiles, in the same format as ``compute_fences``."""
    quartiles = aggregate(
        sales,
        [],
        **{field: _approx_percentiles_sql(field, (0.25, 0.75)) for field in fields},
    ).first()
    return {
        field: (
            Fences.around(*quartiles[field], iqr_multiplier)
            if quartiles[field]
            else Fences()
        )
        for field in fields
    }


def build_price_sketches(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a mergeable KLL sketch of close prices for each combination of non-null ``keys``."""
    return aggregate(
        filter_not_null(sales, *keys),
        keys,
        sales_count="count(*)",
        price_sketch=f"kll_sketch_agg_double(close_price, {SKETCH_SIZE})",
    )


def medians_from_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return sales counts and approximate median prices over the cube of ``keys``. Rolled-up keys are null."""
    merged_sketch = f"kll_merge_agg_double(price_sketch, {SKETCH_SIZE})"
    return sketches.cube(*keys).agg(
        expr("sum(sales_count) AS sales_count"),
        expr(
            f"kll_sketch_get_quantile_double({merged_sketch}, 0.5D) AS median_close_price"
        ),
    )
