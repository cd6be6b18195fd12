"""A monthly price index adjusted for changes in the mix of postal codes sold.

Log price per square foot is fitted with postal-code and month fixed effects. Demeaning within each
postal code eliminates the postal-code effects exactly and leaves one equation per month. The system is solved
by conjugate gradients, with one pass per iteration over the materialized postal-code and month aggregates.
The solver is matrix-free, so thousands of mistyped months cost no more than the rows that contain them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize, release

# The fit has converged once every month's mean log-price residual is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-13

_INDEX_SCHEMA = pa.schema(
    {"year_month": pa.string(), "sales_count": pa.int64(), "price_index": pa.float64()}
)


def price_index(sales: DataFrame, area_col: str = "postal_code") -> DataFrame:
    """Compute the monthly price index, with the highest-volume month as the base (100).

    The index is null for months that are not connected to the base month through shared areas.
    """
    spark = sales.sparkSession
    valid_sales = filter_not_null(sales, area_col, "year_month", "living_area")
    area_month_totals = materialize(
        aggregate(
            valid_sales,
            [area_col, "year_month"],
            sales="count(*)",
            total="sum(ln(close_price / living_area))",
        )
    )
    counts_by_month = dict(
        sorted(
            aggregate(area_month_totals, ["year_month"], sales="sum(sales)").collect()
        )
    )
    months = list(counts_by_month)
    counts = np.array(list(counts_by_month.values()), np.int64)
    index = np.full(len(months), np.nan)
    if months:
        month_lookup = spark.createDataFrame(
            pa.table({"year_month": months, "month": range(len(months))})
        )
        indexed_totals = area_month_totals.join(
            broadcast_if_small(month_lookup), "year_month"
        )
        per_area = aggregate(
            indexed_totals,
            [area_col],
            history="collect_list(struct(month, sales, total))",
        )
        histories = materialize(per_area.select("history"))
        base_month = int(np.argmax(counts))
        effects = _solve_month_effects(histories, counts)
        connected = _find_connected_months(base_month, histories, len(months))
        index[connected] = 100 * np.exp(effects[connected] - effects[base_month])
        release(histories)
    release(area_month_totals)
    return spark.createDataFrame(
        pa.table(
            [months, counts, pa.array(index, from_pandas=True)], schema=_INDEX_SCHEMA
        )
    )


def _solve_month_effects(histories: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Solve for month effects, up to a constant, by conjugate gradients preconditioned with monthly sales counts."""

    def sum_demeaned(effects: np.ndarray | None) -> np.ndarray:
        """Demean ``effects`` (or the log prices, if None) within each area and sum over each month's sales."""

        def demean_by_area(
            areas: np.ndarray,
            months: np.ndarray,
            sales_counts: np.ndarray,
            totals: np.ndarray,
        ) -> np.ndarray:
            totals = totals if effects is None else sales_counts * effects[months]
            return (
                totals
                - sales_counts
                * (np.bincount(areas, totals) / np.bincount(areas, sales_counts))[areas]
            )

        return _sum_by_month(histories, demean_by_area, len(counts))

    effects, residual = np.zeros(len(counts)), sum_demeaned(None)
    direction = residual / counts
    for _ in range(10 * len(counts) + 10):
        if np.abs(residual / counts).max() <= CONVERGENCE_TOLERANCE:
            return effects
        residual_norm_sq = residual @ (residual / counts)
        matvec = sum_demeaned(direction)
        step_size = residual_norm_sq / (direction @ matvec)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matvec,
        )
        direction = (
            residual / counts
            + residual @ (residual / counts) / residual_norm_sq * direction
        )
    raise ArithmeticError("the month effects do not converge")


def _find_connected_months(
    base_month: int, histories: DataFrame, num_months: int
) -> np.ndarray:
    """Return a mask of the months transitively connected to ``base_month`` through shared areas."""
    visited = np.arange(num_months) == base_month

    def count_visited_in_area(
        areas: np.ndarray, months: np.ndarray, *_: np.ndarray
    ) -> np.ndarray:
        return np.bincount(areas, visited[months])[areas]

    while (
        not visited.all()
        and (
            (
                expanded := _sum_by_month(histories, count_visited_in_area, num_months)
                > 0
            )
            != visited
        ).any()
    ):
        visited = expanded
    return visited


def _sum_by_month(
    histories: DataFrame, value_fn: Callable[..., np.ndarray], num_months: int
) -> np.ndarray:
    """Sum ``value_fn(areas, months, sales_counts, totals)`` by month in one pass. Areas never span batches."""

    def compute_partial_sums(batches):
        for batch in batches:
            areas = batch["history"].value_parent_indices().to_numpy()
            months, sales_counts, totals = (
                field.to_numpy() for field in batch["history"].flatten().flatten()
            )
            sums = np.bincount(months, value_fn(areas, months, sales_counts, totals))
            yield pa.record_batch(
                {"month": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

    sums = aggregate(
        histories.mapInArrow(compute_partial_sums, "month bigint, value double"),
        ["month"],
        value="sum(value)",
    )
    sums_table = sums.toArrow()
    return np.bincount(
        sums_table["month"].to_numpy(), sums_table["value"].to_numpy(), num_months
    )
