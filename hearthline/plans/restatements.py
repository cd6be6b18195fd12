"""Backfill past monthly runs to show restatements caused by late-arriving records and changing outlier fences.

All runs are computed together: each sale is exploded to one row per run that includes it, then aggregated
into buckets before any shuffle. The number of passes does not grow with the number of runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns
from hearthline.functions.arithmetic import coalesce_false
from hearthline.functions.dates import extract_delivery_yyyymm
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.outliers import OUTLIER_FIELDS, compute_group_fences
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.plans.workspace import Workspace
from hearthline.scratch import materialize, releasing_intermediates

MONTHLY_RUNS = "monthly_runs"


def list_deliveries(records: DataFrame) -> list[str]:
    """Return the sorted, distinct delivery months (yyyyMM) of the records' source files."""
    months = (
        records.select("source_file")
        .distinct()
        .selectExpr(extract_delivery_yyyymm("source_file"))
        .distinct()
    )
    return sorted(month for (month,) in months.collect() if month)


@releasing_intermediates()
def backfill_runs(
    workspace: Workspace, sales: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Write and return the monthly metrics of all runs, partitioned by run month, and report each run's fences.

    A run includes sales from its own and all earlier deliveries, and trims outliers using fences computed from them.
    """
    run_months_expr = f"cast(array({', '.join(map(literal, runs))}) AS array<string>)"
    first_run_expr = f"int(array_position({run_months_expr}, {extract_delivery_yyyymm('source_file')})) AS first_run"
    delivered_sales = materialize(
        sales.selectExpr("year_month", *OUTLIER_FIELDS, first_run_expr).filter(
            "first_run > 0"
        )
    )
    sales_by_run = delivered_sales.selectExpr(
        "*", f"explode(sequence(first_run, {len(runs)})) AS run_no"
    )
    run_month_expr = f"element_at({run_months_expr}, run_no) AS run_month"

    fences = materialize(compute_group_fences(sales_by_run, ["run_no"], OUTLIER_FIELDS))
    workspace.report(
        run_fences=fences.selectExpr(run_month_expr, "* EXCEPT (run_no)").orderBy(
            "run_month", "field_name"
        )
    )
    flagged = _add_within_fences_flag(
        _add_within_fences_flag(sales_by_run, fences, "kept", runs_back=0),
        fences,
        "kept_before",
        runs_back=1,
    )
    metric_exprs = {
        "seen_sales": "count(*)",
        "closed_sales": "count_if(kept)",
        "added_sales": "count_if(kept AND first_run = run_no)",
        "readmitted_sales": "count_if(kept AND NOT kept_before AND first_run < run_no)",
        "newly_trimmed_sales": "count_if(kept_before AND NOT kept AND first_run < run_no)",
        "median_close_price": median("if(kept, close_price, NULL)"),
        "median_dom": median("if(kept, days_on_market, NULL)"),
    }
    monthly_metrics = summarize(
        flagged, ["run_no", "year_month"], metric_exprs
    ).selectExpr(
        run_month_expr,
        "* EXCEPT (run_no, median_dom)",
        "lag(median_close_price) OVER (PARTITION BY year_month ORDER BY run_no) AS previous_median_close_price",
        "median_dom",
    )
    return workspace.stage(MONTHLY_RUNS).write(
        monthly_metrics, partition_by=["run_month"]
    )


def _add_within_fences_flag(
    sales_by_run: DataFrame, fences: DataFrame, flag_column: str, runs_back: int
) -> DataFrame:
    """Add a boolean column that is true when a sale is within all fences of run ``run_no - runs_back``."""
    bound_exprs = {
        f"{field}_{side}": f"max(if(field_name = '{field}', {side}_fence, NULL))"
        for field in OUTLIER_FIELDS
        for side in ("lower", "upper")
    }
    bounds_by_run = materialize(
        aggregate(
            with_columns(fences, run_no=f"run_no + {runs_back}"),
            ["run_no"],
            **bound_exprs,
        )
    )
    is_outlier = " OR ".join(
        f"{field} < {field}_lower OR {field} > {field}_upper"
        for field in OUTLIER_FIELDS
    )
    joined = sales_by_run.join(broadcast_if_small(bounds_by_run), "run_no", "left")
    return with_columns(
        joined, **{flag_column: f"NOT {coalesce_false(is_outlier)}"}
    ).drop(*bound_exprs)
