"""Jobs that export analysis tables as CSV. Each overwrites its previous output and returns the reloaded data."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, expr

from hearthline.competition.rankings import get_top_agents, top_offices
from hearthline.concurrency import run_concurrently
from hearthline.dashboards import tables as dashboards
from hearthline.dashboards import views
from hearthline.dashboards.public import MIN_HOMES, assign_cells, summarize_cells
from hearthline.frames import aggregate, existing_columns, union_with_label
from hearthline.market import segments
from hearthline.market import tables as market
from hearthline.operators.features import truncate_to_dates
from hearthline.operators.filters import FILTER_COLUMNS, apply_market_filter
from hearthline.operators.ranking import by_month
from hearthline.plans.workspace import Workspace
from hearthline.scratch import materialize, release
from hearthline.sources.tables import MarketTables

# Maps each segment's grouping column to its output table name.
SEGMENT_TABLES = {
    "county_or_parish": "segment_by_county",
    "property_sub_type": "segment_by_subtype",
    "list_office_name": "segment_by_list_office",
    "mls_area_major": "segment_by_mls_area",
    "buyer_office_name": "segment_by_buyer_office",
}

# Sales columns required by the market and dashboard tables, excluding district columns.
MARKET_COLUMNS = [
    *dashboards.DEAL_COLUMNS,
    "list_to_close_ratio",
    "dom_bucket",
    "county_or_parish",
    "city",
    "rate_30yr_fixed",
]
DASHBOARD_COLUMNS = [
    "row_id",
    *dashboards.DETAIL_COLUMNS,
    "latitude",
    "longitude",
    "rate_30yr_fixed",
]


class ExportError(RuntimeError):
    """Raised when a reloaded export does not match what was written."""


def export_segments(workspace: Workspace, sales: DataFrame) -> dict[str, DataFrame]:
    """Export the five segment tables, skipping any whose grouping column is missing from ``sales``."""
    summaries = materialize(segments.segment_summaries(sales))
    columns = existing_columns(sales, SEGMENT_TABLES)
    return workspace.export(
        "segments",
        {
            SEGMENT_TABLES[column]: segments.select_segment(summaries, column)
            for column in columns
        },
    )


def export_market_tables(
    workspace: Workspace, sales: DataFrame, listings: DataFrame, placed_sales: DataFrame
) -> dict[str, DataFrame]:
    """Export the ten market tables and write the market summary report, with outliers included.

    ``placed_sales`` has one row per sale and district. It may be the same DataFrame as ``sales``.
    """
    monthly_tables, inventory, _ = run_concurrently(
        workspace.spark,
        [
            lambda: market.build_all_monthly_tables(sales),
            lambda: by_month(materialize(market.monthly_inventory(listings, sales))),
            lambda: workspace.report(market_summary=market.market_summary(sales)),
        ],
    )
    tables = {
        "price_by_county": lambda: market.price_by_area(sales, "county_or_parish"),
        "price_by_district": lambda: market.price_by_area(
            placed_sales, "district_name"
        ),
        "top_cities": lambda: market.top_cities(sales),
        "dom_by_county": market.dom_by_county(sales),
        **monthly_tables,
        "monthly_inventory": inventory,
        "monthly_absorption": market.add_absorption_rate(inventory),
    }
    return workspace.export("market", tables)


def export_dashboard_tables(
    workspace: Workspace,
    trimmed_sales: DataFrame,
    listings: DataFrame,
    placed_sales: DataFrame,
) -> dict[str, DataFrame]:
    """Export the nine dashboard source tables, built from trimmed sales and untrimmed listings.

    ``placed_sales`` has one row per trimmed sale and district. It may be the same DataFrame as ``trimmed_sales``.
    """
    trends, zip_month_summary = run_concurrently(
        workspace.spark,
        [
            lambda: materialize(dashboards.build_monthly_trends(trimmed_sales)),
            lambda: materialize(dashboards.zip_month_summary(trimmed_sales)),
        ],
    )
    tables = {
        "top_agents": lambda: get_top_agents(trimmed_sales),
        "top_offices": lambda: top_offices(trimmed_sales),
        "monthly_new_listings": lambda: dashboards.monthly_new_listings(listings),
        "agent_detail": dashboards.build_agent_detail(placed_sales),
        "office_detail": dashboards.office_detail(placed_sales),
        "monthly_trends": by_month(trends),
        "combined_trends": dashboards.combined_trends(trends, listings),
        "zip_prices": dashboards.select_zip_prices(zip_month_summary),
        "zip_sales": dashboards.select_zip_sales(zip_month_summary),
    }
    return workspace.export("dashboards", tables)


def export_views(
    workspace: Workspace, tables: MarketTables, **filters: Collection[str] | None
) -> DataFrame:
    """Export the six dashboard views, with ``filters`` passed to ``apply_market_filter``, and return their union.

    Outliers are trimmed using market-wide fences before the filters are applied.
    """
    sales = tables.stored_trimmed_sales(*FILTER_COLUMNS.values(), *views.SALE_COLUMNS)
    all_views = materialize(
        views.build_dashboard_views(
            apply_market_filter(sales, **filters),
            apply_market_filter(tables.listings, **filters),
        )
    )
    sorted_views = all_views.orderBy("rank_no", asc_nulls_last("label"))
    workspace.export(
        "views",
        {
            name: sorted_views.filter(f"view_name = '{name}'").drop("view_name")
            for name in views.VIEWS
        },
    )
    return all_views


def export_public_heat_map(
    workspace: Workspace, sales: DataFrame, min_homes: int = MIN_HOMES
) -> DataFrame:
    """Export only the publishable cells to ``public/``, and report the sales count per cell level."""
    sales_with_cells = assign_cells(sales, min_homes)
    cells = materialize(summarize_cells(sales_with_cells))
    cell_levels = sales_with_cells.selectExpr(
        "coalesce(string(cell_level), 'withheld') AS cell_level"
    )
    workspace.export("public", {"heat_map": cells})
    workspace.report(
        published_sales=aggregate(
            cell_levels, ["cell_level"], sales_count="count(*)"
        ).orderBy("cell_level")
    )
    release(sales_with_cells)
    return cells


def build_manifest(
    exported_tables: Mapping[str, DataFrame],
    total_name: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return each exported table's row count and source record count, for reconciling an export with its input.

    The source record count is the sum of the first ``count_columns`` entry present in the table, falling
    back to the row count.
    """

    def compute_totals(table: DataFrame) -> DataFrame:
        count_expr = next(iter(existing_columns(table, count_columns)), "1")
        return aggregate(
            table,
            [],
            row_count="count(*)",
            **{total_name: f"coalesce(sum({count_expr}), 0)"},
        )

    return union_with_label(
        "table_name",
        {name: compute_totals(table) for name, table in exported_tables.items()},
    )


def export_records(workspace: Workspace, name: str, records: DataFrame) -> DataFrame:
    """Export all columns of ``records`` with timestamps truncated to dates, and verify the reloaded row count."""
    write_metrics = Observation()
    observed = truncate_to_dates(records).observe(
        write_metrics, expr("count(*) AS rows")
    )
    reloaded = workspace.export("records", {name: observed})[name]
    reloaded_count = reloaded.count()
    if reloaded_count != write_metrics.get["rows"]:
        raise ExportError(
            f"{write_metrics.get['rows']} rows of {name} were written but {reloaded_count} read back"
        )
    return reloaded
