"""Generate a one-page market report for a single county, city or postal code."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from hearthline.competition.rankings import (
    AGENT_KEYS,
    PERFORMANCE_INPUT_COLUMNS,
    get_top_parties,
)
from hearthline.concurrency import run_concurrently
from hearthline.dashboards.areas import AREA_LEVELS, aggregate_brief_measures
from hearthline.dashboards.takeaways import build_takeaways
from hearthline.files import SharedPath
from hearthline.frames import stack, explode_variants
from hearthline.functions.literals import literal
from hearthline.plans.workspace import Workspace
from hearthline.scratch import releasing_intermediates

SALE_COLUMNS = (
    "source_file",
    "year_month",
    "close_date",
    "original_list_price",
    *AREA_LEVELS,
    *AGENT_KEYS,
    *PERFORMANCE_INPUT_COLUMNS,
)
FIGURE_SCHEMA = (
    "area_level string, area string, section string, measure_name string, period string, "
    "rank_no int, party_name string, email string, figure double"
)
TOP_N = 5
ALL_MONTHS = "all"

# Report layout: section -> measure -> (display title, format string).
SECTIONS = {
    "overview": {
        "median_close_price": ("Median price", "${:,.0f}"),
        "median_dom": ("Median days on market", "{:,.0f}"),
    },
    "pricing": {
        "median_price_per_sqft": ("Median price per square foot", "${:,.2f}"),
        "mean_close_to_orig": ("Paid of first asking price", "{:.1%}"),
    },
    "activity": {
        "new_listings": ("New listings", "{:,.0f}"),
        "closed_sales": ("Closed sales", "{:,.0f}"),
        "sales_volume": ("Sales volume", "${:,.0f}"),
    },
}
RANKING_FORMATS = {"volume": "${:,.0f}", "units": "{:,.0f}"}


@releasing_intermediates()
def write_area_report(
    workspace: Workspace,
    trimmed_sales: DataFrame,
    listings: DataFrame,
    level: str,
    area: str,
) -> DataFrame:
    """Write ``area_report/report.md`` and its figures as a CSV table, and return the figures.

    Pass the whole market's records: the takeaways compare the area with it. Everything on the page rests on
    the same trimmed sales. An area that no record has is an error, since it is probably misspelled.
    """
    if level not in AREA_LEVELS:
        raise ValueError(f"unknown area level {level}; choose from {list(AREA_LEVELS)}")
    area_dfs = [
        records.filter(f"{level} = {literal(area)}")
        for records in (trimmed_sales, listings)
    ]
    area_filter = f"area_level = {literal(level)} AND area = {literal(area)}"
    figures, takeaways = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.stage("area_report").write(
                _compute_figures(*area_dfs, level, area)
            ),
            lambda: build_takeaways(
                trimmed_sales, listings, "outliers removed", only=area_filter
            )
            .orderBy("rank_no")
            .collect(),
        ],
    )
    sorted_figures = figures.orderBy("section", "measure_name", "period", "rank_no")
    if not (figure_rows := sorted_figures.collect()):
        raise ValueError(f"no sale or listing has the {level} {area!r}")
    workspace.export("area_report", {"figures": sorted_figures})
    SharedPath(workspace.spark, f"{workspace.folder}/area_report/report.md").write_text(
        _render_page(area, figure_rows, takeaways)
    )
    return figures


def _compute_figures(
    sales: DataFrame, listings: DataFrame, level: str, area: str
) -> DataFrame:
    period_sql = f"explode(array_compact(array('{ALL_MONTHS}', year_month))) AS period"
    period_summary = aggregate_brief_measures(
        sales.selectExpr("*", period_sql),
        listings.selectExpr("*", period_sql),
        ["period"],
    )
    measures = [
        {
            "section": literal(section),
            "measure_name": literal(name),
            "rank_no": "0",
            "figure": f"double({name})",
        }
        for section, names in SECTIONS.items()
        for name in names
    ]
    top_parties = get_top_parties(sales, [], TOP_N).selectExpr(
        "kind AS section",
        "rank_by AS measure_name",
        f"'{ALL_MONTHS}' AS period",
        "rank_no",
        "party_name",
        "email",
        "if(rank_by = 'units', units_sold, total_sales_volume) AS figure",
    )
    figures = stack(
        [top_parties, explode_variants(period_summary, ["period"], measures)]
    )
    return figures.selectExpr(
        f"{literal(level)} AS area_level", f"{literal(area)} AS area", "*"
    )


def _render_page(area: str, figures: Sequence[Row], takeaways: Sequence[Row]) -> str:
    values = {
        (row.measure_name, row.period): row.figure
        for row in figures
        if row.section in SECTIONS
    }
    periods = sorted({period for _, period in values}, reverse=True)
    parts = [
        f"# Market report: {area}",
        "Residential sales without market-wide outliers, and all valid listings.",
    ]
    for section, measures in SECTIONS.items():
        table = [
            [
                period,
                *(
                    _format_figure(values[name, period], fmt)
                    for name, (_, fmt) in measures.items()
                ),
            ]
            for period in periods
        ]
        parts += [
            f"## {section.title()}",
            _render_table(
                ["Period", *(title for title, _ in measures.values())], table
            ),
        ]
    parts.append("## Competition")
    for party_type in ("agent", "office"):
        for rank_by, fmt in RANKING_FORMATS.items():
            table = [
                [
                    row.rank_no,
                    row.party_name + (f" ({row.email})" if row.email else ""),
                    _format_figure(row.figure, fmt),
                ]
                for row in figures
                if (row.section, row.measure_name) == (party_type, rank_by)
            ]
            parts.append(
                _render_table(["Rank", party_type.title(), rank_by.title()], table)
            )
    parts += [
        "## Takeaways",
        "\n".join(f"{row.rank_no}. {row.takeaway}" for row in takeaways),
    ]
    return "\n\n".join(parts) + "\n"


def _format_figure(figure: float | None, fmt: str) -> str:
    return "n/a" if figure is None else fmt.format(figure)


def _render_table(headers: Sequence[str], rows: Iterable[Sequence]) -> str:
    def render_row(cells: Iterable) -> str:
        return (
            "| "
            + " | ".join(
                " ".join(str(cell).split()).replace("|", r"\|") for cell in cells
            )
            + " |"
        )

    return "\n".join(map(render_row, [headers, ["---"] * len(headers), *rows]))
