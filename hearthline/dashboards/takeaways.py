"""Select the three to five most notable findings for each area's market report.

A candidate finding compares a metric with a benchmark: the whole market, areas with a similar sales count, or
the area's own previous twelve months. Its notability score is the relative gap divided by the finding's
``clear_gap`` threshold, down-weighted for small samples. Only the highest-scoring finding per topic is kept.
The top three are always reported; the rest only if their notability is at least 1.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.dashboards.areas import AREA_KEYS, AREA_LEVELS, explode_by_area
from hearthline.frames import aggregate, filter_not_null, explode_variants, with_columns
from hearthline.functions.arithmetic import safe_divide
from hearthline.functions.dates import (
    extract_delivery_month,
    month_index,
    month_index_from_date,
)
from hearthline.functions.literals import literal
from hearthline.operators.joins import outer_join_aggregates, broadcast_if_small
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import top_n_per_group
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

MIN_FINDINGS = 3

# Sample size at which a finding's notability is weighted by 0.5.
HALF_WEIGHT_RECORDS = 30


class Finding(NamedTuple):
    """A candidate finding, defined by SQL expressions over an area profile. ``market_`` columns are market-wide.

    ``clear_gap`` is a threshold relative to the mean of value and benchmark. ``wording`` is a format string that takes
    value, benchmark, "above" or "below", and the area's top office. ``records`` is the sample size, counted in ``unit``.
    """

    topic: str
    name: str
    value: str
    benchmark: str
    records: str
    clear_gap: float
    wording: str
    unit: str = "sale"


_MIN_YEARLY_SALES = "least(recent_sales, earlier_sales)"

FINDINGS = (
    Finding(
        topic="prices",
        name="price_level",
        value="price",
        benchmark="market_price",
        records="sales",
        clear_gap=0.15,
        wording="The median home sold for $%1$,.0f, %3$s the market's $%2$,.0f.",
    ),
    Finding(
        topic="prices",
        name="price_trend",
        value="recent_unit_price",
        benchmark="earlier_unit_price",
        records=_MIN_YEARLY_SALES,
        unit="sale a year",
        clear_gap=0.05,
        wording="A square foot cost $%1$,.0f in the last twelve months, %3$s the $%2$,.0f of the year before.",
    ),
    Finding(
        topic="prices",
        name="asking_level",
        value="if(sales = 0, asking_price, NULL)",
        benchmark="market_asking_price",
        records="listings",
        unit="listing",
        clear_gap=0.15,
        wording="The median listing asks $%1$,.0f, %3$s the market's $%2$,.0f.",
    ),
    Finding(
        topic="speed",
        name="speed_level",
        value="days",
        benchmark="market_days",
        records="sales",
        clear_gap=0.3,
        wording="The median home took %1$.0f days to sell, %3$s the market's %2$.0f.",
    ),
    Finding(
        topic="speed",
        name="speed_trend",
        value="recent_days",
        benchmark="earlier_days",
        records=_MIN_YEARLY_SALES,
        unit="sale a year",
        clear_gap=0.3,
        wording="Homes took %1$.0f days to sell in the last twelve months, %3$s the %2$.0f of the year before.",
    ),
    Finding(
        topic="speed",
        name="listing_age",
        value="if(sales = 0, listed_days, NULL)",
        benchmark="market_listed_days",
        records="listings",
        unit="listing",
        clear_gap=0.3,
        wording="The median listing has been on offer for %1$.0f days, %3$s the market's %2$.0f.",
    ),
    Finding(
        topic="activity",
        name="sales_trend",
        value="recent_sales",
        benchmark="if(sales = 0, NULL, earlier_sales)",
        records="recent_sales + earlier_sales",
        clear_gap=0.2,
        wording="%1$,.0f homes sold in the last twelve months, %3$s the %2$,.0f of the year before.",
    ),
    Finding(
        topic="activity",
        name="absorption",
        value=safe_divide("100 * sales", "listings"),
        benchmark=safe_divide("100 * market_sales", "market_listings"),
        records="listings",
        unit="listing",
        clear_gap=0.15,
        wording="%1$.0f homes sold per 100 new listings, %3$s the market's %2$.0f.",
    ),
    Finding(
        topic="negotiation",
        name="over_asking",
        value="100 * over_asking",
        benchmark="100 * market_over_asking",
        records="sales",
        clear_gap=0.3,
        wording="%1$.0f%% of homes sold for more than first asked, %3$s the market's %2$.0f%%.",
    ),
    Finding(
        topic="competition",
        name="leading_office",
        value=safe_divide("100 * leader_sales", "sales"),
        benchmark="100 * peer_leader_share",
        records="sales",
        clear_gap=0.4,
        wording="%4$s leads with %1$.0f%% of sales, %3$s the %2$.0f%% usual in areas of this size.",
    ),
)


def build_takeaways(
    sales: DataFrame,
    listings: DataFrame,
    basis: str = "outliers included",
    last_month: str | None = None,
    only: str = "true",
) -> DataFrame:
    """Return each area's ranked findings, with their metrics and a summary that states the sample size.

    ``basis`` is a label describing which sales are included. The trailing twelve months end at ``last_month``,
    which defaults to the latest delivery month so that a mistyped year cannot shift the window. ``only`` is a
    SQL predicate on ``area_level`` and ``area`` that selects the areas to report on.
    """
    last_month_index = month_index(literal(last_month or get_latest_month(sales)))
    profiles = materialize(
        _build_area_profiles(
            sales, listings, last_month_index, f"area_level = 'market' OR ({only})"
        )
    )
    market_row = profiles.filter("area_level = 'market'").drop(*AREA_KEYS).first()
    benchmarks = {
        f"market_{name}": literal(market_row and market_row[name])
        for name in profiles.columns
        if name not in AREA_KEYS
    }
    area_profiles = with_columns(
        profiles.filter("area_level != 'market'"), **benchmarks
    )

    order_by = ["notability DESC", "finding"]
    top_per_topic = top_n_per_group(
        _score_candidate_findings(area_profiles), [*AREA_KEYS, "topic"], order_by, 1
    )
    ranked = top_n_per_group(top_per_topic, AREA_KEYS, order_by, 5)
    comparison = "CASE WHEN value > benchmark THEN 'above' WHEN value < benchmark THEN 'below' ELSE 'level with' END"
    unit_label = "if(record_count = 1, unit, regexp_replace(unit, '^[a-z]+', '$0s'))"
    basis_suffix = f"if(unit = 'listing', '', {literal(', ' + basis)})"
    sample_size_note = f"format_string('Based on %,d %s%s.', record_count, {unit_label}, {basis_suffix})"
    return ranked.filter(f"rank_no <= {MIN_FINDINGS} OR notability >= 1").selectExpr(
        *AREA_KEYS,
        "rank_no",
        "topic",
        "finding",
        "value",
        "benchmark",
        "record_count",
        "notability",
        f"format_string(wording, value, benchmark, {comparison}, leader) || ' ' || {sample_size_note} AS takeaway",
    )


def get_latest_month(sales: DataFrame) -> str | None:
    """Return the latest month in the source file names, falling back to the latest close month if there is none."""
    source_files = aggregate(sales, ["source_file"], closed="max(year_month)")
    delivery_month = extract_delivery_month("source_file")
    is_valid_month = f"{delivery_month} RLIKE '-(0[1-9]|1[0-2])'"
    return (
        aggregate(
            source_files,
            [],
            month=f"coalesce(max(if({is_valid_month}, {delivery_month}, NULL)), max(closed))",
        )
        .first()
        .month
    )


def _build_area_profiles(
    sales: DataFrame, listings: DataFrame, last_month_index: str, area_filter: str
) -> DataFrame:
    """Return one row of metrics per area matching ``area_filter``, including one for the whole market."""

    def explode_by_area_and_market(df: DataFrame) -> DataFrame:
        return explode_by_area(
            with_columns(df, market="'all'"), (*AREA_LEVELS, "market")
        ).filter(area_filter)

    top_offices = _find_top_offices(explode_by_area(sales)).filter(area_filter)
    sales = explode_by_area_and_market(
        with_columns(
            sales,
            years_ago=f"floor(({last_month_index} - {month_index_from_date('close_date')}) / 12)",
        )
    )
    sales_measures = {
        "sales": "count(*)",
        "price": median("close_price"),
        "days": median("days_on_market"),
        "over_asking": "avg(int(close_price > original_list_price))",
    }
    for years_ago, period in enumerate(("recent", "earlier")):
        sales_measures |= {
            f"{period}_sales": f"count_if(years_ago = {years_ago})",
            f"{period}_unit_price": median(
                f"if(years_ago = {years_ago}, price_per_sqft, NULL)"
            ),
            f"{period}_days": median(
                f"if(years_ago = {years_ago}, days_on_market, NULL)"
            ),
        }
    listing_measures = {
        "listings": "count(*)",
        "asking_price": median("list_price"),
        "listed_days": median("days_on_market"),
    }
    return outer_join_aggregates(
        AREA_KEYS,
        summarize(sales, AREA_KEYS, sales_measures),
        summarize(explode_by_area_and_market(listings), AREA_KEYS, listing_measures),
        top_offices,
        zero_filled=["sales", "listings"],
    )


def _find_top_offices(sales: DataFrame) -> DataFrame:
    """Find each area's top office and the mean top-office share of other areas in its power-of-two size bucket."""
    office_counts = aggregate(sales, [*AREA_KEYS, "list_office_name"], units="count(*)")
    non_null_filter = "FILTER (WHERE list_office_name IS NOT NULL)"
    top_offices = aggregate(
        office_counts,
        AREA_KEYS,
        leader=f"(min(struct(-units, list_office_name)) {non_null_filter}).list_office_name",
        leader_sales=f"max(units) {non_null_filter}",
        share=f"max(units) {non_null_filter} / sum(units)",
        size_class="length(bin(sum(units)))",
    )
    top_offices = materialize(filter_not_null(top_offices, "leader"))
    size_class_totals = materialize(
        aggregate(top_offices, ["size_class"], shares="sum(share)", areas="count(*)")
    )
    return top_offices.join(
        broadcast_if_small(size_class_totals), "size_class"
    ).selectExpr(
        *AREA_KEYS,
        "leader",
        "leader_sales",
        f"{safe_divide('shares - share', 'areas - 1', 6)} AS peer_leader_share",
    )


def _score_candidate_findings(area_profiles: DataFrame) -> DataFrame:
    variants = [
        {
            "topic": literal(finding.topic),
            "finding": literal(finding.name),
            "value": f"double({finding.value})",
            "benchmark": f"double({finding.benchmark})",
            "record_count": f"bigint({finding.records})",
            "clear_gap": literal(finding.clear_gap),
            "wording": literal(finding.wording),
            "unit": literal(finding.unit),
        }
        for finding in FINDINGS
    ]
    relative_gap = f"coalesce({safe_divide('abs(value - benchmark)', '(value + benchmark) / 2')}, 0)"
    return with_columns(
        filter_not_null(
            explode_variants(area_profiles, [*AREA_KEYS, "leader"], variants),
            "value",
            "benchmark",
        ),
        notability=f"{relative_gap} / clear_gap * record_count / (record_count + {HALF_WEIGHT_RECORDS})",
    )
