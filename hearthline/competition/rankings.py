"""Rankings of listing agents and offices. Names are matched exactly, without normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, explode_variants, with_columns
from hearthline.functions.arithmetic import exact_mean, exact_sum
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quality import IS_MISSING_COORDINATES
from hearthline.operators.quantiles import median
from hearthline.operators.ranking import top_n_per_group, load_order_columns
from hearthline.operators.summaries import first_non_null_sql, mode_sql, summarize_top_n
from hearthline.scratch import materialize

# Agents are keyed by name and email; a sale missing either is not attributed to an agent.
AGENT_KEYS = ["list_agent_full_name", "list_agent_email"]
OFFICE_KEYS = ["list_office_name"]
# Columns both rankings need in addition to those used for outlier trimming.
PERFORMANCE_INPUT_COLUMNS = [*OFFICE_KEYS, "close_to_original_list_ratio"]

TOTAL_MEASURES = {
    "units_sold": "count(*)",
    "total_sales_volume": exact_sum("close_price", 2),
}
RANKING_COLUMNS = {"volume": "total_sales_volume", "units": "units_sold"}

_PARTY_KEYS = ["party_name", "email"]
_PERFORMANCE_MEASURES = {
    **TOTAL_MEASURES,
    "median_close_price": median("close_price", 2),
    "median_dom": median("days_on_market", 2),
    "median_price_per_sqft": median("price_per_sqft", 2),
    "avg_close_to_orig": exact_mean("close_to_original_list_ratio", 2),
}


def get_top_agents(sales: DataFrame, by: str = "volume", limit: int = 100) -> DataFrame:
    """Return the top agents by "volume" or "units", with their office and most frequent county and city.

    The office comes from the agent's first sale in load order, preferring sales with coordinates.
    """
    measures = {
        **_PERFORMANCE_MEASURES,
        "office_name": first_non_null_sql(
            "list_office_name", [IS_MISSING_COORDINATES, *load_order_columns(sales)]
        ),
        "county": mode_sql("county_or_parish"),
        "city": mode_sql("city"),
    }
    return summarize_top_n(sales, AGENT_KEYS, measures, RANKING_COLUMNS[by], limit)


def top_offices(sales: DataFrame, by: str = "volume", limit: int = 100) -> DataFrame:
    """Return the top offices by "volume" or "units", with their count of distinct agent names."""
    measures = {
        **_PERFORMANCE_MEASURES,
        "unique_agents": "count(DISTINCT list_agent_full_name)",
    }
    return summarize_top_n(sales, OFFICE_KEYS, measures, RANKING_COLUMNS[by], limit)


def get_top_n_per_group(
    sales: DataFrame,
    group: Sequence[str],
    party_keys: Sequence[str],
    limit: int,
    by: Sequence[str] = tuple(RANKING_COLUMNS),
) -> DataFrame:
    """Return the top ``limit`` parties, identified by ``party_keys``, per ``group`` and per metric in ``by``."""
    totals = aggregate(sales, [*group, *party_keys], **TOTAL_MEASURES)
    scores = explode_variants(
        totals,
        ["*"],
        [
            {"rank_by": literal(name), "score": f"double({RANKING_COLUMNS[name]})"}
            for name in by
        ],
    )
    # Lead with a hash of the group keys so that the first sort comparison distinguishes groups.
    partition_keys = [f"xxhash64({', '.join([*group, 'rank_by'])})", *group, "rank_by"]
    ranked = top_n_per_group(scores, partition_keys, ["score DESC", *party_keys], limit)
    return ranked.select(*group, "rank_by", "rank_no", *party_keys, *TOTAL_MEASURES)


def get_top_parties(
    sales: DataFrame,
    group: Sequence[str],
    limit: int,
    by: Sequence[str] = tuple(RANKING_COLUMNS),
) -> DataFrame:
    """Apply ``get_top_n_per_group`` to agents and offices in one pass, labeling each row with ``kind``."""
    return get_top_n_per_group(
        explode_by_party(sales, [*group, "close_price"]),
        [*group, "kind"],
        _PARTY_KEYS,
        limit,
        by,
    )


def explode_by_party(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each sale into an agent row and an office row, with ``columns`` plus (kind, party_name, email)."""
    agent = {
        "kind": "'agent'",
        "party_name": "if(list_agent_email IS NULL, NULL, list_agent_full_name)",
        "email": "list_agent_email",
    }
    office = {
        "kind": "'office'",
        "party_name": "list_office_name",
        "email": "string(NULL)",
    }
    return filter_not_null(
        explode_variants(sales, columns, [agent, office]), "party_name"
    )


def compute_market_shares(
    sales: DataFrame, market_keys: Sequence[str] = ("county_or_parish", "close_year")
) -> DataFrame:
    """Compute each office's volume share and rank by units per market, along with market concentration.

    ``concentration`` is the Herfindahl index, the sum of squared shares. Offices with equal units share
    a rank, so the window functions run over a market's few distinct unit counts instead of all its offices.
    """
    office_totals = materialize(
        aggregate(
            filter_not_null(sales, *market_keys, *OFFICE_KEYS),
            [*market_keys, *OFFICE_KEYS],
            units_sold="count(*)",
            sales_volume="sum(close_price)",
            in_house_units="count_if(buyer_office_name = list_office_name)",
        )
    )
    tier_keys = [*market_keys, "units_sold"]
    tier_totals = aggregate(
        office_totals,
        tier_keys,
        offices="count(*)",
        volume="sum(sales_volume)",
        squares="sum(pow(sales_volume, 2))",
    )
    partition_clause = f"PARTITION BY {', '.join(market_keys)}"
    ranked_tiers = with_columns(
        tier_totals,
        market_volume=f"sum(volume) OVER ({partition_clause})",
        market_squares=f"sum(squares) OVER ({partition_clause})",
        units_rank=f"int(sum(offices) OVER ({partition_clause} ORDER BY units_sold DESC) - offices + 1)",
    )
    return office_totals.join(
        broadcast_if_small(materialize(ranked_tiers)), tier_keys
    ).selectExpr(
        *office_totals.columns,
        "try_divide(sales_volume, market_volume) AS volume_share",
        "units_rank",
        "try_divide(market_squares, pow(market_volume, 2)) AS concentration",
    )
