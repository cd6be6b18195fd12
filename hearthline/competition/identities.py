"""Entity resolution for agents and offices that appear under more than one name."""

from pyspark.sql import DataFrame

from hearthline.competition.rankings import AGENT_KEYS
from hearthline.frames import (
    aggregate,
    filter_not_null,
    stack,
    explode_variants,
    with_columns,
)
from hearthline.functions.arithmetic import exact_sum
from hearthline.functions.text import normalize_business_name, normalize_key
from hearthline.operators.graphs import connected_components
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize

# Maximum Levenshtein distance between a misspelled office name and the correct one.
MAX_EDIT_DISTANCE = 2

# A name with no agents can only be a typo of a name that is at least this many times as frequent and this long.
MIN_CANONICAL_RATIO = 5
MIN_CANONICAL_LENGTH = 8


def resolve_agent_identities(records: DataFrame) -> DataFrame:
    """Cluster agent (name, email) pairs, returning each with its cluster's size and canonical (smallest) pair.

    Pairs match on email, or on name and office together, ignoring case and surrounding spaces. A name
    alone is not a match. Pairs with the same email start as a single node, and nodes that share a name
    and office are linked to the smallest node among them, which avoids pairwise comparisons.
    """
    mentions = aggregate(
        filter_not_null(records, *AGENT_KEYS),
        [*AGENT_KEYS, "list_office_name"],
        records="count(*)",
    )
    mentions = materialize(
        mentions.selectExpr(
            *AGENT_KEYS,
            "records",
            f"coalesce('@' || {normalize_key('list_agent_email')}, to_json(array({', '.join(AGENT_KEYS)}))) AS node",
            f"{normalize_key('list_agent_full_name')} AS name_key",
            f"{normalize_key('list_office_name')} AS office_key",
        )
    )
    block_keys = ["name_key", "office_key"]
    blocks = aggregate(
        filter_not_null(mentions, *block_keys),
        block_keys,
        first_node="min(node)",
        last_node="max(node)",
    )
    multi_node_blocks = materialize(
        blocks.filter("first_node < last_node").drop("last_node")
    )
    edges = mentions.join(broadcast_if_small(multi_node_blocks), block_keys).select(
        "node", "first_node"
    )

    pairs = materialize(
        aggregate(
            _merge_connected_nodes(mentions, edges),
            [*AGENT_KEYS, "node"],
            record_count="sum(records)",
        )
    )
    clusters = aggregate(
        pairs, ["node"], head=f"min(struct({', '.join(AGENT_KEYS)}))", size="count(*)"
    )
    return pairs.join(
        broadcast_if_small(materialize(clusters.filter("size > 1"))), "node", "left"
    ).selectExpr(
        *AGENT_KEYS,
        "coalesce(head.list_agent_full_name, list_agent_full_name) AS group_name",
        "coalesce(head.list_agent_email, list_agent_email) AS group_email",
        "coalesce(size, 1) AS group_size",
        "record_count",
    )


def _merge_connected_nodes(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``node`` with the smallest node in its connected component of ``edges``."""
    labelled = df.join(broadcast_if_small(connected_components(edges)), "node", "left")
    return with_columns(labelled, node="coalesce(component, node)").drop("component")


def match_office_names(records: DataFrame) -> DataFrame:
    """Return (office_name, brokerage_name, spelling_count) for every listing or buyer office name.

    Names that differ only in case, accents, punctuation or legal suffix map to the same brokerage. Because many
    distinct firms have similar names, fuzzy matches need supporting evidence: either the same agents list under
    both names, or a rare name with no agents appears in the same cities as a frequent one. Names with different
    branch numbers are never merged. A brokerage's canonical name is its most frequent spelling.
    """
    sides = [
        {"office_name": "list_office_name", "agent": normalize_key("list_agent_email")},
        {"office_name": "buyer_office_name", "agent": "string(NULL)"},
    ]
    mentions = filter_not_null(
        explode_variants(records, ["city"], sides), "office_name"
    )
    usage = aggregate(mentions, ["office_name", "agent", "city"], uses="count(*)")
    match_key = (
        f"coalesce(nullif({normalize_business_name('office_name')}, ''), office_name)"
    )
    usage = materialize(with_columns(usage, node=match_key, city=normalize_key("city")))

    merged = _merge_connected_nodes(
        usage,
        stack(
            [
                _find_typo_links(filter_not_null(usage, "agent")),
                _find_buyer_typo_links(usage),
            ]
        ),
    )
    spellings = materialize(
        aggregate(merged, ["node", "office_name"], uses="sum(uses)")
    )
    brokerages = aggregate(
        spellings,
        ["node"],
        brokerage_name="min(struct(-uses, office_name)).office_name",
        spelling_count="count(*)",
    )
    return spellings.join(brokerages, "node").select(
        "office_name", "brokerage_name", "spelling_count"
    )


def _find_typo_links(usage: DataFrame) -> DataFrame:
    """Link a name to a similar one if most of its occurrences come from agents whose primary office is the latter.

    Each name is compared only with its own agents' primary (most frequent) offices, avoiding an all-pairs comparison.
    """
    agent_offices = materialize(aggregate(usage, ["agent", "node"], uses="sum(uses)"))
    agents = aggregate(
        agent_offices,
        ["agent"],
        usual="min(struct(-uses, node)).node",
        offices="count(*)",
    )
    candidates = agent_offices.join(
        broadcast_if_small(materialize(agents.filter("offices > 1"))), "agent"
    )
    is_similar = f"levenshtein(node, usual, {MAX_EDIT_DISTANCE}) > 0 AND {_extract_digits('node')} = {_extract_digits('usual')}"
    support = aggregate(
        candidates.filter(is_similar), ["node", "usual"], support="sum(uses)"
    )
    totals = aggregate(agent_offices, ["node"], uses="sum(uses)")
    return (
        support.join(totals, "node")
        .filter("2 * support > uses")
        .select("node", "usual")
    )


def _find_buyer_typo_links(usage: DataFrame) -> DataFrame:
    """Link a rare name with no agents to a frequent name one typo away, if it mostly occurs in that name's cities.

    Candidates come from symmetric-delete blocking: names one typo apart are equal after deleting at most one
    character from each. Only those pairs are compared, so their number is bounded by name length and alphabet size.
    If several frequent names pass the city check, the most frequent one is chosen.
    """
    names = materialize(
        aggregate(usage, ["node"], uses="sum(uses)", has_agents="count(agent) > 0")
    )
    block_key = f"xxhash64(overlay(node PLACING '' FROM place FOR 1), {_extract_digits('node')})"
    blocked = names.selectExpr(
        "*",
        f"explode(array_distinct(transform(sequence(1, length(node) + 1), place -> {block_key}))) AS block",
    )
    frequent = blocked.filter(
        f"uses >= {MIN_CANONICAL_RATIO} AND length(node) >= {MIN_CANONICAL_LENGTH}"
    )
    frequent = materialize(
        frequent.selectExpr("block", "node AS usual", "uses AS usual_uses")
    )
    block_matches = blocked.filter("NOT has_agents").join(
        broadcast_if_small(frequent), "block"
    )
    pair_cols = ["node", "uses", "usual", "usual_uses"]
    candidates = (
        block_matches.filter(f"usual_uses >= {MIN_CANONICAL_RATIO} * uses")
        .select(*pair_cols)
        .distinct()
    )
    cities = aggregate(usage, ["node", "city"], there="sum(uses)")
    city_overlap = candidates.join(cities, "node").join(
        cities.selectExpr("node AS usual", "city"), ["usual", "city"]
    )
    supported = aggregate(city_overlap, pair_cols, support="sum(there)").filter(
        "2 * support > uses"
    )
    return aggregate(supported, ["node"], usual="min(struct(-usual_uses, usual)).usual")


def _extract_digits(column: str) -> str:
    return f"regexp_replace({column}, '[^0-9]', '')"


def rank_brokerages(name_mapping: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each brokerage's sales totals and its rank by listing-side sales to the ``match_office_names`` output.

    Tied brokerages share a rank, so the unpartitioned window only has to sort the distinct counts.
    """
    name_mapping = materialize(name_mapping)
    sides = [
        {
            "office_name": "list_office_name",
            "listed": "close_price",
            "bought": "double(NULL)",
        },
        {
            "office_name": "buyer_office_name",
            "listed": "double(NULL)",
            "bought": "close_price",
        },
    ]
    counts = {"listed_sales": "count(listed)", "bought_sales": "count(bought)"}
    volumes = {
        "listed_volume": exact_sum("listed", 2),
        "bought_volume": exact_sum("bought", 2),
    }
    office_totals = aggregate(
        explode_variants(sales, [], sides), ["office_name"], **counts, **volumes
    )
    brokerage_totals = materialize(
        aggregate(
            name_mapping.join(office_totals, "office_name", "left"),
            ["brokerage_name"],
            **{name: f"coalesce(sum({name}), 0)" for name in counts},
            **{name: f"coalesce({exact_sum(name, 2)}, 0)" for name in volumes},
        )
    )
    ranks = aggregate(brokerage_totals, ["listed_sales"], peers="count(*)").selectExpr(
        "listed_sales",
        "sum(peers) OVER (ORDER BY listed_sales DESC) - peers + 1 AS brokerage_rank",
    )
    ranked = brokerage_totals.join(
        broadcast_if_small(materialize(ranks)), "listed_sales"
    )
    return name_mapping.join(ranked, "brokerage_name").select(
        *name_mapping.columns, "brokerage_rank", *counts, *volumes
    )
