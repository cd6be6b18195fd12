"""Tests for agent and office rankings and entity resolution. All names and addresses are synthetic."""

import random

import numpy as np
import pytest

from hearthline.competition import identities, network, rankings
from hearthline.operators.graphs import connected_components
from tests.support import assert_same_rows, make_df, records, rows, sales


def test_agents_rank_differently_by_volume_and_by_units(spark):
    high_unit_sales = [{"list_agent_full_name": "Busy", "close_price": 100}] * 2
    null_email_sale = {
        "list_agent_full_name": "No address",
        "list_agent_email": None,
        "close_price": 9000,
    }
    sales_df = sales(
        spark,
        [
            {"list_agent_full_name": "Rich", "close_price": 900},
            *high_unit_sales,
            null_email_sale,
        ],
    )
    assert rows(rankings.get_top_agents(sales_df), "list_agent_full_name") == [
        ("Rich",),
        ("Busy",),
    ]
    assert rows(
        rankings.get_top_agents(sales_df, by="units", limit=1), "list_agent_full_name"
    ) == [("Busy",)]


def test_agent_office_comes_from_first_sale_with_coordinates(spark, either_plan):
    office_overrides = [{"list_office_name": name} for name in (None, "Zed", "Abe")]
    sales_df = sales(
        spark, [{"list_office_name": "Unplaced", "latitude": None}, *office_overrides]
    )
    assert rows(rankings.get_top_agents(sales_df), "office_name") == [("Zed",)]


def test_offices_with_equal_units_share_a_rank(spark, either_plan):
    transactions = [
        ("A", 250, "A"),
        ("A", 250, "B"),
        ("B", 100, None),
        ("B", 200, "A"),
        ("C", 200, "A"),
        (None, 999, "A"),
    ]
    columns = ("list_office_name", "close_price", "buyer_office_name")
    shares_df = rankings.compute_market_shares(
        sales(spark, [dict(zip(columns, row)) for row in transactions])
    )
    assert_same_rows(
        rows(
            shares_df,
            "list_office_name",
            "in_house_units",
            "volume_share",
            "units_rank",
            "concentration",
        ),
        [("A", 1, 0.5, 1, 0.38), ("B", 0, 0.3, 1, 0.38), ("C", 0, 0.2, 3, 0.38)],
    )


def test_connected_components_match_union_find_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, node) for node in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(
        rows(connected_components(make_df(spark, "a int, b int", [*edges, (1, None)])))
    ) == sorted(expected)


def test_agents_are_linked_by_email_or_by_name_and_office(spark, either_plan):
    agent_rows = [
        ("Ada", "ada@a.example", "Acorn"),
        ("ADA ", "team@a.example", " acorn"),
        ("Bo", "TEAM@a.example", None),
        ("Bo", "TEAM@a.example", "Birch"),
        ("Ada", "other@c.example", "Cedar"),
        ("Cy", " ", ""),
        ("Cy", "", ""),
        ("Di", None, "Acorn"),
    ]
    columns = ("list_agent_full_name", "list_agent_email", "list_office_name")
    resolved_df = identities.resolve_agent_identities(
        records(spark, [dict(zip(columns, row)) for row in agent_rows])
    )
    team_identity = ("ADA ", "team@a.example", 3)
    assert sorted(rows(resolved_df)) == [
        ("ADA ", "team@a.example", *team_identity, 1),
        ("Ada", "ada@a.example", *team_identity, 1),
        ("Ada", "other@c.example", "Ada", "other@c.example", 1, 1),
        ("Bo", "TEAM@a.example", *team_identity, 2),
        ("Cy", "", "Cy", "", 1, 1),
        ("Cy", " ", "Cy", " ", 1, 1),
    ]


def test_office_names_merge_by_normalized_name_or_typo_with_shared_agent(spark):
    office_agent_pairs = [
        *[("Zéphor & Partners", "ada@z.example")] * 4,
        ("ZÉPHOR AND PARTNERS, INC. ", None),
        ("Zéphor & Partnres", "ada@z.example"),
        ("Zaphor & Partners", "bo@elsewhere.example"),
        *[("Acorn #12", "cy@a.example")] * 2,
        ("Acorn #13", "cy@a.example"),
        ("???", None),
        ("!!!", None),
    ]
    overrides = [
        {
            "list_office_name": name,
            "list_agent_email": email,
            "buyer_office_name": "acorn #12",
            "close_price": 10,
        }
        for name, email in office_agent_pairs
    ]
    ranked_df = identities.rank_brokerages(
        identities.match_office_names(records(spark, overrides)),
        sales(spark, overrides),
    )
    brokerages_df = ranked_df.drop("office_name", "bought_volume").distinct()
    assert sorted(rows(brokerages_df)) == [
        ("!!!", 1, 3, 1, 0, 10.0),
        ("???", 1, 3, 1, 0, 10.0),
        ("Acorn #13", 1, 3, 1, 0, 10.0),
        ("Zaphor & Partners", 1, 3, 1, 0, 10.0),
        ("Zéphor & Partners", 3, 1, 6, 0, 60.0),
        ("acorn #12", 2, 2, 2, 12, 20.0),
    ]


def test_rare_buyer_office_typo_merges_but_similarly_named_firms_do_not(spark):
    purchases = [
        *[("Alder Realty", "Ashby")] * 10,
        ("Alder Raelty", "Ashby"),
        *[("Elder Realty", "Ashby")] * 6,
        ("Alden Realty", "Faraway"),
    ]
    overrides = [{"buyer_office_name": name, "city": city} for name, city in purchases]
    overrides.append(
        {"list_office_name": "Older Realty", "list_agent_email": "oz@older.example"}
    )
    brokerage_by_office = dict(
        rows(
            identities.match_office_names(records(spark, overrides)),
            "office_name",
            "brokerage_name",
        )
    )
    assert brokerage_by_office.pop("Alder Raelty") == "Alder Realty"
    assert all(
        name == canonical_name for name, canonical_name in brokerage_by_office.items()
    )


def test_buyer_office_typo_matches_correct_firm_despite_more_frequent_candidates(spark):
    # The firm names and their misspellings are synthetic.
    purchases = [
        *[("Alder Realty", "Faraway")] * 30,
        *[("Alden Realty", "Ashby")] * 10,
        ("Aldex Realty", "Ashby"),
        *[("Birch Homes", city) for city in ("Ashby", "Brook", "Cove")] * 5,
        *[("Birca Homes", "Ashby"), ("Birce Homes", "Brook"), ("Birco Homes", "Cove")]
        * 20,
        *[("Bircx Homes", city) for city in ("Ashby", "Brook", "Cove")],
    ]
    overrides = [{"buyer_office_name": name, "city": city} for name, city in purchases]
    brokerage_by_office = dict(
        rows(
            identities.match_office_names(records(spark, overrides)),
            "office_name",
            "brokerage_name",
        )
    )
    merged_names = {
        name: canonical_name
        for name, canonical_name in brokerage_by_office.items()
        if name != canonical_name
    }
    assert merged_names == {
        "Aldex Realty": "Alden Realty",
        "Bircx Homes": "Birch Homes",
    }


def test_pagerank_matches_dense_power_iteration(spark):
    rng = random.Random(7)
    transactions = [
        (rng.randrange(12), rng.choice([3, 3, rng.randrange(2, 15)])) for _ in range(80)
    ]
    office_pairs = [(str(buyer), str(seller)) for buyer, seller in transactions] + [
        (None, "3"),
        ("3", None),
    ]
    ranks_df = network.compute_office_pagerank(
        make_df(
            spark, "buyer_office_name string, list_office_name string", office_pairs
        )
    )

    edges = [pair for pair in transactions if pair[0] != pair[1]]
    offices = sorted({office for edge in edges for office in edge})
    weights = np.array(
        [[edges.count((buyer, seller)) for seller in offices] for buyer in offices]
    )
    out_degree = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, weights / np.maximum(out_degree, 1), 1 / len(offices)
    )
    scores = np.full(len(offices), 1 / len(offices))
    for _ in range(20):
        scores = 0.15 / len(offices) + 0.85 * scores @ transition_matrix
    assert (out_degree == 0).any() and scores.sum() == pytest.approx(1)
    expected = zip(
        map(str, offices),
        weights.sum(axis=0).tolist(),
        out_degree.ravel().tolist(),
        scores.tolist(),
    )
    assert_same_rows(rows(ranks_df), list(expected))
