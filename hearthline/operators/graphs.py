"""Connected components and PageRank as iterative joins. Each iteration is materialized to truncate lineage."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, stack, explode_variants, with_columns
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small, join_lookup
from hearthline.scratch import materialize, materialize_with_metric, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge table, labelling each component by its smallest node.

    That root node has no output row. In each iteration, every node takes its smallest neighbour as its
    parent; edges to a parent move up to the grandparent and other edges move to both endpoints' parents
    (algorithm A in Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components").
    The edge count never grows, and a chain converges in a logarithmic rather than linear number of iterations.
    """
    previous_dfs = ()
    while True:
        pairs_df = edges_df.toDF("a", "b").filter("a != b")
        canonical_df = materialize(
            pairs_df.selectExpr(
                "greatest(a, b) AS high", "least(a, b) AS low"
            ).distinct()
        )
        release(*previous_dfs)
        endpoints_df = explode_variants(
            canonical_df, ["low"], [{"node": "high"}, {"node": "low"}]
        )
        nodes_df = aggregate(
            endpoints_df, ["node"], parent="min(low)", degree="count(*)"
        )
        parents_df, num_internal_nodes = materialize_with_metric(
            nodes_df, "count_if(parent != node AND degree > 1)"
        )
        if not num_internal_nodes:
            release(parents_df)
            return canonical_df.toDF("node", "component")
        previous_dfs = canonical_df, parents_df
        for endpoint in ("high", "low"):
            joined_df = join_lookup(
                with_columns(canonical_df, node=endpoint), parents_df, ["node"]
            )
            canonical_df = joined_df.drop("node", "degree").withColumnRenamed(
                "parent", f"{endpoint}_parent"
            )
        edges_df = canonical_df.selectExpr(
            "if(high_parent = low, high, high_parent)", "low_parent"
        )


def page_rank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, in_weight, out_weight, score) from distinct (source, target, weight) edges.

    Scores start uniform and always sum to 1. Each node distributes its score in proportion to its outgoing
    edge weights; a dangling node distributes its score evenly to all nodes.
    """
    edges_df = materialize(edges_df)
    endpoints_df = explode_variants(
        edges_df,
        [],
        [
            {"node": "target", "in_weight": "weight", "out_weight": "0L"},
            {"node": "source", "in_weight": "0L", "out_weight": "weight"},
        ],
    )
    nodes_df, num_nodes = materialize_with_metric(
        aggregate(
            endpoints_df,
            ["node"],
            in_weight="sum(in_weight)",
            out_weight="sum(out_weight)",
        ),
        "count(*)",
    )
    uniform_score = 1 / max(num_nodes, 1)
    dangling_mass_expr = "coalesce(sum(if(out_weight = 0, score, 0)), 0)"
    scores_df, dangling_mass = materialize_with_metric(
        with_columns(nodes_df, score=literal(uniform_score)), dangling_mass_expr
    )
    for _ in range(iterations):
        previous_df = scores_df
        sources_df = broadcast_if_small(scores_df).filter("out_weight > 0")
        contributions_df = edges_df.join(
            sources_df.selectExpr("node AS source", "score / out_weight AS per_weight"),
            "source",
        )
        contributions_df = contributions_df.selectExpr(
            "target AS node", "weight * per_weight AS received"
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        updated_df = aggregate(
            stack([nodes_df, contributions_df]),
            ["node"],
            in_weight="sum(in_weight)",
            out_weight="sum(out_weight)",
            score=f"{literal(base_score)} + {literal(damping)} * coalesce(sum(received), 0)",
        )
        scores_df, dangling_mass = materialize_with_metric(
            updated_df, dangling_mass_expr
        )
        release(previous_df)
    release(edges_df, nodes_df)
    return scores_df
