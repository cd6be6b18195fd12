from collections import Counter

import pytest

from hearthline.operators.graphs import connected_components
from hearthline.operators.joins import LOOKUP_JOIN_TYPES, join_lookup
from tests.support import make_df, rows, settings

FIXED_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows are identical, a third have a null key, and the rest are unique."""
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END) AS key"
    return spark.range(0, 4800, 1, 16).selectExpr(key_expr, "'ours' AS share")


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_join_lookup_matches_plain_join(spark, either_plan, how):
    lookup_df = make_df(
        spark,
        "key long, crowd string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")],
    )
    expected_df = make_skewed_df(spark).join(lookup_df, "key", how)
    joined_df = join_lookup(make_skewed_df(spark), lookup_df, ["key"], how)
    assert joined_df.columns == expected_df.columns
    assert Counter(rows(joined_df)) == Counter(rows(expected_df))


def test_join_lookup_spreads_skewed_keys_across_partitions(spark, large_table_plans):
    lookup_df = make_df(spark, "key int, name string", [(7, "a")])
    with settings(spark, FIXED_PARTITION_SETTINGS):
        joined_df = join_lookup(make_skewed_df(spark), lookup_df, ["key"], "left")
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(
                joined_df.selectExpr("spark_partition_id()", "name")
            )
        )
    assert partition_sizes.total() == 4800 and max(partition_sizes.values()) < 4800 / 5


def test_connected_components_handles_hub_with_edges_across_partitions(
    spark, large_table_plans
):
    edges_df = spark.range(0, 300, 1, 4).selectExpr(
        "id", "if(id < 200, 1000, id + 2000) AS other"
    )
    expected = {(node, 0) for node in [*range(1, 200), 1000]} | {
        (node + 2000, node) for node in range(200, 300)
    }
    assert sorted(rows(connected_components(edges_df))) == sorted(expected)


def test_join_lookup_handles_empty_input_on_either_side(spark, large_table_plans):
    non_empty_df = make_df(spark, "key int", [(1,), (1,)])
    empty_df = make_df(spark, "key int", [])
    assert rows(join_lookup(empty_df, non_empty_df, ["key"], "left")) == []
    assert rows(join_lookup(non_empty_df, empty_df, ["key"], "left_anti")) == [
        (1,),
        (1,),
    ]


def test_join_lookup_rejects_join_types_that_emit_replicated_lookup_rows(spark):
    with pytest.raises(ValueError, match="not full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")
