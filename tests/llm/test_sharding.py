from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from hearthline.llm import sharding
from hearthline.llm.sharding import (
    swap_index_sql,
    fisher_yates_sql,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.support import get_final_plan, rows


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert (
        set(sizes) <= set(range(num_shards))
        and max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    )
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_permutation_matches_in_place_fisher_yates(spark):
    sizes_df = spark.range(1, 300).selectExpr("int(id) AS size")
    swap_indices_expr = (
        f"transform(sequence(0, size - 1), step -> {swap_index_sql('step', 'size')})"
    )
    for swap_indices, permutation in rows(
        sizes_df.selectExpr(swap_indices_expr, fisher_yates_sql("size", "size"))
    ):
        expected = list(range(len(swap_indices)))
        for step in reversed(range(len(swap_indices))):
            expected[step], expected[swap_indices[step]] = (
                expected[swap_indices[step]],
                expected[step],
            )
        assert permutation == expected


def test_shuffle_is_balanced_uncorrelated_and_deterministic_per_seed(
    spark, monkeypatch, large_table_plans
):
    monkeypatch.setattr(sharding, "_RUN", 4)
    sharded_df = shuffle_into_shards(
        spark.range(2003, numPartitions=2), 16, bucket_bytes=2000
    )
    actual = sorted(rows(sharded_df))
    assert "Python" not in get_final_plan(sharded_df) and "Arrow" not in get_final_plan(
        sharded_df
    )
    assert [row[0] for row in actual] == list(range(2003))
    assert_balanced_and_contiguous([row[1:] for row in actual], 16)
    assert np.abs(np.corrcoef(np.array(actual).T)[0, 1:]).max() < 0.08
    assert (
        sorted(
            rows(
                shuffle_into_shards(spark.range(2002, -1, -1, 5), 16, bucket_bytes=2000)
            )
        )
        == actual
    )
    assert (
        len(
            set(
                rows(
                    shuffle_into_shards(
                        spark.range(2003), 16, seed=1, bucket_bytes=2000
                    )
                )
            )
            & set(actual)
        )
        < 10
    )


def test_duplicate_rows_are_distributed_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RUN", 100)
    df = spark.range(1500).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "map(1, 2) AS tags"
    )
    actual = rows(
        shuffle_into_shards(df, 4, bucket_bytes=3000), "doc_id", "shard", "slot"
    )
    assert_balanced_and_contiguous([row[1:] for row in actual], 4)
    duplicates_per_shard = Counter(
        shard for doc_id, shard, _ in actual if doc_id is None
    )
    assert (
        duplicates_per_shard.total() == 500 and min(duplicates_per_shard.values()) > 90
    )


def test_writes_edge_case_rows_in_slot_order(awkward, tmp_path):
    written_df = write_shards(
        awkward, str(tmp_path / "shards"), 3, bucket_bytes=100_000
    )
    assert sort_rows(rows(written_df, "doc_id", "text", "source")) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(rows(written_df, "shard", "slot"), 3)
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [0, 1, 2, 3]


def test_empty_input_returns_no_rows(empty, tmp_path):
    assert write_shards(empty, str(tmp_path / "shards"), 16).collect() == []
