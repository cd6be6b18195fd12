"""A seeded two-pass external shuffle into shards of equal row counts, implemented in pure Spark SQL.

The first pass assigns rows by seeded hash to buckets that fit in memory. The second applies a Fisher-Yates
shuffle within each bucket. Concatenating the buckets gives a uniform permutation, which is split into shards.
All randomness is derived from the seed and the row content, so task retries are deterministic.
"""

import math

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, stack, with_columns
from hearthline.llm.corpus import discarding_shuffle_files
from hearthline.llm.expressions import let
from hearthline.operators.joins import join_lookup
from hearthline.scratch import (
    materialize,
    materialize_with_metric,
    release,
    releasing_intermediates,
)
from hearthline.session import get_shuffle_partitions

BUCKET_BYTES = 4 * 1024 * 1024
BUCKETS_PER_TASK = 16

# Chunk size for computing cumulative sums over buckets and for numbering duplicate rows.
_RUN = 4096
_TIMESTAMP_FORMAT_OPTIONS = "map('timestampFormat', 'y-M-d H:m:s.SSSSSSXXX', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows, adding a zero-based ``shard`` and a consecutive zero-based ``slot`` within each shard.

    Shard row counts differ by at most one. The result depends on the seed and the row content, not on input
    order or partitioning. Nulls, empty texts and duplicates are shuffled like any other rows, and existing
    ``shard`` or ``slot`` columns are replaced. A row larger than ``bucket_bytes`` enlarges its bucket
    accordingly. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records_df = rows.drop("shard", "slot").selectExpr("struct(*) AS record")
    hashed_df = records_df.selectExpr(
        "record", f"to_json(record, {_TIMESTAMP_FORMAT_OPTIONS}) AS content"
    ).selectExpr(
        "record", "unhex(sha2(content, 256)) AS digest", "octet_length(content) AS size"
    )
    digest_counts_df, (total_rows, total_bytes, has_duplicates) = (
        materialize_with_metric(
            aggregate(hashed_df, ["digest"], copies="count(*)", size="sum(size)"),
            "struct(coalesce(sum(copies), 0), coalesce(sum(size), 0), bool_or(copies > 1))",
        )
    )
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    bucket_expr = f"int(pmod(xxhash64({seed}L, digest, copy_no), {num_buckets}))"
    offsets_df = _compute_bucket_offsets(
        with_columns(_explode_duplicates(digest_counts_df), bucket=bucket_expr)
    )
    if has_duplicates:
        numbered_df = _number_duplicates(
            hashed_df,
            materialize(digest_counts_df.filter("copies > 1").select("digest")),
        )
    else:
        numbered_df = hashed_df.selectExpr("record", "digest", "0L AS copy_no")
    release(digest_counts_df)

    buckets_df = _collect_buckets(
        with_columns(numbered_df, bucket=bucket_expr), offsets_df, num_buckets
    )
    shuffled_expr = let(
        f"transform({fisher_yates_sql('size(members)', f'{seed}L, bucket')}, pick -> members[arrival[pick].place].record)",
        arrival="sort_array(transform(members, (it, place) -> struct(it.digest, it.copy_no, place AS place)))",
    )
    shuffled_df = buckets_df.selectExpr(
        "start", f"posexplode({shuffled_expr}) AS (place, record)"
    )
    shard_expr = f"(start + place) * {num_shards} div {max(total_rows, 1)}"
    shard_start_expr = (
        f"({shard_expr} * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return shuffled_df.selectExpr(
        "record.*",
        f"int({shard_expr}) AS shard",
        f"start + place - {shard_start_expr} AS slot",
    )


def write_shards(
    rows: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them as Parquet under ``output_dir/shard=N``, and return the written dataset.

    ``output_dir`` must not already exist. Reading a shard's files in filename order yields its rows in slot order.
    """
    spark = rows.sparkSession
    with releasing_intermediates(), discarding_shuffle_files(spark):
        sharded_df = shuffle_into_shards(rows, num_shards, seed, bucket_bytes)
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(output_dir)


def fisher_yates_sql(size: str, seed: str) -> str:
    """Build a SQL expression for a seeded Fisher-Yates permutation of 0 to ``size`` - 1.

    Counting down from the last index, step i swaps index i with a random index j <= i. SQL arrays are immutable
    and copying one per swap would be quadratic, so the result is derived from the swap indices instead. Step i
    receives the value written to j by the most recent earlier step that chose j, or j itself if there is none.
    The value a step writes is the one previously at its own index, which in turn comes from the most recent step
    that chose that index, and so on. These chains are resolved by pointer doubling.
    """

    def build_accesses_sql(index_expr: str, is_lookup_expr: str) -> str:
        return f"transform(steps, step -> struct({index_expr} AS place, step AS step, {is_lookup_expr} AS is_look))"

    last_writer_expr = "if(get(visits, number + 1).place = visit.place, get(visits, number + 1).step, NULL)"
    link_expr = f"struct(visit.is_look, visit.step, visit.place AS place, {last_writer_expr} AS writer)"
    pointers_expr = "transform(slice(links, size(steps) + 1, size(steps)), look -> coalesce(look.writer, look.place))"
    doubling_rounds_expr = "sequence(0, int(ceil(log2(size(steps)))))"
    return let(
        "transform(slice(links, 1, size(steps)), swap -> coalesce(origins[swap.writer], swap.place))",
        steps=f"sequence(0, {size} - 1)",
        visits=f"sort_array(concat({build_accesses_sql(swap_index_sql('step', seed), 'false')}, {build_accesses_sql('step', 'true')}))",
        links=f"sort_array(transform(visits, (visit, number) -> {link_expr}))",
        origins=f"aggregate({doubling_rounds_expr}, {pointers_expr}, (hops, doubling) -> transform(hops, hop -> hops[hop]))",
    )


def swap_index_sql(step: str, seed: str) -> str:
    """Build a SQL expression for the swap index of a shuffle step, from 0 to ``step`` inclusive."""
    return f"int(pmod(xxhash64({seed}, {step}), {step} + 1))"


def _collect_buckets(
    bucketed_df: DataFrame, starts: DataFrame, buckets: int
) -> DataFrame:
    """Return one row per bucket with its ``members`` and ``start`` offset, collected in a single shuffle.

    Each task gets a contiguous range of buckets, so partition order matches permutation order.
    """
    num_tasks = min(
        buckets,
        max(
            math.ceil(buckets / BUCKETS_PER_TASK),
            get_shuffle_partitions(bucketed_df.sparkSession),
        ),
    )
    assigned_df = with_columns(
        stack([bucketed_df, starts]), task=f"int(bucket * {num_tasks}L div {buckets})"
    )
    members_expr = "collect_list(nvl2(digest, struct(digest, copy_no, record), NULL))"
    return aggregate(
        assigned_df.repartitionById(num_tasks, "task"),
        ["task", "bucket"],
        members=members_expr,
        start="max(start)",
    )


def _number_duplicates(
    hashed_df: DataFrame, duplicate_digests_df: DataFrame
) -> DataFrame:
    """Assign duplicate rows distinct ``copy_no`` values so they do not all hash to the same bucket."""
    unique_df = join_lookup(
        hashed_df, duplicate_digests_df, ["digest"], "left_anti"
    ).selectExpr("record", "digest", "0L AS copy_no")
    duplicates_df = join_lookup(
        hashed_df, duplicate_digests_df, ["digest"], "left_semi"
    )
    groups_df = aggregate(
        duplicates_df, ["digest"], record="first(record)", copies="count(*)"
    )
    return unique_df.unionByName(
        _explode_duplicates(groups_df).select(*unique_df.columns)
    )


def _explode_duplicates(groups_df: DataFrame) -> DataFrame:
    """Explode each group into one row per ``copy_no`` from 0 to ``copies`` - 1.

    Groups are first split into chunks and repartitioned, so a very large group is expanded by many tasks.
    """
    chunks_df = groups_df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_RUN}L)) AS first_copy"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(groups_df.sparkSession), "digest", "first_copy"
    )
    return repartitioned_df.selectExpr(
        "*",
        f"explode(sequence(first_copy, least(first_copy + {_RUN}, copies) - 1)) AS copy_no",
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Count the rows before each bucket. Only one total per chunk of buckets enters the single-partition window."""
    bucket_sizes_df = with_columns(
        aggregate(bucketed_df, ["bucket"], members="count(*)"), run=f"bucket div {_RUN}"
    )
    local_offsets_df = materialize(
        with_columns(
            bucket_sizes_df,
            start="sum(members) OVER (PARTITION BY run ORDER BY bucket) - members",
        )
    )
    chunk_offsets_df = aggregate(
        local_offsets_df, ["run"], members="sum(members)"
    ).selectExpr("run", "sum(members) OVER (ORDER BY run) - members AS run_start")
    offsets_df = materialize(
        local_offsets_df.join(chunk_offsets_df, "run").selectExpr(
            "bucket", "run_start + start AS start"
        )
    )
    release(local_offsets_df)
    return offsets_df
