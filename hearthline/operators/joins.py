"""Helpers for broadcast, salted and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthline.frames import aggregate, stack, unique_column_name, with_columns
from hearthline.functions.sizes import quote_identifier
from hearthline.scratch import (
    fits_broadcast,
    materialize,
    materialize_with_metric,
    release,
)
from hearthline.session import get_shuffle_partitions

# Join types that never emit unmatched lookup rows, so the lookup side can safely be replicated.
LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a table if its measured size allows it. Used for every table that can grow with the data.

    A larger table falls back to a shuffle join. If it is read directly from storage, both sides of that
    join are plain shuffles, which lets adaptive query execution split skewed partitions.
    """
    return broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows it. Otherwise rows are counted by key, keys that would
    fill more than half a task are salted, and their lookup rows are replicated once per salt value. The salt
    is derived from the input partition ID, so identical rows are also spread out and task retries are
    deterministic. Null keys are salted like any other key but never match.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup join is one of {', '.join(LOOKUP_JOIN_TYPES)}, not {how}"
        )
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    skew_col = unique_column_name("crowd", df, lookup_df)
    salt_col = unique_column_name("share", df, lookup_df)
    typed_keys = [
        f"try_cast({quote_identifier(key)} AS {dict(df.dtypes)[key]})" for key in keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    num_salts = f"coalesce({skew_col}.shares, 1)"
    skewed_keys_df = broadcast(
        _find_skewed_keys(df, key_hash).selectExpr(f"struct(*) AS {skew_col}")
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.join(
            skewed_keys_df, expr(f"{key_hash} = {skew_col}.key_hash"), "left"
        )
        return with_columns(joined_df, **{salt_col: salt_expr}).drop(skew_col)

    replicated_df = add_salt(lookup_df, f"explode(sequence(0, {num_salts} - 1))")
    return (
        add_salt(df, f"spark_partition_id() % {num_salts}")
        .join(replicated_df, [*keys, salt_col], how)
        .drop(salt_col)
    )


def _find_skewed_keys(df: DataFrame, key_hash: str) -> DataFrame:
    """Return the hash and number of salt values (``shares``) for each key with more than half a task's rows.

    The result has two numeric columns and fewer than two rows per task, so it can always be broadcast.
    """
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    per_key_df = aggregate(
        df.selectExpr(f"{key_hash} AS key_hash"), ["key_hash"], size="count(*)"
    )
    counts_df, total_rows = materialize_with_metric(per_key_df, "sum(size)")
    salt_counts_df = counts_df.selectExpr(
        "key_hash", f"int(ceil(size / {total_rows or 1}L * {max_salts})) AS shares"
    )
    skewed_keys_df = materialize(salt_counts_df.filter("shares > 1"))
    release(counts_df)
    return skewed_keys_df


def join_groups_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Inner join to a materialized table of per-group values, using null-safe equality on the keys."""
    key_conditions = [f"member.{key} <=> per_group.{key}" for key in keys]
    joined_df = df.alias("member").join(
        broadcast_if_small(groups_df).alias("per_group"),
        expr(" AND ".join([*key_conditions, f"({condition})"])),
    )
    return joined_df.selectExpr(
        "member.*",
        *(f"per_group.{name}" for name in groups_df.columns if name not in keys),
    )


def outer_join_aggregates(
    keys: Sequence[str], *dfs: DataFrame, zero_filled: Sequence[str] = ()
) -> DataFrame:
    """Combine aggregates over the same keys, equivalent to a null-safe full outer join.

    A measure is null where its table lacks the key, or 0 if it is listed in ``zero_filled``. Only one
    shuffle is needed for any number of tables, and single-row tables need no keys.
    """
    union_df = stack(dfs)
    measures = {
        name: f"coalesce(max(`{name}`), 0)" if name in zero_filled else f"max(`{name}`)"
        for name in union_df.columns
        if name not in keys
    }
    return aggregate(union_df, keys, **measures)
