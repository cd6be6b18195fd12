"""Deduplicate a corpus into distinct texts and join per-text results back to the documents."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthline.frames import aggregate, unique_column_name, with_columns
from hearthline.llm.expressions import TEXT_EXPR, TEXT_KEY_EXPR
from hearthline.operators.joins import join_lookup
from hearthline.scratch import materialize_with_metric

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The partition ID and row index encoded in a monotonically_increasing_id() value.
_PARTITION = "shiftright(text_id, 33)"
_ROW = f"(text_id % {2**33})"


class DistinctTexts(NamedTuple):
    """A materialized table of (text_id, text_key, text, copies, first_doc_id), with its row count and text bytes.

    The table was written in ``partitions`` partitions of at most ``partition_rows`` rows each, and ``text_id``
    is sequential within each partition.
    """

    table: DataFrame
    count: int
    size: int
    partitions: int
    partition_rows: int

    def blocks(self, block_bytes: int) -> tuple[str, int]:
        """Return a SQL expression for each text's zero-based block ID, and the number of blocks.

        Each block holds about ``block_bytes`` of consecutive texts. Texts are in hash order, so blocks with
        equal row counts have similar sizes.
        """
        blocks_per_partition = max(
            1,
            math.ceil(
                self.partition_rows * self.size / max(self.count, 1) / block_bytes
            ),
        )
        rows_per_block = math.ceil(self.partition_rows / blocks_per_partition)
        return (
            f"int({_PARTITION} * {blocks_per_partition} + {_ROW} div {rows_per_block})",
            self.partitions * blocks_per_partition,
        )


def deduplicate_texts(documents: DataFrame) -> DistinctTexts:
    """Remove exact duplicates. Map-side aggregation keeps heavily duplicated texts from skewing the shuffle."""
    distinct_df = aggregate(
        documents.selectExpr("doc_id", f"{TEXT_EXPR} AS text"),
        ["text"],
        copies="count(*)",
        first_doc_id="min(doc_id)",
    )
    indexed_df = with_columns(
        distinct_df, text_id="monotonically_increasing_id()", text_key=TEXT_KEY_EXPR
    )
    partition_stats = ", ".join(
        f"coalesce(max({id_part}), 0) + 1" for id_part in (_PARTITION, _ROW)
    )
    metrics_expr = (
        f"struct(count(*), coalesce(sum(octet_length(text)), 0), {partition_stats})"
    )
    with discarding_shuffle_files(documents.sparkSession):
        table, metrics = materialize_with_metric(indexed_df, metrics_expr)
    return DistinctTexts(table, *metrics)


@contextmanager
def discarding_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in this context as soon as the query finishes.

    Otherwise they remain until the next garbage collection, and repeated shuffles of a corpus fill the disks.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def join_text_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join per-text results, keyed by ``text_key``, to the documents.

    Result columns replace document columns of the same name and are null for unmatched documents.
    """
    result_columns = [name for name in results.columns if name != "text_key"]
    return _join_on_text_key(
        documents.drop(*result_columns), results, TEXT_KEY_EXPR, "left"
    )


def exclude_texts(
    documents: DataFrame, rejected: DataFrame, key_expr: str = TEXT_KEY_EXPR
) -> DataFrame:
    """Return the documents whose ``key_expr`` matches no ``text_key`` in ``rejected``."""
    return _join_on_text_key(documents, rejected, key_expr, "left_anti")


def _join_on_text_key(
    documents: DataFrame, results: DataFrame, key_expr: str, how: str
) -> DataFrame:
    """Join on content rather than ID, so documents with null or duplicate IDs need no special handling."""
    original_name = next(
        (name for name in documents.columns if name.lower() == "text_key"), "text_key"
    )
    temp_name = unique_column_name("own_text_key", documents, results)
    keyed_df = with_columns(
        documents.withColumnRenamed(original_name, temp_name), text_key=key_expr
    )
    return (
        join_lookup(keyed_df, results, ["text_key"], how)
        .drop("text_key")
        .withColumnRenamed(temp_name, original_name)
    )
