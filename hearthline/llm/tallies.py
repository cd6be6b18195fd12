"""Compute exact corpus-wide fingerprint counts and join them back to the source texts.

A text has hundreds of shingles or phrases and nearly all are unique, so exploding to one row each for an
aggregation and join would produce many times the corpus size. Instead, each block of texts pre-aggregates its
fingerprints and shuffles the partial counts, packed into one row per hash range, to be summed. Only duplicated
fingerprints are sent back. A fingerprint costs one entry per block regardless of its frequency.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.frames import stack, with_columns
from hearthline.llm.batches import (
    to_binary_array,
    flatten_binary,
    offsets_to_group_ids,
    run_offsets,
    split_by_label,
    iter_text_chunks,
)
from hearthline.llm.corpus import DistinctTexts, discarding_shuffle_files
from hearthline.scratch import materialize, release
from hearthline.session import get_shuffle_partitions

# Block size scales with the corpus to keep packed rows dense, capped at what a single task can sort.
MIN_BLOCK_BYTES = 8 * 1024 * 1024
MAX_BLOCK_BYTES = 64 * 1024 * 1024
PREFERRED_BLOCKS = 2048

_PACKED_SCHEMA = "block int, fingerprints binary, counts binary"


class FingerprintCounts(NamedTuple):
    """A block's sorted fingerprints that occur more than once in the corpus, with their corpus-wide counts."""

    fingerprints: np.ndarray
    counts: np.ndarray

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each fingerprint. The fingerprints must come from this block."""
        if not len(self.fingerprints):
            return np.ones(len(fingerprints), np.int64)
        indices = np.minimum(
            np.searchsorted(self.fingerprints, fingerprints), len(self.fingerprints) - 1
        )
        return np.where(
            self.fingerprints[indices] == fingerprints, self.counts[indices], 1
        )


Fingerprinter = Callable[[pa.Array], np.ndarray]
BatchProcessor = Callable[[pa.RecordBatch, FingerprintCounts], Iterable[pa.RecordBatch]]


def map_with_fingerprint_counts(
    texts: DistinctTexts, fingerprint: Fingerprinter, read: BatchProcessor, schema: str
) -> DataFrame:
    """Count fingerprints across all texts, apply ``read`` to the texts and counts, and materialize the result.

    ``fingerprint`` maps a text column to unsigned 64-bit hashes, one per occurrence to count. ``read`` takes a
    batch of (text_id, text) rows and the counts for their fingerprints, and yields batches matching ``schema``.
    """
    spark = texts.table.sparkSession
    block_expr, num_blocks = texts.blocks(
        min(max(texts.size // PREFERRED_BLOCKS, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
    )
    blocks_df = texts.table.selectExpr(f"{block_expr} AS block", "text_id", "text")
    num_shards = max(num_blocks, get_shuffle_partitions(spark))

    partial_counts_df = blocks_df.mapInArrow(
        partial(_count_block_fingerprints, fingerprint, num_shards),
        f"shard int, {_PACKED_SCHEMA}",
    )
    totals_df = (
        partial_counts_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_sum_shard_counts, _PACKED_SCHEMA)
    )
    with discarding_shuffle_files(spark):
        duplicate_counts_df = materialize(totals_df)
        combined_df = with_columns(
            stack([duplicate_counts_df, blocks_df]), is_text="text IS NOT NULL"
        )
        partitioned_df = combined_df.repartitionById(
            num_blocks, "block"
        ).sortWithinPartitions("block", "is_text")
        result_df = materialize(
            partitioned_df.mapInArrow(partial(_process_blocks, read), schema)
        )
    release(duplicate_counts_df)
    return result_df


def _count_block_fingerprints(
    fingerprint: Fingerprinter, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for block in split_by_label(batch, batch["block"].to_numpy()):
            fingerprints = np.concatenate(
                [fingerprint(chunk["text"]) for chunk in iter_text_chunks([block])]
            )
            fingerprints.sort()
            group_offsets = run_offsets(fingerprints)
            distinct_fingerprints = fingerprints[group_offsets[:-1]]
            shard_ids = (
                (distinct_fingerprints >> np.uint64(32)) * np.uint64(shards)
                >> np.uint64(32)
            ).astype(np.int32)
            shard_offsets = run_offsets(shard_ids)
            key_columns = {
                "shard": shard_ids[shard_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
            }
            yield pa.record_batch(
                key_columns
                | _pack_counts(
                    distinct_fingerprints, np.diff(group_offsets), shard_offsets
                )
            )


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    fingerprints, counts, row_offsets = _unpack_counts(shard)
    order = np.argsort(fingerprints)
    group_offsets = run_offsets(fingerprints[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_indices = np.flatnonzero(totals > 1)
    source_rows = offsets_to_group_ids(row_offsets)[duplicate_indices]
    output_offsets = run_offsets(source_rows)
    key_columns = {"block": shard["block"].take(source_rows[output_offsets[:-1]])}
    return pa.table(
        key_columns
        | _pack_counts(
            fingerprints[duplicate_indices], totals[duplicate_indices], output_offsets
        )
    )


def _process_blocks(
    read: BatchProcessor, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's counts, then stream its texts through ``read``. Count rows must precede text rows."""
    current_block = None
    count_batches = []
    block_counts = None
    for batch in batches:
        group_keys = 2 * batch["block"].to_numpy() + batch["is_text"].to_numpy(
            zero_copy_only=False
        )
        for rows in split_by_label(batch, group_keys):
            if rows["block"][0].as_py() != current_block:
                current_block = rows["block"][0].as_py()
                count_batches = []
                block_counts = None
            if not rows["is_text"][0].as_py():
                count_batches.append(rows)
                continue
            if block_counts is None:
                fingerprints, counts, _ = _unpack_counts(
                    pa.Table.from_batches(count_batches, batch.schema)
                )
                order = np.argsort(fingerprints)
                block_counts = FingerprintCounts(fingerprints[order], counts[order])
            for chunk in iter_text_chunks([rows]):
                yield from read(chunk, block_counts)


def _pack_counts(
    fingerprints: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each group into one row. Most counts are 1, so only the others are stored, as (index in row, count)."""
    sparse_indices = np.flatnonzero(counts > 1)
    sparse_offsets = np.searchsorted(sparse_indices, offsets)
    pairs = np.column_stack(
        [
            sparse_indices - offsets[offsets_to_group_ids(sparse_offsets)],
            counts[sparse_indices],
        ]
    ).astype(np.int64)
    return {
        "fingerprints": to_binary_array(fingerprints, 8 * offsets),
        "counts": to_binary_array(pairs.ravel(), 16 * sparse_offsets),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(rows["fingerprints"].combine_chunks())
    sparse_data, sparse_offsets = flatten_binary(rows["counts"].combine_chunks())
    indices, values = sparse_data.view(np.int64).reshape(-1, 2).T
    counts = np.ones(len(data) // 8, np.int64)
    counts[(offsets // 8)[offsets_to_group_ids(sparse_offsets // 16)] + indices] = (
        values
    )
    return data.view(np.uint64), counts, offsets // 8
