"""Remove long repeated substrings using a suffix array built by prefix-free parsing.

A rolling hash selects trigger strings, which split the texts into overlapping phrases (Boucher et al., 2019).
Each corpus suffix is then a phrase suffix followed by a suffix of the parse, and is sorted by the rank of the
former in the dictionary's suffix array and of the latter in the parse's. Adjacent suffixes whose common prefix
reaches the minimum length are repeats. Three properties allow the work to be distributed:

- A string is a trigger if its minimum rolling hash is at its first or last position. This bounds the gap between
  triggers, so every repeat contains a whole phrase, and suffixes that lead into a unique phrase need no sorting.
- Equal suffixes lead into the same phrase, so the suffix array is partitioned by phrase into independent slices.
- Very frequent phrases are salted across several slices to avoid skew, and their distinct suffixes are merged in
  a second stage.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hearthline.frames import stack, with_columns
from hearthline.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    iter_slices,
    run_offsets,
)
from hearthline.llm.corpus import (
    join_text_results,
    discarding_shuffle_files,
    deduplicate_texts,
)
from hearthline.llm.expressions import TEXT_EXPR, let
from hearthline.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_uint64,
    sliding_minimum,
    hash_spans,
)
from hearthline.llm.spans import merge_spans
from hearthline.llm.tallies import FingerprintCounts, map_with_fingerprint_counts
from hearthline.scratch import materialize, release
from hearthline.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 200
HASH_BYTES = 8

# Each slice sorts about PHRASES_PER_SLICE occurrences. Frequent phrases are salted into groups of about CROWD.
PHRASES_PER_SLICE = 32_768
CROWD = 1024
SLICES_PER_TASK = 16

_SPANS_SCHEMA = "text_id long, start long, stop long"
_ROW_BATCH_SIZE = 16_384
_ENTRY_DTYPE = np.dtype(
    [("phrase", "i8"), ("content", "u8"), ("text_id", "i8"), ("start", "i8")]
)


class Phrases(NamedTuple):
    """Phrase occurrences in a batch of texts. Each covers the suffixes that start up to ``lead`` bytes before it."""

    hashes: np.ndarray
    starts: np.ndarray
    leads: np.ndarray
    text_of: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 bytes of the text outside those spans.

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs elsewhere, in the same
    document or another. Every occurrence is removed, including the first. Spans are maximal byte ranges, stop
    exclusive, and may split a multi-byte character. A null text is treated as empty, and a text shorter than
    ``length`` is kept in full. Duplicate rows count as repeats regardless of their ids. Other columns pass
    through, and existing columns with the two output names are replaced.
    """
    if max_trigger_gap(length) < 2:
        raise ValueError(f"repeats must be at least {HASH_BYTES + 5} bytes long")

    def hash_phrases(column: pa.Array) -> np.ndarray:
        return parse_phrases(*flatten_binary(column), length).hashes

    texts = deduplicate_texts(documents)
    schema = "phrase long, occurrences long, text_id long, start long, lead long, reach long, context binary"
    occurrences = map_with_fingerprint_counts(
        texts, hash_phrases, partial(_find_repeated_phrases, length), schema
    )
    duplicate_text_spans = texts.table.filter("copies > 1").selectExpr(
        "text_id", "0L AS start", "bigint(octet_length(text)) AS stop"
    )
    with discarding_shuffle_files(documents.sparkSession):
        sorted_slices, spans = _find_repeated_spans(occurrences, length)
        release(occurrences)
        merged = merge_spans(
            stack([spans, duplicate_text_spans.filter(f"stop >= {length}")]), "text_id"
        )
        spans_by_text = materialize(
            texts.table.join(merged, "text_id").selectExpr(
                "text_key", "spans AS removed_spans"
            )
        )
    release(texts.table, sorted_slices)
    annotated = with_columns(
        join_text_results(documents, spans_by_text),
        removed_spans="coalesce(removed_spans, array())",
    )
    return with_columns(
        annotated, kept_bytes=_bytes_outside_spans(TEXT_EXPR, "removed_spans")
    )


def max_trigger_gap(length: int) -> int:
    """Return the largest gap between triggers that guarantees two whole triggers in any ``length`` bytes."""
    return (length - HASH_BYTES + 1) // 3


def parse_phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> Phrases:
    """Split texts into phrases, each extending from one trigger through the next.

    Only phrases that come first in some substring of ``length`` bytes are returned.
    """
    gap = max_trigger_gap(length)
    rolling_hashes = (sliding_uint64(data) * GOLDEN_GAMMA >> np.uint64(32)).astype(
        np.uint32
    )
    min_hashes = sliding_minimum(rolling_hashes, gap + 1)
    triggers = np.flatnonzero(
        (min_hashes == rolling_hashes[: len(min_hashes)])
        | (min_hashes == rolling_hashes[gap:])
    )
    starts = triggers[:-1]
    ends = triggers[1:] + gap + HASH_BYTES
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    min_starts = np.maximum(
        np.concatenate([[0], starts + 1])[:-1], offsets[text_indices]
    )
    in_bounds = np.maximum(ends, min_starts + length) <= offsets[text_indices + 1]
    return Phrases(
        hash_spans(data, starts[in_bounds], ends[in_bounds]),
        starts[in_bounds],
        (starts - min_starts)[in_bounds],
        text_indices[in_bounds],
    )


def _find_repeated_phrases(
    length: int, chunk: pa.RecordBatch, tally: FingerprintCounts
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of repeated phrases, with the previous phrase's suffix and ``length`` bytes of the parse."""
    data, offsets = flatten_binary(chunk["text"])
    phrases = parse_phrases(data, offsets, length)
    counts = tally.of(phrases.hashes)
    repeated = np.flatnonzero(counts > 1)
    max_lead = max_trigger_gap(length) - 1
    windows = sliding_window_view(np.pad(data, (max_lead, length)), max_lead + length)
    for batch in iter_slices(len(repeated), _ROW_BATCH_SIZE):
        hashes, starts, leads, text_indices = (
            field[repeated[batch]] for field in phrases
        )
        contexts = windows[starts]
        contexts[:, :max_lead] *= np.arange(max_lead, 0, -1) <= leads[:, None]
        yield pa.record_batch(
            {
                "phrase": hashes.view(np.int64),
                "occurrences": counts[repeated[batch]],
                "text_id": chunk["text_id"].take(text_indices),
                "start": starts - offsets[text_indices],
                "lead": leads,
                "reach": np.minimum(offsets[text_indices + 1] - starts, length),
                "context": to_binary_array(
                    contexts.ravel(), (max_lead + length) * np.arange(len(starts) + 1)
                ),
            }
        )


def _find_repeated_spans(
    occurrences: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Sort all slices and return the materialized result and the repeated spans derived from it."""
    min_slices = max(1, math.ceil(occurrences.count() / PHRASES_PER_SLICE))
    n_tasks = max(
        math.ceil(min_slices / SLICES_PER_TASK),
        get_shuffle_partitions(occurrences.sparkSession),
    )
    n_slices = n_tasks * math.ceil(min_slices / n_tasks)

    def sort_slice(rows: pa.Table) -> pa.Table:
        return _sort_slice(rows, length, n_slices)

    def merge_slices(rows: pa.Table) -> pa.Table:
        return _merge_slices(rows, length)

    salt_sql = f"pmod(xxhash64(text_id, start), ceil(occurrences / {CROWD}))"
    salted = with_columns(
        occurrences, slice=f"int(pmod(xxhash64(phrase, {salt_sql}), {n_slices}))"
    )
    grouped = (
        with_columns(salted, task=f"slice % {n_tasks}")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "slice")
    )
    sorted_slices = materialize(
        grouped.applyInArrow(
            sort_slice, f"{_SPANS_SCHEMA}, meeting long, entries binary"
        )
    )
    merge_candidates = sorted_slices.filter("meeting IS NOT NULL").select(
        "meeting", "entries"
    )
    cross_slice_spans = merge_candidates.groupBy("meeting").applyInArrow(
        merge_slices, _SPANS_SCHEMA
    )
    return sorted_slices, sorted_slices.filter("meeting IS NULL").select(
        *cross_slice_spans.columns
    ).union(cross_slice_spans)


def _sort_slice(rows: pa.Table, length: int, n_buckets: int) -> pa.Table:
    """Return a span for each occurrence that covers repeated suffixes, plus the distinct suffixes of salted phrases."""
    contexts = flatten_binary(rows["context"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    parse_order, lcp = _build_parse_suffix_array(contexts[:, -length:])
    contexts, rows = contexts[parse_order], rows.drop_columns("context").take(
        parse_order
    )
    leads, forward_lengths, starts = (
        rows[name].to_numpy() for name in ("lead", "reach", "start")
    )
    is_salted = rows["occurrences"].to_numpy() > CROWD
    _, first_indices, phrase_ids = np.unique(
        _as_strings(contexts[:, :-length]), return_index=True, return_inverse=True
    )

    min_leads = np.full(len(rows), length)
    max_leads = np.full(len(rows), -1)
    distinct_by_lead = []
    for lead, ranks in enumerate(
        _rank_dictionary_suffixes(contexts[first_indices, :-length])
    ):
        suffixes = np.flatnonzero((leads >= lead) & (forward_lengths >= length - lead))
        suffixes = suffixes[np.argsort(ranks[phrase_ids[suffixes]], kind="stable")]
        prefix_groups = np.cumsum(lcp < length - lead)
        runs = run_offsets(
            ranks[phrase_ids[suffixes]] * (len(rows) + 1) + prefix_groups[suffixes]
        )
        repeated = suffixes[np.repeat(np.diff(runs) > 1, np.diff(runs))]
        min_leads[repeated], max_leads[repeated] = (
            np.minimum(min_leads[repeated], lead),
            lead,
        )
        representatives = suffixes[runs[:-1]]
        distinct_by_lead.append(representatives[is_salted[representatives]])

    spans = pa.table(
        {
            "text_id": rows["text_id"],
            "start": starts - max_leads,
            "stop": starts - min_leads + length,
        }
    )
    merge_candidates = _pack_suffixes(
        rows, contexts, distinct_by_lead, length, n_buckets
    )
    return pa.concat_tables(
        [spans.filter(max_leads >= 0), merge_candidates], promote_options="default"
    )


def _build_parse_suffix_array(onward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of parse suffixes, given as truncated bytes."""
    order = np.argsort(_as_strings(onward), kind="stable")
    sorted_suffixes = onward[order]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return order, np.concatenate(
        [
            [0],
            np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), onward.shape[1]
            ),
        ]
    )


def _rank_dictionary_suffixes(dictionary: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the dense rank of each phrase's suffix for each suffix length, starting from 0."""
    order = np.arange(len(dictionary))
    ranks = np.zeros(len(dictionary), np.int64)
    yield ranks
    for column in dictionary.T[::-1]:
        order = order[np.argsort(column[order], kind="stable")]
        sorted_ranks = sizes_to_offsets(
            (np.diff(column[order]) != 0) | (np.diff(ranks[order]) != 0)
        )
        ranks = np.empty_like(ranks)
        ranks[order] = sorted_ranks
        yield ranks


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _pack_suffixes(
    rows: pa.Table,
    contexts: np.ndarray,
    indices_by_lead: list,
    length: int,
    n_buckets: int,
) -> pa.Table:
    """Hash the first ``length`` bytes of each given suffix and pack the entries into one row per merge bucket."""
    row_indices = np.concatenate(indices_by_lead)
    leads = np.repeat(
        np.arange(len(indices_by_lead)), [len(indices) for indices in indices_by_lead]
    )
    entries = np.empty(len(row_indices), _ENTRY_DTYPE)
    entries["phrase"], entries["text_id"] = (
        rows["phrase"].to_numpy()[row_indices],
        rows["text_id"].to_numpy()[row_indices],
    )
    entries["start"] = rows["start"].to_numpy()[row_indices] - leads
    windows = sliding_window_view(contexts, length, axis=1)
    for batch in iter_slices(len(row_indices), _ROW_BATCH_SIZE):
        suffix_bytes = windows[row_indices[batch], -1 - leads[batch]].ravel()
        starts = np.arange(0, len(suffix_bytes), length)
        entries["content"][batch] = hash_spans(suffix_bytes, starts, starts + length)
    bucket_ids = (entries["content"] % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    packed = to_binary_array(
        entries[order].view(np.uint8), _ENTRY_DTYPE.itemsize * offsets
    )
    return pa.table({"meeting": bucket_ids[order][offsets[:-1]], "entries": packed})


def _merge_slices(rows: pa.Table, length: int) -> pa.Table:
    entries = flatten_binary(rows["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    entries = entries[np.lexsort([entries["content"], entries["phrase"]])]
    run_lengths = np.diff(run_offsets(entries[["phrase", "content"]]))
    repeated = entries[np.repeat(run_lengths > 1, run_lengths)]
    return pa.table(
        {
            "text_id": repeated["text_id"],
            "start": repeated["start"],
            "stop": repeated["start"] + length,
        }
    )


def _bytes_outside_spans(text: str, spans: str) -> str:
    """Build SQL for the bytes of a text outside the spans. The casts only reinterpret bytes for ``array_join``."""
    segment_sql = "string(substring(bytes, int(low) + 1, int(high - low)))"
    return let(
        f"binary(array_join(zip_with(starts, stops, (low, high) -> {segment_sql}), ''))",
        bytes=f"binary({text})",
        starts=f"array_prepend({spans}.stop, 0L)",
        stops=f"array_append({spans}.start, bigint(length(bytes)))",
    )
