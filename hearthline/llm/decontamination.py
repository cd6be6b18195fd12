"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window, only the word k-gram with the minimum hash is kept as a fingerprint. Documents and benchmark
items use the same selection rule, so if they share a full window they also share a fingerprint inside it.
Matching fingerprints are extended word by word in both directions and count as hits once they span a window.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns
from hearthline.functions.sizes import quote_identifier
from hearthline.llm.batches import to_list_array, offsets_to_group_ids, iter_text_chunks
from hearthline.llm.corpus import exclude_texts
from hearthline.llm.expressions import TEXT_EXPR, TEXT_KEY_EXPR
from hearthline.llm.hashing import hash_ngrams, sliding_minimum, hash_words
from hearthline.llm.spans import covered_length_sql, merge_spans
from hearthline.operators.joins import broadcast_if_small, join_lookup
from hearthline.scratch import materialize, materialize_with_metric, release

WINDOW_WORDS = 10
GRAM_WORDS = 6

# A 2**26-bit bitmap of benchmark fingerprints filters out nearly all non-matching fingerprints before the join.
PREFILTER_BITS = 26

_PROBES_TYPE = "array<struct<fingerprint: long, position: long, before: array<long>, onward: array<long>>>"
# Padding values for positions beyond either end of a text. They differ so that matches cannot extend past an end.
_PAST_DOCUMENT, _PAST_ITEM = 0, 1


class Winnowing(NamedTuple):
    """Winnowing parameters. Fingerprints of ``gram`` words detect every shared span of ``window`` words."""

    window: int = WINDOW_WORDS
    gram: int = GRAM_WORDS

    def select(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the k-grams with the minimum hash in any window, including ties."""
        gram_hashes = hash_ngrams(word_hashes, self.gram)
        text_indices = offsets_to_group_ids(offsets)
        window_minima = sliding_minimum(gram_hashes, self.window - self.gram + 1)
        in_same_text = (
            text_indices[: len(window_minima)] == text_indices[self.window - 1 :]
        )
        is_selected = np.zeros(len(gram_hashes), bool)
        for shift in range(self.window - self.gram + 1):
            gram_slice = slice(shift, shift + len(window_minima))
            is_selected[gram_slice] |= in_same_text & (
                gram_hashes[gram_slice] == window_minima
            )
        return np.flatnonzero(is_selected), gram_hashes[is_selected]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (item_id, text).

    A window is ``winnowing.window`` consecutive words of an item, or the whole item if it is shorter. Words are
    runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. The result has ``id_column``,
    ``n_words``, ``n_hit``, ``hit_spans`` (word position ranges, stop exclusive) and ``item_ids`` (distinct).

    Returns one row per input row, even for null or duplicate IDs; other input columns are ignored. Null texts
    are treated as empty, and items without words never match. Items with a null ID produce hits but are
    omitted from ``item_ids``.
    """
    if not 0 < winnowing.gram <= winnowing.window:
        raise ValueError("a k-gram must have between one word and a window's words")
    items_df, short_sizes = _fingerprint_benchmark(benchmark, winnowing)
    texts_df = documents.selectExpr(
        f"{quote_identifier(id_column)} AS id", f"{TEXT_EXPR} AS text"
    )
    scan_fn = partial(
        _scan_documents, winnowing, list(short_sizes), _build_prefilter(items_df)
    )
    scanned_df = materialize(
        with_columns(
            _map_texts(texts_df, scan_fn), row_no="monotonically_increasing_id()"
        )
    )

    hits_df = materialize(
        _extend_matches(scanned_df.selectExpr("row_no", "inline(probes)"), items_df)
    )
    item_ids_df = aggregate(
        hits_df, ["row_no"], item_ids="sort_array(collect_set(item_id))"
    )
    results_df = materialize(merge_spans(hits_df, "row_no").join(item_ids_df, "row_no"))
    release(items_df, hits_df)
    return scanned_df.join(broadcast_if_small(results_df), "row_no", "left").selectExpr(
        f"id AS {quote_identifier(id_column)}",
        "n_words",
        f"coalesce({covered_length_sql('spans')}, 0) AS n_hit",
        "coalesce(spans, array()) AS hit_spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds any hits, preserving all columns."""
    keyed_df = documents.selectExpr(f"{TEXT_KEY_EXPR} AS text_key", "text")
    contamination_df = find_contamination(keyed_df, benchmark, winnowing, "text_key")
    return exclude_texts(
        documents,
        materialize(contamination_df.filter("n_hit > 0").select("text_key").distinct()),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, list[int]]:
    """Return item fingerprints with their context words, and the word counts of items shorter than a window."""
    texts_df = benchmark.selectExpr("item_id AS id", f"{TEXT_EXPR} AS text").distinct()
    probes_df = _map_texts(texts_df, partial(_scan_items, winnowing)).selectExpr(
        "id AS item_id",
        f"least(n_words, {winnowing.window}) AS needed",
        "inline(probes)",
    )
    items_df = probes_df.selectExpr(
        "fingerprint",
        "item_id",
        "needed",
        "before AS item_before",
        "onward AS item_onward",
    )
    return materialize_with_metric(
        items_df.distinct(), f"collect_set(nullif(needed, {winnowing.window}))"
    )


def _build_prefilter(items_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the bitmap's non-zero 64-bit cells: at most 16 MiB for any benchmark."""
    slots_df = items_df.selectExpr(
        f"shiftrightunsigned(fingerprint, {64 - PREFILTER_BITS}) AS slot"
    )
    bits_df = slots_df.selectExpr(
        "slot div 64 AS cell", "shiftleft(1L, int(slot % 64)) AS bit"
    )
    cells = aggregate(bits_df, ["cell"], bits="bit_or(bit)").toArrow()
    return cells["cell"].to_numpy(), cells["bits"].to_numpy().view(np.uint64)


def _extend_matches(probes_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return (row_no, item_id, start, stop) for each fingerprint match that extends to a full window."""

    def common_prefix_length(column: str) -> str:
        equal_flags = (
            f"zip_with({column}, item_{column}, (ours, theirs) -> ours = theirs)"
        )
        return f"(array_position(array_append({equal_flags}, false), false) - 1)"

    joined_df = join_lookup(probes_df, items_df, ["fingerprint"])
    extended_df = with_columns(
        joined_df,
        start=f"position - {common_prefix_length('before')}",
        stop=f"position + {common_prefix_length('onward')}",
    )
    return extended_df.filter("stop - start >= needed").select(
        "row_no", "item_id", "start", "stop"
    )


def _map_texts(texts_df: DataFrame, scan_fn: partial) -> DataFrame:
    return texts_df.mapInArrow(
        scan_fn,
        f"id {texts_df.schema['id'].dataType.simpleString()}, n_words long, probes {_PROBES_TYPE}",
    )


def _scan_items(
    winnowing: Winnowing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        word_hashes, offsets = hash_words(chunk["text"])
        sizes = np.diff(offsets)
        fingerprints = [winnowing.select(word_hashes, offsets)]
        for size in np.unique(sizes[(sizes > 0) & (sizes < winnowing.window)]):
            starts = offsets[:-1][sizes == size]
            fingerprints.append((starts, hash_ngrams(word_hashes, size)[starts]))
        yield _build_probe_batch(
            chunk, word_hashes, offsets, fingerprints, winnowing, _PAST_ITEM
        )


def _scan_documents(
    winnowing: Winnowing,
    short_sizes: list[int],
    screen: tuple,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bitmap = np.zeros(2**PREFILTER_BITS // 64, np.uint64)
    bitmap[screen[0]] = screen[1]
    schemes = [winnowing, *(Winnowing(size, size) for size in short_sizes)]
    for chunk in iter_text_chunks(batches):
        word_hashes, offsets = hash_words(chunk["text"])
        fingerprints = []
        for scheme in schemes:
            positions, hashes = scheme.select(word_hashes, offsets)
            slots = hashes >> np.uint64(64 - PREFILTER_BITS)
            candidates = np.flatnonzero(
                (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)))
                & np.uint64(1)
            )
            fingerprints.append((positions[candidates], hashes[candidates]))
        yield _build_probe_batch(
            chunk, word_hashes, offsets, fingerprints, winnowing, _PAST_DOCUMENT
        )


def _build_probe_batch(
    chunk: pa.RecordBatch,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    fingerprints: list,
    winnowing: Winnowing,
    pad_value: int,
) -> pa.RecordBatch:
    """Build one row per text, listing its fingerprints with enough context to cover any window containing them."""
    positions, hashes = map(np.concatenate, zip(*fingerprints))
    order = np.argsort(positions)
    positions, hashes = positions[order], hashes[order]
    probe_offsets = np.searchsorted(positions, offsets)
    text_indices = offsets_to_group_ids(probe_offsets)

    def gather_context(relative_positions: np.ndarray) -> pa.Array:
        word_indices = positions[:, None] + relative_positions
        in_bounds = (word_indices >= offsets[text_indices, None]) & (
            word_indices < offsets[text_indices + 1, None]
        )
        context_hashes = np.where(
            in_bounds,
            word_hashes.view(np.int64).take(word_indices, mode="clip"),
            pad_value,
        )
        return to_list_array(
            context_hashes.ravel(),
            len(relative_positions) * np.arange(len(positions) + 1),
        )

    probes = {
        "fingerprint": hashes.view(np.int64),
        "position": positions - offsets[text_indices],
        "before": gather_context(-1 - np.arange(winnowing.window - winnowing.gram)),
        "onward": gather_context(np.arange(winnowing.window)),
    }
    probe_lists = to_list_array(
        pa.record_batch(probes).to_struct_array(), probe_offsets
    )
    return pa.record_batch(
        {"id": chunk["id"], "n_words": np.diff(offsets), "probes": probe_lists}
    )
