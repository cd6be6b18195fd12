"""Line-level deduplication: remove blocks of lines repeated from an earlier document, using pairwise alignment.

A passage is a line, or a minimal run of lines, that meets the minimum block length. Every document containing a
shared passage is paired with the first document that contains it. The number of pairs is therefore linear in the
line count rather than quadratic in the group size, and frequently copied blocks are never skipped. Each pair is
aligned with patience diff, and the common blocks are removed from the later document. Alignment preserves order,
so passages that it misses because they were moved or repeated are aligned separately.
A block cannot be longer than the shorter document, so a much longer document is sliced to that many lines around
the shared passages. This avoids reading a compilation of thousands of sources in full once per source.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.frames import aggregate, unique_column_name, with_columns
from hearthline.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_group_ids,
    iter_slices,
)
from hearthline.llm.corpus import join_text_results
from hearthline.llm.expressions import TEXT_EXPR, TEXT_KEY_EXPR, let
from hearthline.llm.hashing import hash_spans
from hearthline.llm.spans import covered_length_sql, merge_spans
from hearthline.operators.joins import broadcast_if_small, join_lookup
from hearthline.scratch import materialize, release

_BLOCKS_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Overlap:
    """Settings for detecting overlap between documents.

    A shared block of one or more consecutive lines is a duplicate if it has at least ``min_block_chars``
    characters, regardless of how many texts contain it. Shorter blocks are treated as coincidental and kept.
    """

    min_block_chars: int = 50


def dedup_lines(documents: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """Remove the blocks that each document shares with earlier documents, and report the removed lines.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Documents are
    ordered by ``doc_id``, nulls last, and different texts with the same id are ordered by hash. The first document
    containing a line always keeps it. A later exact copy is a single common block, so its text becomes empty.

    All rows are returned, with ``text`` replaced and with ``removed_lines`` (zero-based line ranges, stop
    exclusive) and ``n_removed_lines`` added or replaced. Null text stays null. Rows with the same id and text
    are tied in the ordering and get the same result.
    """
    return with_columns(
        _remove_duplicate_blocks(documents, overlap, "removed_lines"),
        n_removed_lines=covered_length_sql("removed_lines"),
    )


def drop_repeated_blocks(
    documents: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep the input schema and drop documents that become blank.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changes.
    """
    removed_col = unique_column_name("removed_lines", documents)
    deduped = _remove_duplicate_blocks(documents, overlap, removed_col).filter(
        rf"size({removed_col}) = 0 OR text RLIKE r'\S'"
    )
    if "n_chars" in documents.columns:
        length_expr = f"cast(length(text) AS {dict(documents.dtypes)['n_chars']})"
        deduped = with_columns(
            deduped, n_chars=f"if(size({removed_col}) = 0, n_chars, {length_expr})"
        )
    return deduped.drop(removed_col)


def find_patience_matches(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Return the sorted pairs of positions matched by patience diff.

    Lines that occur once on each side are matched along their longest common subsequence. Between these
    anchors, the common prefix and suffix are matched, and the remainder is processed the same way. If no common
    line is unique, for example when a block was pasted twice, the least frequent lines are used as anchors.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        low_a, high_a, low_b, high_b = gaps.pop()
        while low_a < high_a and low_b < high_b and earlier[low_a] == later[low_b]:
            matches.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while (
            low_a < high_a
            and low_b < high_b
            and earlier[high_a - 1] == later[high_b - 1]
        ):
            high_a, high_b = high_a - 1, high_b - 1
            matches.append((high_a, high_b))
        if low_a == high_a or low_b == high_b:
            continue
        anchors = _longest_increasing_subsequence(
            _match_rarest_lines(
                _index_line_positions(earlier, low_a, high_a),
                _index_line_positions(later, low_b, high_b),
            )
        )
        matches += anchors
        for pos_a, pos_b in [*anchors, (high_a, high_b)] if anchors else []:
            gaps.append((low_a, pos_a, low_b, pos_b))
            low_a, low_b = pos_a + 1, pos_b + 1
    return sorted(matches)


def find_common_blocks(earlier: Sequence, later: Sequence) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) in ``later`` of each run of matched lines that is contiguous on both sides."""
    indexed_matches = enumerate(find_patience_matches(earlier, later))
    for _, run in groupby(
        indexed_matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        positions = [pos for _, (_, pos) in run]
        yield positions[0], positions[-1] + 1


def _find_duplicate_blocks(
    pair: dict, min_block_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield a pair's aligned blocks that meet the minimum length, plus one around each uncovered shared passage."""
    earlier = pair["earlier"]
    later = pair["hashes"]
    window_start = pair["low"]
    is_removed = [False] * len(later)

    def iter_candidates() -> Iterator[tuple[int, int]]:
        yield from find_common_blocks(earlier, later)
        for run in pair["runs"]:
            start = run["place"] - window_start
            stop = run["stop"] - window_start
            if not all(is_removed[start:stop]):
                yield _extend_block(
                    earlier,
                    later,
                    start,
                    stop,
                    run["source"] - pair["their_low"] - start,
                )

    for start, stop in iter_candidates():
        if sum(pair["sizes"][start:stop]) >= min_block_chars:
            is_removed[start:stop] = [True] * (stop - start)
            yield start, stop


def _extend_block(
    earlier: Sequence, later: Sequence, start: int, stop: int, offset: int
) -> tuple[int, int]:
    """Extend ``later[start:stop]`` to the maximal common block, where ``later[i]`` maps to ``earlier[i + offset]``."""
    while start > max(0, -offset) and earlier[start + offset - 1] == later[start - 1]:
        start -= 1
    while (
        stop < min(len(later), len(earlier) - offset)
        and earlier[stop + offset] == later[stop]
    ):
        stop += 1
    return start, stop


def _index_line_positions(lines: Sequence, start: int, stop: int) -> dict:
    positions = defaultdict(list)
    for pos in range(start, stop):
        positions[lines[pos]].append(pos)
    return positions


def _match_rarest_lines(earlier: dict, later: dict) -> list[tuple[int, int]]:
    """Return position pairs for the least frequent common lines, matching the nth occurrence on each side."""
    counts = {
        line: max(len(earlier[line]), len(later[line]))
        for line in earlier.keys() & later.keys()
    }
    min_count = min(counts.values(), default=0)
    return sorted(
        pair
        for line, count in counts.items()
        if count == min_count
        for pair in zip(earlier[line], later[line])
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _remove_duplicate_blocks(
    documents: DataFrame, overlap: Overlap, removed_col: str
) -> DataFrame:
    """Return the documents with deduplicated text and the removed line ranges in ``removed_col``."""
    blocks_col = unique_column_name("blocks", documents)
    first_doc_col = unique_column_name("first_holder", documents)
    joined = join_text_results(
        documents, _collect_removals(documents, overlap, blocks_col, first_doc_col)
    )
    all_lines_expr = (
        rf"array(struct(0 AS start, size(split({TEXT_EXPR}, '\n')) AS stop))"
    )
    is_later_copy = f"{first_doc_col} IS NOT NULL AND NOT doc_id <=> {first_doc_col}"
    marked = with_columns(
        joined,
        **{
            removed_col: f"if({is_later_copy}, {all_lines_expr}, coalesce({blocks_col}, array()))"
        },
    )
    deduped_text_expr = (
        f"if(size({removed_col}) = 0, text, {_remove_lines(TEXT_EXPR, removed_col)})"
    )
    return with_columns(marked.drop(blocks_col, first_doc_col), text=deduped_text_expr)


def _collect_removals(
    documents: DataFrame, overlap: Overlap, blocks_col: str, first_doc_col: str
) -> DataFrame:
    """For each text with duplicate blocks or exact copies, return the blocks to remove and the id that keeps the rest."""
    texts = _hash_lines(documents)
    pairs = _find_overlapping_pairs(texts, overlap)
    by_partner = pairs.selectExpr(
        "text_id AS later_id", "partner AS text_id", "own", "theirs", "runs"
    )
    earlier_window_expr = (
        "slice(hashes, theirs.low + 1, theirs.high - theirs.low) AS earlier"
    )
    earlier = join_lookup(by_partner, texts, ["text_id"]).selectExpr(
        "later_id AS text_id",
        "own",
        "runs",
        "theirs.low AS their_low",
        earlier_window_expr,
    )
    later_window_exprs = [
        f"slice({name}, own.low + 1, own.high - own.low) AS {name}"
        for name in ("hashes", "sizes")
    ]
    paired_windows = earlier.join(broadcast_if_small(texts), "text_id").selectExpr(
        "text_id", "own.low", *later_window_exprs, "their_low", "earlier", "runs"
    )
    aligned = paired_windows.mapInArrow(
        partial(_align_pairs, overlap.min_block_chars),
        "text_id long, start int, stop int",
    )
    meets_min_length = f"aggregate(sizes, 0L, (total, size) -> total + size) >= {overlap.min_block_chars}"
    annotated = texts.join(
        merge_spans(aligned, "text_id"), "text_id", "left"
    ).selectExpr(
        "text_key",
        f"spans AS {blocks_col}",
        f"if(copies > 1 AND {meets_min_length}, first_doc_id, NULL) AS {first_doc_col}",
    )
    removals = materialize(
        annotated.filter(f"{blocks_col} IS NOT NULL OR {first_doc_col} IS NOT NULL")
    )
    release(texts, pairs)
    return removals


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return the line hashes and line lengths of each distinct text, without shuffling the text itself."""
    line_summary_expr = let(
        "struct(transform(lines, line -> xxhash64(line)) AS hashes, transform(lines, line -> length(line)) AS sizes)",
        lines=rf"transform(split({TEXT_EXPR}, '\n'), line -> btrim(line, ' \t\r'))",
    )
    hashed = documents.selectExpr(
        "doc_id", f"{TEXT_KEY_EXPR} AS text_key", f"inline(array({line_summary_expr}))"
    )
    texts = aggregate(
        hashed,
        ["text_key", "hashes", "sizes"],
        copies="count(*)",
        first_doc_id="min(doc_id)",
    )
    return materialize(with_columns(texts, text_id="monotonically_increasing_id()"))


def _find_overlapping_pairs(texts: DataFrame, overlap: Overlap) -> DataFrame:
    """Return (text_id, partner) pairs, where the partner is the earliest text containing one of the text's passages.

    ``own`` and ``theirs`` are the line windows, in the text and the partner respectively, that common blocks can span.
    ``runs`` lists the shared passages, which span ``place`` to ``stop`` in the text and start at ``source`` in the partner.
    """
    sort_fields = (
        "first_doc_id IS NULL AS is_last, first_doc_id, xxhash64(text_key) AS tiebreak"
    )
    sort_key_expr = f"struct({sort_fields}, text_id, size(hashes) AS length) AS age"
    keyed_texts = texts.selectExpr(sort_key_expr, "hashes", "sizes")
    schema = (
        f"age {keyed_texts.dtypes[0][1]}, place int, stop int, passage long, size int"
    )
    passages = keyed_texts.mapInArrow(
        partial(_extract_passages, overlap.min_block_chars), schema
    )
    passage_key = ["passage", "size"]
    passages_per_text = aggregate(
        passages, [*passage_key, "age"], first="min(place)", last="max(place)"
    )
    passage_stats = aggregate(
        passages_per_text,
        passage_key,
        holders="count(*)",
        origin="min(struct(age, first, last))",
    )
    origins = materialize(passage_stats.filter("holders > 1").drop("holders"))
    shared_passages = with_columns(
        join_lookup(passages, origins, passage_key),
        text_id="age.text_id",
        partner="origin.age.text_id",
    )

    def line_window_sql(first_pos: str, last_pos: str, other_text: str) -> str:
        return f"struct(greatest(min({first_pos} - {other_text}.length), 0) AS low, max({last_pos} + {other_text}.length) AS high)"

    pairs = materialize(
        aggregate(
            shared_passages.filter("text_id != partner"),
            ["text_id", "partner"],
            own=line_window_sql("place", "place", "origin.age"),
            theirs=line_window_sql("origin.first", "origin.last", "age"),
            runs="sort_array(collect_list(struct(place, stop, origin.first AS source)))",
        )
    )
    release(origins)
    return pairs


def _extract_passages(
    min_block_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest blocks that start or end at each non-empty line.

    The passages contained in any block together cover all of its non-empty lines.
    """
    min_chars = max(min_block_chars, 1)
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(len(batch), _ROW_BATCH_SIZE)
    ):
        (line_hashes, text_offsets), line_lengths = (
            flatten_lists(texts["hashes"]),
            flatten_lists(texts["sizes"])[0],
        )
        text_indices = offsets_to_group_ids(text_offsets)
        char_offsets = sizes_to_offsets(line_lengths)
        non_empty = np.flatnonzero(line_lengths)
        forward_stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
        backward_starts = (
            np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
        )
        start_lines = non_empty[
            forward_stops[non_empty] <= text_offsets[text_indices[non_empty] + 1]
        ]
        end_lines = non_empty[
            backward_starts[non_empty] >= text_offsets[text_indices[non_empty]]
        ]
        end_lines = end_lines[
            forward_stops[backward_starts[end_lines]] != end_lines + 1
        ]
        starts = np.concatenate([start_lines, backward_starts[end_lines]])
        stops = np.concatenate([forward_stops[start_lines], end_lines + 1])
        passage_hashes = hash_spans(
            line_hashes.view(np.uint8),
            line_hashes.itemsize * starts,
            line_hashes.itemsize * stops,
        )
        yield pa.record_batch(
            {
                "age": texts["age"].take(text_indices[starts]),
                "place": (starts - text_offsets[text_indices[starts]]).astype(np.int32),
                "stop": (stops - text_offsets[text_indices[starts]]).astype(np.int32),
                "passage": passage_hashes.view(np.int64),
                "size": (char_offsets[stops] - char_offsets[starts]).astype(np.int32),
            }
        )


def _align_pairs(
    min_block_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(len(batch), _ROW_BATCH_SIZE):
            blocks = [
                {
                    "text_id": pair["text_id"],
                    "start": pair["low"] + start,
                    "stop": pair["low"] + stop,
                }
                for pair in batch[row_slice].to_pylist()
                for start, stop in _find_duplicate_blocks(pair, min_block_chars)
            ]
            yield pa.RecordBatch.from_pylist(blocks, _BLOCKS_SCHEMA)


def _remove_lines(text_expr: str, blocks_col: str) -> str:
    return let(
        r"array_join(flatten(zip_with(starts, stops, (low, high) -> slice(lines, low + 1, high - low))), '\n')",
        lines=rf"split({text_expr}, '\n')",
        starts=f"array_prepend({blocks_col}.stop, 0)",
        stops=f"array_append({blocks_col}.start, size(lines))",
    )
