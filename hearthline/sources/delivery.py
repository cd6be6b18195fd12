"""File selection and record boundary detection for a delivery directory of CSV extracts.

Remarks contain quoted line breaks. Spark's CSV source only supports these by reading each file in a
single task, and it maps columns by position even though headers drift between files. Files are therefore
read as splittable text. Whether a block (input split) starts inside a quoted field is not known up front,
so one narrow transformation scans it for both start states. Only per-block aggregates and the few records
that span a block boundary are shuffled.

A quote opens a quoted field only as the field's first character. Anywhere else, as in 12" tile, it is literal.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hearthline.frames import aggregate, with_columns
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.schema import DATASETS, Dataset
from hearthline.scratch import materialize, materialize_with_metric

# A large file may arrive in parts split at line boundaries: NAME, NAME.piece000001, NAME.piece000002 and so on.
PART_NAME_FORMAT = "%s.piece%06d"
PART_SUFFIX_PATTERN = r"\.piece\d{6}\z"

# File names that the file system does not support are stored URL-encoded with this prefix.
ESCAPED_PREFIX = "escaped-"

_NAME_ON_DISK = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_NAME_WITHOUT_PART_SUFFIX = (
    f"regexp_replace({_NAME_ON_DISK}, r'{PART_SUFFIX_PATTERN}', '')"
)
_UNESCAPED_NAME = f"try_url_decode(regexp_substr({_NAME_WITHOUT_PART_SUFFIX}, '(?<=^{ESCAPED_PREFIX}).+'))"
_FILE_NAME = f"""if(contains(_metadata.file_name, '%') OR startswith(_metadata.file_name, '{ESCAPED_PREFIX}'),
    coalesce({_UNESCAPED_NAME}, {_NAME_WITHOUT_PART_SUFFIX}), regexp_replace(_metadata.file_name, r'{PART_SUFFIX_PATTERN}', ''))"""
_BLOCK_KEY = ["file_name", "piece", "block_start"]

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*'
_UNQUOTED_FIELD_PATTERN = '(?:[^,"][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = f'^(?:(?:{_QUOTED_FIELD_PATTERN}")?{_UNQUOTED_FIELD_PATTERN},)*{_QUOTED_FIELD_PATTERN}$'
# Columns with suffix 0 assume the block starts outside quotes; those with suffix 1 assume it starts inside.
_SCANNED_SCHEMA = (
    "file_name string, piece string, block_start bigint, position bigint, text string, "
    "continues0 boolean, continues1 boolean, open0 boolean, open1 boolean, ended0 bigint, ended1 bigint"
)


class DeliveryError(ValueError):
    """Raised when a delivery is invalid and cannot be loaded."""


@dataclass(frozen=True)
class FeedConfig:
    """File naming and encoding settings for a provider's extracts.

    File names match ``<name_prefix>Listing*.csv`` or ``<name_prefix>Sold*.csv``. Names containing
    ``skip_marker`` (case-insensitive) are patched copies of other files and are skipped. If
    ``may_be_empty`` is set, a dataset with no files or rows is skipped instead of raising an error.
    """

    encoding: str = "UTF-8"
    name_prefix: str = ""
    skip_marker: str | None = "filled"
    may_be_empty: bool = False

    @property
    def dataset(self) -> str:
        """SQL expression that maps ``file_name`` to its dataset, or null if none matches."""
        cases = (
            f"WHEN startswith(file_name, {literal(self.name_prefix + dataset.file_prefix)}) THEN '{dataset.name}'"
            for dataset in DATASETS
        )
        return (
            f"CASE WHEN NOT endswith(file_name, '.csv') THEN NULL {' '.join(cases)} END"
        )

    @property
    def status(self) -> str:
        """SQL expression that classifies ``file_name`` as ignored, skipped or selected."""
        has_skip_marker = (
            f"contains(lower(file_name), lower({literal(self.skip_marker)}))"
        )
        return f"CASE WHEN {self.dataset} IS NULL THEN 'ignored' WHEN {has_skip_marker} THEN 'skipped' ELSE 'selected' END"

    def classify(self, files: DataFrame) -> DataFrame:
        """Add ``dataset`` and ``status`` columns to a DataFrame with a ``file_name`` column."""
        return with_columns(files, dataset=self.dataset, status=self.status)

    def selects(self, dataset: Dataset | None = None) -> str:
        """Return a SQL predicate on ``file_name`` that matches the files to load, optionally for one dataset."""
        is_selected = f"{self.status} = 'selected'"
        return (
            is_selected
            if dataset is None
            else f"{is_selected} AND {self.dataset} = '{dataset.name}'"
        )

    def selected(self, df: DataFrame, dataset: Dataset | None = None) -> DataFrame:
        """Filter to rows from the files to load, optionally for one dataset."""
        return df.filter(self.selects(dataset))


MONTHLY_FEED = FeedConfig()
LEGACY_FEED = FeedConfig(encoding="ISO-8859-1", skip_marker=None, may_be_empty=True)


def list_files(
    spark: SparkSession, folder: str, feed: FeedConfig = MONTHLY_FEED
) -> DataFrame:
    """List the non-empty files in ``folder`` with their dataset and status, without reading their contents."""
    file_names = (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(f"{_FILE_NAME} AS file_name")
    )
    return feed.classify(file_names.distinct())


def read_lines(
    spark: SparkSession,
    folder: str,
    feed: FeedConfig = MONTHLY_FEED,
    dataset: Dataset | None = None,
) -> DataFrame:
    """Read the selected files as (file_name, line_no, line_text), one CSV record per row, header at line 0."""
    return assemble_records(
        _decode_text_lines(spark.read.text(folder, lineSep="\n"), feed, dataset)
    )


def stream_text_lines(
    spark: SparkSession, folder: str, feed: FeedConfig = MONTHLY_FEED
) -> DataFrame:
    """Stream the text lines of the selected files. Pass each micro-batch to ``assemble_records``."""
    return _decode_text_lines(spark.readStream.text(folder, lineSep="\n"), feed, None)


def _decode_text_lines(
    text_df: DataFrame, feed: FeedConfig, dataset: Dataset | None
) -> DataFrame:
    """Decode the lines of the selected files and tag each with its file and block.

    Spark evaluates the file name expression for every row. Binding it in a lambda avoids also
    re-evaluating it for every reference in the predicate.
    """
    selected_df = text_df.filter(
        f"exists(array({_FILE_NAME}), file_name -> {feed.selects(dataset)})"
    )
    return selected_df.selectExpr(
        f"{_FILE_NAME} AS file_name",
        "_metadata.file_name AS piece",
        "_metadata.file_block_start AS block_start",
        f"decode(binary(value), {literal(feed.encoding)}) AS text",
    )


def assemble_records(text_lines: DataFrame) -> DataFrame:
    """Assemble text lines into numbered CSV records, dropping empty lines between records."""
    scanned_df = materialize(text_lines.mapInArrow(_scan_blocks, _SCANNED_SCHEMA))
    lines = with_columns(
        scanned_df.join(
            broadcast_if_small(_resolve_block_start_states(scanned_df)),
            _BLOCK_KEY,
            "left",
        ),
        **{
            name: f"if(starts_inside, {name}1, {name}0)"
            for name in ("continues", "open", "ended")
        },
    )
    lines = with_columns(
        lines, line_no="coalesce(records_before, 0) + ended - int(NOT open)"
    )
    record_key = ["file_name", "line_no"]
    fragments = (
        "sort_array(collect_list(struct(piece, block_start, position, text))).text"
    )
    reassembled_df = aggregate(
        lines.filter("continues OR open"),
        record_key,
        text=rf"array_join({fragments}, '\n')",
    )
    records = (
        lines.filter(r"NOT (continues OR open OR text IN ('', '\r'))")
        .select(*record_key, "text")
        .union(reassembled_df)
    )
    return records.selectExpr(
        *record_key,
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS line_text",
    )


def _scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track the quote state through each block for both start states. Relies on lines arriving in order."""
    current_block = None
    for batch in batches:
        block_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("piece", "block_start")
            )
        )
        offsets = [
            0,
            *(pc.indices_nonzero(block_changed).to_numpy().astype(int) + 1),
            len(batch),
        ]
        for start, stop in zip(offsets, offsets[1:]):
            lines = batch.slice(start, stop - start)
            block = lines["piece"][0].as_py(), lines["block_start"][0].as_py()
            if block != current_block:
                may_start_in_quotes = block[1] > 0 or not block[0].endswith(".csv")
                current_block = block
                position = 0
                in_quotes = np.array([False, may_start_in_quotes])
                prior_counts = np.zeros(2, np.int64)
            states = _compute_quote_states(lines["text"], in_quotes)
            has_text = ~pc.is_in(lines["text"], pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            record_counts = prior_counts[:, None] + np.cumsum(
                ~states[:, 1:] & has_text, axis=1
            )
            yield _merge_unambiguous_continuations(
                lines, position, states, record_counts
            )
            position = position + len(lines)
            in_quotes = states[:, -1]
            prior_counts = record_counts[:, -1]


def _compute_quote_states(texts: pa.Array, start_states: np.ndarray) -> np.ndarray:
    """Return, for both start states, whether a quoted field is open before the first line and after each line.

    Each line preserves the state, toggles it, or resets it to a value independent of the previous state.
    The state after a line is therefore the value of the latest reset, toggled once per toggling line since.
    """
    open_from_outside, open_from_inside = (
        pc.match_substring_regex(variant, _UNCLOSED_QUOTE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for variant in (texts, pc.binary_replace_slice(texts, 0, 0, '"'))
    )
    toggle_parity = np.concatenate(
        [[False], np.logical_xor.accumulate(open_from_outside & ~open_from_inside)]
    )
    is_reset = np.concatenate([[True], open_from_outside == open_from_inside])
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    return (
        np.column_stack([start_states, [open_from_outside, open_from_outside]])[
            :, last_reset
        ]
        ^ toggle_parity
        ^ toggle_parity[last_reset]
    )


def _merge_unambiguous_continuations(
    lines: pa.RecordBatch, position: int, states: np.ndarray, record_counts: np.ndarray
) -> pa.RecordBatch:
    """Build ``_SCANNED_SCHEMA`` rows, merging adjacent lines whose line break is quoted in both start states."""
    start_indices = np.flatnonzero(
        np.concatenate([[True], ~states[:, 1:-1].all(axis=0)])
    )
    offsets = np.append(start_indices, len(lines))
    columns = {name: lines[name].take(start_indices) for name in _BLOCK_KEY}
    columns["position"] = position + start_indices
    columns["text"] = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["text"].cast(pa.string())), "\n"
    )
    state_columns = {
        "continues": states[:, start_indices],
        "open": states[:, offsets[1:]],
        "ended": record_counts[:, offsets[1:] - 1],
    }
    columns |= {
        f"{name}{start_state}": values[start_state]
        for name, values in state_columns.items()
        for start_state in (0, 1)
    }
    return pa.record_batch(columns)


def _resolve_block_start_states(scanned_df: DataFrame) -> DataFrame:
    """Return whether each block starts inside quotes and how many records precede it.

    Quote state propagates across blocks the same way as across lines. The first block of each file is
    omitted, so single-block files add no rows, however many there are.
    """
    preceding_window = "(PARTITION BY file_name ORDER BY piece, block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    end_state_aggs = {
        f"{name}{start_state}": f"max_by({name}{start_state}, position)"
        for name in ("open", "ended")
        for start_state in (0, 1)
    }
    blocks = aggregate(scanned_df, _BLOCK_KEY, **end_state_aggs)
    blocks = with_columns(
        blocks, flipped=f"count_if(open0 AND NOT open1) OVER {preceding_window} % 2 = 1"
    )
    last_reset_state = (
        f"last(if(open0 = open1, open0 != flipped, NULL), true) OVER {preceding_window}"
    )
    blocks = with_columns(
        blocks, starts_inside=f"coalesce({last_reset_state}, false) != flipped"
    ).selectExpr(
        *_BLOCK_KEY,
        "starts_inside",
        f"sum(if(starts_inside, ended1, ended0)) OVER {preceding_window} AS records_before",
        "if(starts_inside, open1, open0)"
        " AND lead(piece) OVER (PARTITION BY file_name ORDER BY piece, block_start) IS NULL AS unclosed",
    )
    start_states, malformed_file = materialize_with_metric(
        blocks.filter("records_before IS NOT NULL OR unclosed"),
        "min(if(unclosed, file_name, NULL))",
    )
    if malformed_file is not None:
        raise DeliveryError(f"{malformed_file} ends inside a quoted field")
    return start_states
