"""Restore a delivery archived in a table to a directory of files. The files are written by the executors."""

import itertools
import uuid
from collections.abc import Sequence

import pyarrow.fs
from pyspark.sql import DataFrame

from hearthline.files import SharedPath
from hearthline.sources.delivery import (
    ESCAPED_PREFIX,
    PART_NAME_FORMAT,
    PART_SUFFIX_PATTERN,
)

# Aim for a few part files per core, with each sized between a few megabytes and about one storage block.
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 400_000

# File names come from the data. Escape any that could allow path traversal, be hidden or look like a part file.
_SAFE_NAME_PATTERN = (
    rf"^(?!{ESCAPED_PREFIX}|.*{PART_SUFFIX_PATTERN})[A-Za-z0-9][\w .+-]*[A-Za-z0-9]\z"
)
_ESCAPED_NAME_SQL = f"""if(file_name RLIKE r'{_SAFE_NAME_PATTERN}', file_name,
    '{ESCAPED_PREFIX}' || replace(replace(url_encode(file_name), '*', '%2A'), '.', '%2E'))"""


def unpack_lines(
    lines: DataFrame,
    folder: str,
    lines_per_piece: int | None = None,
    then_by: Sequence[str] = (),
) -> None:
    """Write (file_name, line_no, line_text) rows as UTF-8 files, splitting large files into parts written in parallel.

    Consecutive lines may share the ``line_no`` of the first one. The ``then_by`` columns break those ties.
    """
    part_index = f"line_no div {lines_per_piece or _compute_part_size(lines)}"
    chunks = lines.selectExpr(
        f"{_ESCAPED_NAME_SQL} AS file_name", "line_no", "line_text", *then_by
    ).selectExpr(
        f"if({part_index} = 0, file_name, format_string('{PART_NAME_FORMAT}', file_name, {part_index})) AS name",
        "line_no",
        *then_by,
        r"binary(concat(line_text, '\n')) AS content",
    )
    _write_files(
        chunks.repartition("name").sortWithinPartitions("name", "line_no", *then_by),
        folder,
    )


def _compute_part_size(lines: DataFrame) -> int:
    target_lines = lines.count() // (
        4 * lines.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_lines, MIN_LINES_PER_PART), MAX_LINES_PER_PART)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write (file_name, file_bytes) rows as files, byte for byte."""
    _write_files(
        files.selectExpr(f"{_ESCAPED_NAME_SQL} AS name", "file_bytes AS content"),
        folder,
    )


def _write_files(chunks: DataFrame, folder: str) -> None:
    """Write each group of consecutive (name, content) rows with the same name as one file.

    Files are written to a hidden temporary path and renamed when complete, so failed or retried tasks
    leave no partial output visible.
    """
    output_dir = SharedPath(chunks.sparkSession, folder)
    output_dir.make_folder()
    uri = output_dir.uri().replace("s3a://", "s3://", 1)

    def write_partition(batches):
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"].to_pylist())
        )
        for name, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                for _, content in file_rows:
                    stream.write(content)
            file_system.move(temp_path, f"{root}/{name}")
        return iter(())

    chunks.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
