"""Parse the lines of CSV extracts into records, resolving columns by header name.

The input is (file_name, line_no, line_text) with each file's header at line 0, from a delivery directory
or an archive table. Each distinct header becomes a row of field positions that is joined to the records,
so a single query plan handles any number of header layouts.
"""

import re
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame

from hearthline.frames import aggregate
from hearthline.functions.literals import literal
from hearthline.functions.parsing import (
    parse_header,
    null_if_missing,
    parse_key,
    parse_number,
)
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.ranking import add_running_total
from hearthline.schema import FIELDS, LINEAGE_COLUMNS, NUMBER_COLUMNS
from hearthline.scratch import materialize, materialize_with_metric
from hearthline.sources.csv_tables import CSV_OPTIONS

KNOWN_COLUMNS = {field.column: field.header for field in FIELDS}

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_RESERVED_COLUMNS = {*LINEAGE_COLUMNS, "dataset", "file_name", "line_no"}


def map_headers_to_columns(headers: Iterable[str]) -> dict[str, str]:
    """Return ``{snake_case column: header}``. Known fields keep their column; collisions get a numeric suffix."""
    known_by_header = {header: column for column, header in KNOWN_COLUMNS.items()}
    columns = {}
    for header in headers:
        if header in known_by_header:
            columns[known_by_header[header]] = header
            continue
        base_name = (
            re.sub(
                r"[^a-z0-9]+", "_", _CAMEL_CASE_BOUNDARY.sub("_", header).lower()
            ).strip("_")
            or "unnamed"
        )
        used_names = {*columns, *KNOWN_COLUMNS, *_RESERVED_COLUMNS}
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        columns[next(name for name in candidates if name not in used_names)] = header
    return columns


class ExtractFiles:
    """Parser for the extract files in a DataFrame of lines. Headers are materialized once, on construction."""

    def __init__(self, lines: DataFrame):
        headers = lines.filter("line_no = 0").selectExpr(
            "file_name",
            "xxhash64(line_text) AS layout",
            f"{parse_header('line_text')} AS names",
        )
        self.headers, self._width = materialize_with_metric(
            headers, "coalesce(max(size(names)), 1)"
        )
        self._record_lines = lines.filter("line_no > 0 AND line_text != ''")

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to header name across all files, in order of first appearance."""
        header_names = self.headers.selectExpr(
            "file_name", "posexplode(names) AS (position, name)"
        )
        first_occurrences = aggregate(
            header_names, ["name"], first_seen="min(struct(file_name, position))"
        ).collect()
        return map_headers_to_columns(
            row.name
            for row in sorted(first_occurrences, key=lambda row: row.first_seen)
        )

    def fields(self) -> DataFrame:
        """Return (file_name, position, value) for every non-missing field. Positions are 1-based."""
        parsed_df = self._record_lines.selectExpr(
            "file_name", f"explode({self._parsed_line()}) AS fields"
        )
        values = parsed_df.selectExpr(
            "file_name", "posexplode(fields) AS (offset, value)"
        )
        return values.selectExpr("file_name", "offset + 1 AS position", "value").filter(
            "value IS NOT NULL"
        )

    def last_lines(self) -> DataFrame:
        """Return (file_name, last_line) for every file with at least one record."""
        return aggregate(self._record_lines, ["file_name"], last_line="max(line_no)")

    def records(self, columns: Mapping[str, str]) -> DataFrame:
        """Return (file_name, line_no) plus an untrimmed string column for each ``column: header name`` entry.

        Duplicate header names resolve to the first occurrence. Absent fields and missing-value tokens are null.
        """
        requested_headers = f"array({', '.join(map(literal, columns.values()))})"
        distinct_layouts = self.headers.select("layout", "names").distinct()
        positions_expr = f"transform({requested_headers}, name -> nullifzero(int(array_position(names, name)))) AS positions"
        layouts = broadcast_if_small(
            materialize(distinct_layouts.selectExpr("layout", positions_expr))
        )
        files = broadcast_if_small(self.headers.select("file_name", "layout"))
        lines = self._record_lines.join(files, "file_name").join(layouts, "layout")
        field_exprs = (
            f"try_element_at(fields, positions[{offset}]) AS `{name}`"
            for offset, name in enumerate(columns)
        )
        # Extracting a wide record's fields in a projection would generate a method too large to compile.
        record_expr = f"transform({self._parsed_line()}, fields -> struct({', '.join(field_exprs)}))"
        return lines.selectExpr("file_name", "line_no", f"inline({record_expr})")

    def known_records(self, *columns: str) -> DataFrame:
        """Return ``records`` for a subset of the known fields, selected by column name."""
        return self.records({column: KNOWN_COLUMNS[column] for column in columns})

    def _parsed_line(self) -> str:
        """Return SQL for a single-element array holding the fields of ``line_text``, with missing values as null.

        Use it in a generator: the optimizer would inline a projection into filters and repeat the parsing.
        """
        field_names = [f"field_{position}" for position in range(1, self._width + 1)]
        schema = ", ".join(f"{field_name} string" for field_name in field_names)
        options = ", ".join(
            f"{literal(name)}, {literal(value)}" for name, value in CSV_OPTIONS.items()
        )
        fields = (
            f"array({', '.join(f'parsed.{field_name}' for field_name in field_names)})"
        )
        values = f"transform({fields}, text -> {null_if_missing('text')})"
        return f"transform(array(from_csv(line_text, '{schema}', map({options}))), parsed -> {values})"


def load_records(extracts: ExtractFiles) -> DataFrame:
    """Return all records with the ``RECORD_SCHEMA`` columns, followed by any extra columns in the files.

    ``row_id`` is a running line number across all files, ordered by file name. Non-integer listing keys
    are replaced with their hash.
    """
    files = materialize(
        add_running_total(extracts.last_lines(), ["file_name"], "last_line")
    )
    columns = {**KNOWN_COLUMNS, **extracts.columns}
    column_exprs = {
        name: parse_number(name) if name in NUMBER_COLUMNS else f"`{name}`"
        for name in columns
    }
    column_exprs["listing_key"] = parse_key("listing_key")
    offsets = broadcast_if_small(files).selectExpr(
        "file_name", "total_before AS _lines_before"
    )
    return (
        extracts.records(columns)
        .join(offsets, "file_name")
        .selectExpr(
            "_lines_before + line_no AS row_id",
            "file_name AS source_file",
            *(f"{expr} AS `{name}`" for name, expr in column_exprs.items()),
        )
    )
