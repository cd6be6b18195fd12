"""Clean raw records: filter by property type, parse columns, drop sparse columns and apply validity rules."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, with_columns
from hearthline.functions.parsing import null_if_nan, parse_number, parse_timestamp
from hearthline.schema import DATE_COLUMNS, NUMBER_COLUMNS, SOLD, Dataset

IS_RESIDENTIAL = "property_type = 'Residential'"
SPARSE_THRESHOLD_PERCENT = 90


class ValidityRule(NamedTuple):
    """A condition on one numeric column, and whether a missing value passes it."""

    number: int
    column: str
    condition: str
    may_be_missing: bool = False

    @property
    def test(self) -> str:
        """The SQL predicate. It handles NaN, so it can run on stored values and be pushed down to the Parquet scan."""
        if self.may_be_missing:
            return (
                f"({self.column} IS NULL OR isnan({self.column}) OR {self.condition})"
            )
        return f"({self.condition} AND NOT isnan({self.column}))"


# The rules that a valid record must satisfy; areas are in square feet.
VALIDITY_RULES = (
    ValidityRule(1, "close_price", "close_price > 0"),
    ValidityRule(2, "list_price", "list_price > 0"),
    ValidityRule(
        3, "original_list_price", "original_list_price > 0", may_be_missing=True
    ),
    ValidityRule(
        4,
        "living_area",
        "living_area > 0 AND living_area <= 20000",
        may_be_missing=True,
    ),
    ValidityRule(5, "days_on_market", "days_on_market >= 0"),
)


def filter_residential(records: DataFrame) -> DataFrame:
    """Keep the records whose property type is exactly 'Residential'."""
    return records.filter(IS_RESIDENTIAL)


def parse_columns(records: DataFrame) -> DataFrame:
    """Parse known numeric columns as doubles and date columns as timestamps; NaN and unparseable strings become null."""
    parse_exprs = {}
    for name, data_type in records.dtypes:
        if data_type == "string" and name in NUMBER_COLUMNS:
            parse_exprs[name] = parse_number(name)
        elif data_type == "string" and name in DATE_COLUMNS:
            parse_exprs[name] = parse_timestamp(name)
    return with_columns(records, **_nan_to_null_expressions(records), **parse_exprs)


def replace_nan_with_null(records: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, leaving string columns unchanged."""
    return with_columns(records, **_nan_to_null_expressions(records))


def _nan_to_null_expressions(records: DataFrame) -> dict[str, str]:
    return {
        name: null_if_nan(f"`{name}`")
        for name, data_type in records.dtypes
        if data_type in ("double", "float")
    }


def get_validity_rules(dataset: Dataset) -> list[ValidityRule]:
    """Return the rules that apply to a dataset, in order. Listings do not require a close price."""
    return [
        rule
        for rule in VALIDITY_RULES
        if dataset == SOLD or rule.column != "close_price"
    ]


def is_valid(dataset: Dataset) -> str:
    """Return a SQL predicate combining all rules. A null in a required column yields null, not false."""
    return " AND ".join(rule.test for rule in get_validity_rules(dataset))


def filter_valid(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the records that meet every validity rule."""
    return records.filter(is_valid(dataset))


def drop_sparse_columns(
    records: DataFrame,
    threshold_percent: float = SPARSE_THRESHOLD_PERCENT,
    keep: Collection[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Drop columns that are null or NaN in more than ``threshold_percent`` of rows, and also return their names."""
    columns = [name for name in records.columns if name not in keep]
    null_count_exprs = {name: f"count_if(`{name}` IS NULL)" for name in columns}
    counts = aggregate(
        replace_nan_with_null(records), [], _rows="count(*)", **null_count_exprs
    ).first()
    sparse_columns = [
        name
        for name in columns
        if counts[name] * 100 > threshold_percent * counts["_rows"]
    ]
    return records.drop(*sparse_columns), sparse_columns
