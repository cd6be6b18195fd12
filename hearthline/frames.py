"""Small DataFrame helpers. Throughout the library, expressions are Spark SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.literals import literal


class MissingColumnError(ValueError):
    """Raised when a step's input is missing a required column."""


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source DataFrame."""
    return stack(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def explode_variants(
    rows: DataFrame, keep_columns: Sequence[str], variants: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant, where a variant maps column names to expressions."""
    structs = ", ".join(
        "struct("
        + ", ".join(f"{sql} AS `{name}`" for name, sql in variant.items())
        + ")"
        for variant in variants
    )
    return rows.selectExpr(*keep_columns, f"inline(array({structs}))")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def existing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame, in the order given."""
    available = set(rows.columns)
    return [column for column in columns if column in available]


def select_existing(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, skipping any that do not exist."""
    return rows.selectExpr(*existing_columns(rows, columns))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def require_columns(rows: DataFrame, columns: Iterable[str], step: str) -> None:
    """Raise ``MissingColumnError`` listing any ``columns`` required by ``step`` that are missing."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise MissingColumnError(
            f"{step} needs columns that are absent or too sparse: {', '.join(missing)}"
        )
