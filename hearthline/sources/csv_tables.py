"""CSV I/O for external tools: UTF-8 with a header, doubled quotes, literal backslashes and no trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.frames import with_columns

# Multiline CSV files are not splittable, so cap each file at a size that a single task can read.
ROWS_PER_FILE = 500_000

# The quote is the only escape character. The default charToEscapeQuoteEscaping would drop NUL characters.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, mode: str) -> None:
    """Write a CSV directory with the given Spark save mode. Nulls and empty strings both become empty fields.

    For sorted input, reading the part files in name order preserves the sort order.
    """
    _format_doubles(df).write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode=mode,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def _format_doubles(df: DataFrame) -> DataFrame:
    """Format doubles as strings that round-trip. By default, Spark writes ten million dollars as 1.0E7."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    if not double_columns:
        return df
    decimal_expr = (
        r"regexp_replace(string(CAST(number AS decimal(38, 10))), r'(?<=\d)0+\z', '')"
    )
    format_expr = (
        f"if(abs(number) >= 1e7 AND abs(number) < 1e21, {decimal_expr}, string(number))"
    )
    # A single transform over all columns keeps the generated code for wide tables small enough to compile.
    column_list = ", ".join(f"`{name}`" for name in double_columns)
    formatted_df = with_columns(
        df, _printed=f"transform(array({column_list}), number -> {format_expr})"
    )
    return with_columns(
        formatted_df,
        **{name: f"_printed[{index}]" for index, name in enumerate(double_columns)},
    ).drop("_printed")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, as strings unless a schema is given. Malformed records raise an error."""
    return spark.read.csv(
        path, schema=schema, header=True, multiLine=True, mode="FAILFAST", **CSV_OPTIONS
    )
