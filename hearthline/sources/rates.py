"""Reader for the downloaded weekly mortgage rate series."""

from pyspark.sql import DataFrame, SparkSession


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column CSV of dates and rates as strings, by position because publishers rename the headers."""
    return spark.read.csv(path, header=True).toDF(
        "observation_date", "observation_value"
    )
