"""Access to the loaded Parquet tables and the standard views that analyses build on."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthline.concurrency import for_each_dataset
from hearthline.frames import union_with_label
from hearthline.operators import rates
from hearthline.operators.cleaning import (
    parse_columns,
    filter_residential,
    filter_valid,
)
from hearthline.operators.districts import index_districts, select_districts
from hearthline.operators.features import add_features, add_sale_metrics, add_year_month
from hearthline.operators.filters import index_filters
from hearthline.operators.outliers import OUTLIER_FIELDS, trim_outliers
from hearthline.schema import LISTINGS, SOLD, Dataset
from hearthline.scratch import materialize


def clean_records(loaded_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter a loaded table or stream to valid residential records, parse types, and add month and features."""
    valid_df = parse_columns(filter_valid(filter_residential(loaded_df), dataset))
    return add_features(add_year_month(valid_df, dataset), dataset)


class MarketTables:
    """Views over the tables at ``<folder>/<name>.parquet``. Views are lazy, so unused columns are pruned."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def residential(self, dataset: Dataset) -> DataFrame:
        """Return residential records with their values as delivered."""
        return filter_residential(self.read(dataset.name))

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return residential records, including invalid ones, with dates parsed and NaN replaced with null."""
        return parse_columns(self.residential(dataset))

    def clean(self, dataset: Dataset) -> DataFrame:
        """Return valid residential records with month and feature columns."""
        return clean_records(self.read(dataset.name), dataset)

    @cached_property
    def listings(self) -> DataFrame:
        """Cleaned listings. Outliers are never removed from listings."""
        return self.clean(LISTINGS)

    @cached_property
    def sales(self) -> DataFrame:
        """Clean sales with their sale metrics, outliers included."""
        return add_sale_metrics(self.clean(SOLD))

    @cached_property
    def trimmed_sales(self) -> DataFrame:
        """``sales`` with market-wide outliers removed."""
        return trim_outliers(self.sales)

    def stored_trimmed_sales(self, *columns: str) -> DataFrame:
        """Return ``trimmed_sales`` with only the outlier fields and ``columns``, for multi-pass analyses.

        The source table is read and parsed once. The outlier fence computation and all later passes read
        a materialized copy of just these columns.
        """
        return trim_outliers(
            materialize(self.sales.select(*dict.fromkeys([*OUTLIER_FIELDS, *columns])))
        )

    @cached_property
    def weekly_rates(self) -> DataFrame:
        return rates.clean_weekly_rates(self.read("weekly_rates"))

    @cached_property
    def monthly_rates(self) -> DataFrame:
        return rates.monthly_rates(self.weekly_rates)

    @cached_property
    def district_index(self) -> DataFrame:
        """Index of the unified school districts, for ``locate_in_districts`` and ``add_district``."""
        return index_districts(select_districts(self.read("school_districts")))

    @cached_property
    def filter_index(self) -> DataFrame:
        """Index of the saved dashboard filters, for ``match_filters``."""
        return index_filters(self.read("dashboard_filters"))

    def with_rate(self, records: DataFrame) -> DataFrame:
        """Add the monthly mortgage rate to each record."""
        return rates.add_monthly_rate(records, self.monthly_rates)

    def per_dataset(self, build: Callable[[Dataset], DataFrame]) -> DataFrame:
        """Call ``build`` for sales and listings and union the results with a leading ``dataset`` column."""
        results = for_each_dataset(self.spark, build)
        return union_with_label(
            "dataset", {dataset.name: df for dataset, df in results.items()}
        )
