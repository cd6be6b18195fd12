"""The output directory of a job."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.concurrency import run_concurrently
from hearthline.schema import Dataset
from hearthline.scratch import new_scratch_path
from hearthline.sources.csv_tables import read_csv, write_csv
from hearthline.sources.stored import BatchTable, PartitionedTable, SnapshotTable

log = logging.getLogger(__name__)

REPORTS = "reports"

# Building a DataFrame can trigger Spark jobs; pass a callable to build it concurrently with the others.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


class Workspace:
    """Manages Parquet tables under ``stages/``, CSV reports under ``reports/`` and CSV export directories."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        workspace = cls(spark, new_scratch_path(spark, prefix))
        log.info("writing to %s", workspace.folder)
        return workspace

    def stage_path(self, name: str, dataset: Dataset | None = None) -> str:
        return f"{self.folder}/stages/{_qualified_name(name, dataset)}"

    def stage(self, name: str, dataset: Dataset | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.stage_path(name, dataset))

    def partitioned(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.stage_path(name), partition_column)

    def batches(
        self, name: str, schema: StructType | str, dataset: Dataset | None = None
    ) -> BatchTable:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return BatchTable(self.spark, self.stage_path(name, dataset), parsed_schema)

    def export(self, group: str, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite the CSV tables at ``<group>/<name>`` concurrently and return each one read back from storage."""

        def write_table(name: str) -> DataFrame:
            df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
            write_csv(df, f"{self.folder}/{group}/{name}", mode="overwrite")
            log.info("wrote %s/%s", group, name)
            return self.read_export(group, name, df.schema)

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(write_table, name) for name in tables]
                ),
            )
        )

    def report(
        self,
        dataset: Dataset | None = None,
        /,
        **tables: DataFrame | Callable[[], DataFrame],
    ) -> None:
        """Write CSV reports, prefixing their names with the dataset name if a dataset is given."""
        self.export(
            REPORTS,
            {_qualified_name(name, dataset): table for name, table in tables.items()},
        )

    def read_export(
        self, group: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return read_csv(self.spark, f"{self.folder}/{group}/{name}", schema)


def _qualified_name(name: str, dataset: Dataset | None) -> str:
    return f"{dataset.name}_{name}" if dataset else name
