"""Parquet tables that remain consistent when the writing job is interrupted or rerun."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from hearthline.files import SharedPath
from hearthline.frames import with_columns
from hearthline.functions.literals import is_in

_SLOTS = ("a", "b")
_COMMIT_MARKER = "_complete.json"


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return an overwrite writer, rebalanced so small partitions get one file and large ones span many tasks."""
    if not partition_by:
        return df.write.mode("overwrite")
    return (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )


class _AtomicTable:
    """Base class for a table whose committed state is defined by the newer of two commit markers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _marker(self) -> dict[str, Any] | None:
        markers = (
            SharedPath(self.spark, f"{self.path}/{slot}/{_COMMIT_MARKER}").read_json()
            for slot in _SLOTS
        )
        return max(
            filter(None, markers), key=lambda marker: marker["version"], default=None
        )

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist."""
        marker = self._marker()
        return marker["version"] if marker else 0

    def exists(self) -> bool:
        return self.version() > 0

    def _complete(self) -> dict[str, Any]:
        marker = self._marker()
        if marker is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return marker


class SnapshotTable(_AtomicTable):
    """A table that is overwritten atomically, and can be overwritten with data derived from itself.

    Writes alternate between two directories (slots). Each write fills the inactive slot and then commits
    it, so readers see the previous snapshot until the commit and never see a partial write.
    """

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, preserving the written column names, order and types."""
        marker = self._complete()
        return self._load(marker["slot"], StructType.fromJson(marker["schema"]))

    def _load(self, slot: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{slot}")
        return df if df.columns == schema.names else df.to(schema.toNullable())

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return the new snapshot, read back from storage."""
        marker = self._marker() or {"version": 0, "slot": None}
        slot = next(name for name in _SLOTS if name != marker["slot"])
        _build_overwrite_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        ).parquet(f"{self.path}/{slot}")
        SharedPath(self.spark, f"{self.path}/{slot}/{_COMMIT_MARKER}").write_json(
            {
                "version": marker["version"] + 1,
                "slot": slot,
                "schema": df.schema.jsonValue(),
            }
        )
        return self._load(slot, df.schema)


class PartitionedTable(_AtomicTable):
    """A table that supports reading and atomically overwriting a subset of its partitions.

    Each partition alternates between two directories (slots), and the commit marker records the active one.
    ``part`` is a SQL expression for a row's partition number and must have bounded cardinality.
    """

    def __init__(self, spark: SparkSession, path: str, part: str):
        super().__init__(spark, path)
        self.part = f"bigint({part})"

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition numbers of the rows in ``df``."""
        return [part for (part,) in df.selectExpr(self.part).distinct().collect()]

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed or opened."""
        marker = self._complete()
        slots = {
            part: slot
            for part, slot in marker["parts"]
            if parts is None or part in parts
        }
        partition_paths = [
            f"{self.path}/data/part={part}/slot={slot}" for part, slot in slots.items()
        ]
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            *partition_paths
        )

    def with_stored(self, df: DataFrame, parts: Collection[int]) -> DataFrame:
        """Union ``df`` with the stored rows of the given partitions, if the table exists."""
        return (
            df.unionByName(self.read(parts), allowMissingColumns=True)
            if self.exists()
            else df
        )

    def write(self, df: DataFrame, parts: Collection[int] = ()) -> DataFrame:
        """Overwrite the partitions present in ``df``, clear any others in ``parts``, and return the written rows."""
        marker = self._marker() or {"version": 0, "parts": []}
        slots = dict(marker["parts"])
        in_first_slot = is_in(
            "part", [part for part, slot in slots.items() if slot == _SLOTS[0]]
        )
        assigned_df = with_columns(
            with_columns(df, part=self.part),
            slot=f"if({in_first_slot}, '{_SLOTS[1]}', '{_SLOTS[0]}')",
        )
        observation = Observation()
        rebalanced_df = assigned_df.hint("rebalance", "part").observe(
            observation, expr("collect_set(struct(part, slot)) AS slots")
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "slot").parquet(f"{self.path}/data")

        written_slots = dict(observation.get["slots"])
        slots = {
            part: slot for part, slot in slots.items() if part not in parts
        } | written_slots
        version = marker["version"] + 1
        SharedPath(
            self.spark, f"{self.path}/{_SLOTS[version % 2]}/{_COMMIT_MARKER}"
        ).write_json(
            {
                "version": version,
                "parts": list(slots.items()),
                "schema": df.schema.jsonValue(),
            }
        )
        return self.read(written_slots)


class BatchTable:
    """A table partitioned by batch number. Writes are idempotent: reusing a number overwrites that batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(
        self, df: DataFrame, batch_no: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one batch and return it, read back from storage."""
        path = f"{self.path}/batch_no={batch_no}"
        _build_overwrite_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``, including the ``batch_no`` column."""
        SharedPath(self.spark, self.path).make_folder()
        schema = StructType([*self.schema.fields, StructField("batch_no", LongType())])
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if before is None else df.filter(f"batch_no < {before}")
