"""Backfill an incremental job by replaying an existing table in batches.

Every row is assigned to exactly one batch, and every batch is delivered. Rows are hash-partitioned by key,
so batches are similar in size, not in time order, and deterministic across task retries.
"""

from pyspark.sql import DataFrame

from hearthline.files import SharedPath
from hearthline.frames import with_columns

BATCH_NUMBERS = range(3)


def _assign_batch_numbers(rows: DataFrame, key: str) -> DataFrame:
    return with_columns(rows, batch_no=f"pmod(xxhash64({key}), {len(BATCH_NUMBERS)})")


def split_into_batches(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split the rows into batches, keeping rows with the same ``key`` in the same batch."""
    batched_df = _assign_batch_numbers(rows, key)
    return [
        batched_df.filter(f"batch_no = {batch_no}").drop("batch_no")
        for batch_no in BATCH_NUMBERS
    ]


class BatchReplay:
    """Stages a table as Parquet batches in a single pass, to be moved into ``inbox`` one at a time."""

    def __init__(self, rows: DataFrame, key: str, folder: str):
        self._rows = rows
        self._waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        _assign_batch_numbers(rows, key).write.partitionBy("batch_no").parquet(
            self._waiting
        )
        SharedPath(rows.sparkSession, self.inbox).make_folder()

    def deliver(self, batch_no: int) -> None:
        """Move a staged batch into the inbox. A batch with no rows is written as an empty Parquet file."""
        spark = self._rows.sparkSession
        target_path = f"{self.inbox}/batch-{batch_no}"
        staged_path = SharedPath(spark, f"{self._waiting}/batch_no={batch_no}")
        if staged_path.exists():
            staged_path.move_to(SharedPath(spark, target_path))
        else:
            self._rows.limit(0).write.parquet(target_path)
