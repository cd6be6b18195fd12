"""Helpers for running file-source streams with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.operators.joins import broadcast_if_small
from hearthline.plans.workspace import Workspace
from hearthline.schema import RECORD_SCHEMA
from hearthline.scratch import materialize, releasing_intermediates
from hearthline.sources.stored import PartitionedTable


def stream_records(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream loaded sales or listing records from Parquet files in ``inbox`` and its subdirectories."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(
        inbox, recursiveFileLookup=True
    )


def clone_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Clone the session with a different shuffle partition count, which is fixed once a stream has checkpointed."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def run_available_now(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> StreamingQuery:
    """Process all available data, resuming from the checkpoint for ``name``, and return the terminated query."""
    checkpoint_dir = f"{workspace.folder}/progress/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_foreach_batch(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available data with ``batch_fn(batch_df, batch_id)``, which must be idempotent to allow retries."""
    run_available_now(
        workspace,
        name,
        stream_df.writeStream.outputMode(mode).foreachBatch(
            releasing_intermediates()(batch_fn)
        ),
    )


def upsert_streaming_counts(
    workspace: Workspace,
    name: str,
    counts_df: DataFrame,
    key: str,
    table: PartitionedTable,
) -> None:
    """Run a streaming aggregation on all available data, upserting each batch's updates into ``table`` by ``key``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merged_df = updates_df = materialize(batch_df)
        if table.exists():
            updated_keys_df = broadcast_if_small(updates_df).selectExpr(
                f"{key} AS _changed"
            )
            existing_df = table.read(table.parts_of(updates_df))
            merged_df = updates_df.unionByName(
                existing_df.join(
                    updated_keys_df, expr(f"{key} <=> _changed"), "left_anti"
                )
            )
        table.write(merged_df)

    run_foreach_batch(workspace, name, counts_df, upsert_batch, mode="update")
