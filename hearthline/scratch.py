"""Materialization of intermediate tables in the cluster's shared directory, and broadcast size checks.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their lineage,
lets them survive executor loss and provides a measured size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hearthline.files import SharedPath
from hearthline.functions.sizes import estimate_table_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_SETTING = "spark.hearthline.smallTableBytes"
SMALL_TABLE_BYTES = 32 * 1024 * 1024


class _Intermediate(NamedTuple):
    folder: SharedPath
    expanded_bytes: int


_INTERMEDIATES: WeakKeyDictionary[DataFrame, _Intermediate] = WeakKeyDictionary()
_CLEANUP_SCOPE: ContextVar[list[SharedPath] | None] = ContextVar(
    "intermediates", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/hearthline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files remain until released or until the application exits."""
    return materialize_with_metric(df, "count(*)")[0]


def materialize_with_metric(df: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate the aggregate ``metric_expr`` in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    observation = Observation()
    metric_columns = expr(f"{metric_expr} AS measure"), expr(
        f"{estimate_table_bytes(df.schema)} AS size"
    )
    df.observe(observation, *metric_columns).write.parquet(path, compression="zstd")
    metrics = observation.get
    folder = SharedPath(spark, path)
    folder.remove_at_exit()
    if (scope := _CLEANUP_SCOPE.get()) is not None:
        scope.append(folder)
    materialized = spark.read.schema(df.schema).parquet(path)
    _INTERMEDIATES[materialized] = _Intermediate(folder, metrics["size"])
    return materialized, metrics["measure"]


def release(*dfs: DataFrame) -> None:
    """Delete materialized data that is no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for df in dfs:
        if intermediate := _INTERMEDIATES.pop(df, None):
            intermediate.folder.remove_early()


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete everything materialized inside the block. Results must be written elsewhere."""
    created_folders: list[SharedPath] = []
    token = _CLEANUP_SCOPE.set(created_folders)
    try:
        yield
    finally:
        _CLEANUP_SCOPE.reset(token)
        for folder in created_folders:
            folder.remove_early()


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete all intermediates created while building it."""
    with releasing_intermediates():
        materialized = materialize(build_df())
        _CLEANUP_SCOPE.get().remove(_INTERMEDIATES[materialized].folder)
    if (outer_scope := _CLEANUP_SCOPE.get()) is not None:
        outer_scope.append(_INTERMEDIATES[materialized].folder)
    return materialized


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is below the broadcast threshold.

    Materialized DataFrames use their recorded size. Others are scanned and measured, unless their source files
    already exceed the threshold: compressed file size is a poor predictor of in-memory size.
    """
    threshold = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )
    if intermediate := _INTERMEDIATES.get(df):
        return intermediate.expanded_bytes < threshold
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        leaf_nodes.apply(index).computeStats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return (
        source_bytes < threshold
        and df.selectExpr(estimate_table_bytes(df.schema)).first()[0] < threshold
    )
