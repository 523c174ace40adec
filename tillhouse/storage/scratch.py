"""Temporary storage in the shared checkpoint directory (``spark.checkpoint.dir``)."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizing import is_small_input
from tillhouse.storage.files import Folder

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique folder in the checkpoint directory, deleted on scope or application exit."""
    path, cleanup = Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        "tillhouse-"
    )
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Do not read them afterwards."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, Parquet
    allows downstream column pruning and gives the planner accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is so small that recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df)
