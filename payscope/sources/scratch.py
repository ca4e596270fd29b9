"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from payscope.sources.folders import Folder, NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[NewFolder] | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).location


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage and gives Spark an accurate size for planning broadcast joins.
    The files are deleted when the enclosing `scratch_scope` exits, or else on application exit.
    """
    spark = rows.sparkSession
    folder = NewFolder(spark, shared_folder(spark), prefix="payscope-scratch-")
    if (scoped_folders := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    rows.write.parquet(folder.location, mode="append", compression=compression)
    return spark.read.schema(rows.schema).parquet(folder.location)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all files written by `materialize` inside the `with` block."""
    scoped_folders: list[NewFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
