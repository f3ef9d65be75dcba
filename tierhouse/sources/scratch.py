"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.files import HadoopFileSystem, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, session-scoped folder under ``spark.checkpoint.dir``."""
    return _create_scratch_folder(spark, purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty folder under ``spark.checkpoint.dir`` and delete it when the block exits."""
    folder = _create_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.release()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This avoids recomputation, truncates lineage and gives the optimizer size statistics.
    """
    return IterationCheckpointer().advance(df)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest result."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` ``df``. The previous call's result is deleted and cannot be read again."""
        folder = _create_scratch_folder(df.sparkSession, "step")
        path = f"{folder.path}/rows"
        df.write.parquet(path)
        if self._latest:
            self._latest.release()
        self._latest = folder
        return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    root = _get_checkpoint_root(spark)
    return HadoopFileSystem(spark, root).make_session_folder(
        root, f"tierhouse-{purpose}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()
