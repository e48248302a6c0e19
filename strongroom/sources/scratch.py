"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from strongroom.session import is_local
from strongroom.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    return create_scratch_folder(spark, purpose).path


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a subfolder of the shared folder, deleted when the `scratch_scope` (or else the application) exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"strongroom-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they don't accumulate in a long-running service."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table and read it back, truncating its lineage and snapshotting its contents.

    The table is written under `folder`, which defaults to a new scratch folder.
    """
    path = f"{folder or create_scratch_path(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="strongroom-")
