"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. Returned DataFrames read from it
lazily, so only the caller knows when cleanup is safe: wrap each unit of work in ``scratch_scope``.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.files import ManagedFolder

_folders_in_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    folder = ManagedFolder(
        spark, f"{_get_shared_root(spark).rstrip('/')}/adtally", prefix
    )
    if (scoped_folders := _folders_in_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created by this thread inside the block and remove them on exit."""
    scoped_folders: list[ManagedFolder] = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared Parquet files and read them back to truncate lineage and avoid recomputation."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()
