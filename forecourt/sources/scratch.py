"""Scratch storage that keeps intermediate results in a shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import resolve_hadoop_path, make_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def _create_unique_folder(spark: SparkSession, parent: str | None) -> str:
    folder = f"{parent or shared_folder(spark)}/forecourt-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def create_application_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _create_unique_folder(spark, None)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits.

    Outside a scope, the folder is deleted when the application exits.
    """
    scope = _scope_folder.get()
    return (
        _create_unique_folder(spark, scope)
        if scope
        else create_application_folder(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose scratch data is deleted on exit.

    Only this scope's own folder is removed. DataFrames materialized inside the block must not be
    used after it exits.
    """
    folder = _create_unique_folder(spark, _scope_folder.get())
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    Like a checkpoint, this truncates lineage and survives executor loss. Parquet also gives
    downstream steps column pruning and accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


@contextmanager
def keeping_result(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` and yield a function to materialize results that must outlive it."""
    result_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda df: _write_and_reload(
            df, _create_unique_folder(spark, result_folder)
        )
