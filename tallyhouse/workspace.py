"""Utilities for storing intermediate results in the shared checkpoint folder and running concurrent Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Location

T = TypeVar("T")

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)
_local_root: str | None = None


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    A cluster must name it. A local session that does not works in the folder given to
    ``set_local_root``, or else in its warehouse.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _local_root or spark.conf.get("spark.sql.warehouse.dir")


def set_local_root(folder: str) -> None:
    """Set the working folder for local sessions started without a checkpoint folder."""
    global _local_root
    _local_root = folder


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary folder, removed when the current ``scratch_scope`` or the application exits."""
    folder = new_folder_path(spark, prefix)
    location = Location(spark, folder)
    location.make_folder()
    scope = _scope.get()
    if scope is None:
        location.remove_at_exit()
    else:
        scope.append(location)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders this thread created in the block. Required in streaming jobs."""
    created_folders: list[Location] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads the copy.

    The copy survives executor loss, freezes non-deterministic columns, allows column pruning per
    reader, and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use when the cost of the work cannot be estimated from its size in bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a small number of independent Spark actions concurrently, under the caller's job group."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
