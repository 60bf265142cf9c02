"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quotemill import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folder = cache(filesystem.make_temporary_folder)
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a warehouse subdirectory.

    A warehouse on the local filesystem is only accepted in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = filesystem.qualified(
        spark, spark.conf.get("spark.sql.warehouse.dir")
    )
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/quotemill-scratch"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage.

    Data written there is deleted when the application ends or the enclosing
    :func:`scratch_scope` exits.
    """
    parent_dir = _scope_folder.get() or _application_folder(spark, shared_folder(spark))
    return f"{parent_dir}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate across batches."""
    with filesystem.temporary_folder(spark, shared_folder(spark)) as folder, scratch_in(
        folder
    ):
        yield


@contextmanager
def scratch_in(folder: str) -> Iterator[None]:
    """Write the block's intermediate results to ``folder`` without deleting them on exit."""
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but uses Parquet so that downstream reads
    can prune columns and the planner has size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_with_totals(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
