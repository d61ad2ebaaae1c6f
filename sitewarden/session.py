"""Spark session configuration, shared scratch storage, and helpers for running independent writes concurrently."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sitewarden.sources import folders

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Settings the operators depend on. Values already set on the session are not overridden.
OPERATOR_SETTINGS = {
    # Keep the last value of a duplicate JSON key; without this the payload fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions from high-volume sites, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages are small but compute-heavy, so avoid coalescing them into too few partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Arrow batches sent to Python are copied several times off-heap, so keep batches of long strings small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Additional settings for sessions created by this library.
APPLICATION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse plans whose generated classes would overflow the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("sitewarden")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**APPLICATION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply any operator settings that are not already set on the session."""
    for name, value in OPERATOR_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost depends on compute rather than data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sitewarden-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder. It is deleted when the application exits."""
    return f"{folders.create_temporary(spark, get_shared_folder(spark), prefix)}/data"


class ObservedMetrics:
    """Aggregate metrics collected while a DataFrame is written or materialised, avoiding an extra scan."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def of(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows``. Metrics are available after an action runs on the result."""
        return rows.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        return self._observation.get.get(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    # A checkpoint referenced twice in a plan retains constraints on the other copy's columns, which breaks
    # the optimiser on a union. Renaming the columns around the checkpoint drops those constraints.
    return (
        rows.toDF(*[f"saved_{name}" for name in rows.columns])
        .checkpoint()
        .toDF(*rows.columns)
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Blocks until all actions finish, then returns their results or raises the first exception in submission order.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
