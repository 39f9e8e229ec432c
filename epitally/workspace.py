"""Intermediate results: reliable checkpoints, scratch folders and scoped caching.

Files are stored in the shared folder set by ``spark.checkpoint.dir``, so that executor loss
does not cause data loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from epitally.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 32

Result = TypeVar("Result")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a new folder in its warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(
            CHECKPOINT_SETTING, None
        ) or _make_warehouse_scratch_folder(spark)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _make_warehouse_scratch_folder(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:")
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if warehouse_dir.startswith("file:") and not is_local_mode:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return files.make_temporary_folder(
        spark, warehouse_dir, f"scratch-{uuid.uuid4().hex}"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small partitions ahead of
    a fan-out or a CPU-intensive step.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if there are too few input files to use the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 0 < len(rows.inputFiles()) < cores / 2 else rows


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named shared folder that lasts until the application exits."""
    return files.make_temporary_folder(
        spark, get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint folder and truncate the lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block. An existing cache is left in place."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
