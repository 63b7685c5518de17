"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and read JSON objects that repeat a name.

    All raw timestamps are UTC. Text timestamps are parsed with an explicit
    offset, but collected values and date arithmetic follow the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    # A transaction line that repeats a name is still read, amount included.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def split_hot_keys(spark: SparkSession) -> None:
    """Let adaptive execution split a skewed join even where that adds a shuffle.

    Without it, a report grouped by the key it was joined on keeps a busy
    account's rows in one task, since the join's partitioning is reused."""
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List many input files in a few tasks per core, not one task for each file."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def at_once(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs that do not need each other at the same time and return their results.

    One job's tasks then use the cores that another leaves idle while it is planned,
    starts or waits for its last tasks. All jobs end before an error is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


@contextmanager
def adaptive_batch(spark: SparkSession) -> Iterator[None]:
    """Plan adaptively what is done with the rows of a micro-batch.

    Spark turns this off in a stateful stream's session, whose state must keep its
    partitions. The batch is computed from its own plan, which stays as it is; the
    steps after it would otherwise run hundreds of almost empty tasks."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start a stream whose state has a few partitions per core.

    Every partition writes its changes to the checkpoint in every batch, however
    few rows it has. The number stays fixed for the life of the checkpoint."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), max(16, 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Raises when neither is set: durable state must live on shared
    storage, never on one machine's scratch disk.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The filesystem path for a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
