"""Session helpers: a tuned builder and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def build_session(master: str = "local[*]", app: str = "shopstar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and a UTC session zone.

    Business times are ``timestamp_ntz``, so the zone only matters for the lineage clock.
    On a cluster, size ``shuffle_partitions`` to the data (about 128-256 MiB per partition)
    and let adaptive execution coalesce small ones and split skewed join partitions.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Read from the session (``spark.checkpoint.dir``). Only a local-mode session without one gets
    a fresh local folder; a cluster session without one is an error, because a machine-local
    folder is not visible to other executors and does not survive losing one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="shopstar-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shopstar/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from a thread pool, so their jobs share the cluster
    instead of queueing one after another; small jobs (a dimension, a lookup table) then
    overlap with large ones. Returns results by task name; the first failure is raised after
    every task has finished, so no write is left running unobserved."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    results: dict[str, T] = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except BaseException as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
