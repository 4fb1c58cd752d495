"""Spark session configuration and helpers for sizing parallelism to the cluster."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` and ``overrides``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write. Otherwise the files remain until JVM garbage collection."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` without affecting concurrent jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items() - initial_conf.items():
        session.conf.set(key, value)
    return session


def task_count(spark: SparkSession, work_units: float, *, least: int, most: int) -> int:
    """Return the number of tasks to split ``work_units`` across, with a minimum of two.

    Each task is capped at ``most`` units. Idle cores are used as long as each task still gets about ``least`` units.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        2, math.ceil(work_units / most), min(cores, math.ceil(work_units / least))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
